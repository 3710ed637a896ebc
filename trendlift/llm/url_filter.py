"""URL filtering with a curated allowlist/blocklist, falling back to mined association rules.

Each URL is represented as a set of tokens, such as ``host:casino`` or ``path:de``. FP-growth finds
the itemsets that are frequent among blocked URLs, and those with high confidence become rules.
Itemsets are indexed by their rarest token, so a URL is only checked against those indexed under one
of its own tokens, both when counting support and when applying the rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.llm.columns import ascii_lower, url_host, url_path, row_struct
from trendlift.operators.itemsets import mine_frequent_itemsets, min_support_count
from trendlift.skew import get_shuffle_partitions
from trendlift.sources.scratch import lookup_join, materialize, stored_result

ALLOW, BLOCK = "allow", "block"

# Maximum basket size passed to FP-growth, since it enumerates every subset of a frequent basket.
TREE_TOKENS = 12


def url_tokens(url: Column) -> Column:
    """Return the distinct alphanumeric tokens of a URL's host, path and query, in that order."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^?#]*\??([^#]*)", 1)
    parts = {"host": url_host(url), "path": url_path(url), "query": query}

    def tokenize_part(name: str) -> Column:
        words = F.regexp_extract_all(
            ascii_lower(parts[name]), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, parts)))


@stored_result
def listed_verdicts(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each distinct matched ``url``.

    ``entries`` has ``verdict``, ``host`` and ``path``. An entry matches its host and all subdomains
    when its path is a prefix of the URL's path. A null path matches every path, and entries with a
    null host or verdict are ignored. Block takes precedence between entries of equal length.
    """
    valid_entries = materialize(
        entries.select(
            "verdict",
            ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .dropna()
        .distinct()
    )
    max_depth = (
        valid_entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    host_labels = F.split(url_host(F.col("url")), r"\.")
    rule = F.concat("domain", "prefix")
    depth = F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_depth))))
    domains = (
        pages.select("url")
        .distinct()
        .select(
            "url", host_labels.alias("labels"), url_path(F.col("url")).alias("path")
        )
        .withColumn("depth", depth)
        .withColumn(
            "domain", F.array_join(F.slice("labels", -F.col("depth"), "depth"), ".")
        )
    )
    return (
        lookup_join(domains, valid_entries, "domain")
        .filter(F.startswith("path", "prefix"))
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias("best")
        )
        .select("url", "best.rule", "best.verdict")
    )


@stored_result
def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.95,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine blocking rules from deduplicated rows of ``url`` and ``verdict``.

    A rule has up to ``max_tokens`` ``tokens``, taken from anywhere in a URL of any length. Its
    ``support`` (the number of blocked rows containing all its tokens) must reach both ``min_count``
    and the fraction ``min_support`` of all rows. Its ``confidence`` (the fraction of matching rows
    that are blocked) must reach ``min_confidence``. ``anchor`` is the rule's rarest token.

    Supersets of other rules are dropped. Rows with nulls are ignored; empty input yields no rules.
    """
    examples = materialize(
        labelled.select("url", "verdict")
        .dropna()
        .distinct()
        .select(
            F.monotonically_increasing_id().alias("example"),
            (F.col("verdict") == BLOCK).alias("blocked"),
            url_tokens(F.col("url")).alias("own"),
        )
    )
    support_threshold = min_support_count(examples.count(), min_support, min_count)
    count_aggs = F.count_if("blocked").alias("support"), F.count("*").alias("seen")
    confidence = F.col("support") / F.col("seen")
    postings = examples.select("example", "blocked", F.explode("own").alias("anchor"))
    frequent_tokens = (
        postings.groupBy("anchor")
        .agg(*count_aggs)
        .filter(F.col("support") >= support_threshold)
    )
    frequent_tokens = materialize(frequent_tokens)

    # Prune tokens that are infrequent or already a rule, as they cannot be part of a longer rule.
    baskets = materialize(
        lookup_join(
            postings,
            frequent_tokens.filter(confidence < min_confidence),
            "anchor",
            "left_semi",
        )
        .groupBy("example", "blocked")
        .agg(F.sort_array(F.collect_list("anchor")).alias("items"))
        .filter(F.size("items") > 1)
    )
    candidates = _mine_candidate_itemsets(
        baskets.filter("blocked").select("items"), support_threshold, max_tokens
    )
    index = (
        lookup_join(
            candidates.withColumn("anchor", F.explode("tokens")),
            frequent_tokens,
            "anchor",
        )
        .groupBy("tokens")
        .agg(F.min(F.struct("seen", "anchor")).anchor.alias("anchor"))
    )
    rules = materialize(
        _join_on_token_subset(
            baskets.groupBy(F.col("items").alias("own")).agg(*count_aggs), index
        )
        .groupBy("tokens", "anchor")
        .agg(F.sum("support").alias("support"), F.sum("seen").alias("seen"))
        .unionByName(frequent_tokens.withColumn("tokens", F.array("anchor")))
        .filter(confidence >= min_confidence)
        .select("tokens", "anchor", "support", confidence.alias("confidence"))
    )
    return _filter_minimal_rules(rules, max_tokens)


@stored_result
def mined_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence rule, as ``mined_rule``, for each distinct matched ``url``."""
    urls = pages.select("url").distinct().withColumn("own", url_tokens(F.col("url")))
    return (
        _join_on_token_subset(urls, rules)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "support", "tokens")).tokens.alias("tokens"))
        .select("url", F.array_join("tokens", " ").alias("mined_rule"))
    )


def classify_urls(pages: DataFrame, listed: DataFrame, mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns to the pages.

    ``listed`` comes from `listed_verdicts` and takes precedence. Any other URL is blocked if it is
    in ``mined``, from `mined_verdicts`. Every input row is returned. A URL that is null or lacks
    ``://`` has an empty host and path and no tokens, and is allowed.
    """
    rows = pages.select(row_struct(), "url")
    verdicts = materialize(listed.join(mined, "url", "full"))
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    classified_row = (
        F.col("row")
        .withField("host", url_host(F.col("url")))
        .withField("path", url_path(F.col("url")))
        .withField("rule", F.col("rule"))
        .withField("mined_rule", F.col("mined_rule"))
        .withField("verdict", F.coalesce("verdict", mined_verdict))
    )
    rows = lookup_join(rows.fillna({"url": ""}), verdicts, "url", "left")
    return rows.select(classified_row.alias("row")).select("row.*")


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return a superset of the multi-token itemsets found in at least ``min_count`` baskets.

    Such an itemset must reach half that count either in the baskets short enough for FP-growth or
    in the longer ones. Longer baskets are mined level-wise, which can stop at ``max_tokens``.
    """
    half_count = (min_count + 1) // 2
    is_short = F.size("items") <= TREE_TOKENS
    n_short, n_long = baskets.agg(F.count_if(is_short), F.count_if(~is_short)).first()
    itemset_dfs = [baskets.limit(0)]
    if n_short >= half_count:
        # FP-growth rounds minSupport up to a basket count, so subtract 0.5 to get the exact count.
        min_support = (half_count - 0.5) / n_short
        fp_growth = FPGrowth(
            minSupport=min_support, numPartitions=get_shuffle_partitions(baskets)
        )
        itemset_dfs.append(
            fp_growth.fit(baskets.filter(is_short)).freqItemsets.select(
                F.sort_array("items")
            )
        )
    if n_long >= half_count:
        levelwise_itemsets = mine_frequent_itemsets(
            baskets.filter(~is_short), 0.0, half_count, max_size=max_tokens
        )
        itemset_dfs.append(levelwise_itemsets.select("label_set"))
    itemsets = reduce(DataFrame.union, itemset_dfs).toDF("tokens")
    return materialize(
        itemsets.filter(F.size("tokens").between(2, max_tokens)).distinct()
    )


def _join_on_token_subset(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to the index entries whose ``tokens`` are a subset of its ``own`` column."""
    candidates = lookup_join(
        df.withColumn("anchor", F.explode("own")), materialize(index), "anchor"
    )
    return candidates.filter(F.size(F.array_except("tokens", "own")) == 0)


def _filter_minimal_rules(rules: DataFrame, max_tokens: int) -> DataFrame:
    """Drop rules whose tokens are a proper superset of another rule's tokens."""

    def select_subset(mask: Column) -> Column:
        return F.filter("tokens", lambda _, i: F.bit_get(mask, i) == 1)

    subsets = F.transform(F.sequence(F.lit(1), F.lit(2**max_tokens - 1)), select_subset)
    redundant_rules = (
        rules.select("tokens", F.explode(F.array_distinct(subsets)).alias("part"))
        .filter(F.size("part") < F.size("tokens"))
        .join(rules.select(F.col("tokens").alias("part")), "part", "left_semi")
    )
    return rules.join(redundant_rules.select("tokens"), "tokens", "left_anti")
