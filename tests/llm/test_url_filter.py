"""Test the URL allow/block list, rule mining and rule matching. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_corpus_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from trendlift.llm import url_filter
from trendlift.llm.queries import URL_LIST


def create_labelled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string")


def test_longest_matching_entry_takes_precedence(spark):
    expected = {
        "https://M.Example.ORG/es/1?a=/b": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19#x": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x?y://É.com/de/http://b.org/": (
            "É.com",
            "/de/http://b.org/",
            "com/de/",
            "block",
        ),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://a.tie.net": ("a.tie.net", "", "tie.net", "block"),
        f"http://{'a.' * 30_000}com/fr/": (
            f"{'a.' * 30_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_entries = [
        ("allow", "tie.net", ""),
        ("block", "TIE.net", None),
        ("block", None, ""),
    ]
    entries_df = spark.createDataFrame(
        [*URL_LIST, *extra_entries], "verdict string, host string, path string"
    )
    pages_df = with_conflicting_columns(
        create_corpus_df(spark, [(None, url) for url in expected] * 2, "pages")
    )
    mined_df = url_filter.mined_verdicts(
        pages_df, url_filter.mine_rules(create_labelled_urls_df(spark, []))
    )
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.listed_verdicts(pages_df, entries_df), mined_df
    )
    assert_same_rows(
        classified_df.drop("host", "path", "rule", "mined_rule", "verdict"), pages_df
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *values) for url, values in expected.items()] * 2,
    )


@pytest.mark.usefixtures("as_if_large")
def test_mined_rules_and_verdicts_match_exhaustive_search(spark):
    rng, rows = random.Random(0), []
    for page_id in range(600):
        host = rng.choice(["casino", "free", "news"])
        path = rng.choice(["bets", "art", "maps"])
        is_spam = (
            host == "casino" or (host, path) == ("free", "bets") or rng.random() < 0.05
        )
        url = f"http://{host}.{rng.choice(['com', 'net'])}/{path}/{page_id}?{rng.choice('ab')}"
        rows.append((url, "block" if is_spam and rng.random() < 0.97 else "allow"))
    train_df = create_labelled_urls_df(spark, rows[:400] * 2 + [(None, "block")])
    pages_df = create_labelled_urls_df(spark, rows)
    tokens_by_url = dict(
        collect_rows(pages_df.select("url", url_filter.url_tokens(F.col("url"))))
    )
    total_counts = Counter()
    blocked_counts = Counter()
    for url, verdict in rows[:400]:
        itemsets = [
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens_by_url[url]), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * (verdict == "block"))
    candidates = [
        itemset
        for itemset, n in blocked_counts.items()
        if n >= 8 and n / total_counts[itemset] >= 0.9
    ]
    minimal_itemsets = [
        itemset
        for itemset in candidates
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    assert {("host:casino",), ("host:free", "path:bets")} <= set(minimal_itemsets)

    rules_df = url_filter.mine_rules(train_df, min_count=8, min_confidence=0.9)
    assert_same_rows(
        rules_df.drop("anchor"),
        [
            (list(s), blocked_counts[s], blocked_counts[s] / total_counts[s])
            for s in minimal_itemsets
        ],
    )
    allowlist_df = spark.createDataFrame(
        [("allow", "casino.net", "")], ["verdict", "host", "path"]
    )
    listed_df = url_filter.listed_verdicts(pages_df, allowlist_df)
    classified_df = url_filter.classify_urls(
        pages_df, listed_df, url_filter.mined_verdicts(pages_df, rules_df)
    )
    matched_urls = [
        url
        for url in tokens_by_url
        if any(set(itemset) <= set(tokens_by_url[url]) for itemset in minimal_itemsets)
    ]
    assert_same_rows(
        classified_df.filter("verdict = 'block'").select("url"),
        [(url,) for url in matched_urls if "casino.net" not in url],
    )


def test_long_url_template_avoids_combinatorial_explosion(spark):
    template = "/".join(f"part{n}" for n in range(60))
    rows = [(f"http://spam.net/{template}/{n}", "block") for n in range(20)]
    rules_df = url_filter.mine_rules(create_labelled_urls_df(spark, rows))
    assert collect_rows(rules_df.groupBy(F.size("tokens")).count()) == [(1, 62)]


@pytest.mark.parametrize("long_urls", [0, 3, 4, 7])
def test_rule_support_includes_long_and_short_urls(spark, long_urls):
    template = "/".join(f"part{n}" for n in range(2 * url_filter.TREE_TOKENS))

    def make_urls(host, page, num_long):
        return [
            f"http://{host}.net/{template * (n < num_long)}/{page}/{n}"
            for n in range(7)
        ]

    rows = [(url, "block") for url in make_urls("free", "bets", long_urls)]
    rows += [
        (url, "allow")
        for url in make_urls("free", "maps", 7) + make_urls("news", "bets", 7)
    ]
    rules_df = url_filter.mine_rules(create_labelled_urls_df(spark, rows), min_count=7)
    assert_same_rows(rules_df.drop("anchor"), [(["host:free", "path:bets"], 7, 1.0)])
