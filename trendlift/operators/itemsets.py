"""Label co-occurrence: frequent itemsets, association rules, and itemset-to-image matching.

An item is a label encoded as a single string. An image's basket holds its distinct items, so
basket size is bounded by the label vocabulary regardless of the number of detections.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.functions.labels import is_named_label, label_item
from trendlift.functions.numbers import Ratio, as_fraction
from trendlift.operators.facts import count_monthly_image_posts
from trendlift.operators.seasonality import count_monthly_facts, find_seasonal_labels
from trendlift.settings import LABEL, STUDY_SEASONS, SeasonComparison
from trendlift.skew import hot_keys, salted_join
from trendlift.sources.scratch import lookup_join, materialize, drop_materialized

_CANDIDATE_KEY = ("code", "prefix")


def extract_image_items(labels: DataFrame) -> DataFrame:
    """Return ``image_id`` and ``item`` for label rows that have an image, a type and a name."""
    named_labels = labels.filter(F.col("image_id").isNotNull() & is_named_label())
    return named_labels.select("image_id", label_item().alias("item"))


def group_into_baskets(items: DataFrame) -> DataFrame:
    """Return one row per image with a sorted array of its distinct ``items``."""
    return items.groupBy("image_id").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )


def build_image_baskets(labels: DataFrame) -> DataFrame:
    """Build a basket for each image with a named label, materialized for repeated reads."""
    return materialize(group_into_baskets(extract_image_items(labels)))


def min_support_count(num_baskets: int, min_support: float, min_count: int) -> int:
    """Return the smallest positive count that meets both ``min_support`` and ``min_count``."""
    return max(min_count, 1, math.ceil(as_fraction(min_support) * num_baskets))


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_support: float = 0.002,
    min_images: int = 5,
    max_size: int | None = None,
) -> DataFrame:
    """Mine all frequent itemsets from sorted baskets and assign each an id.

    Itemsets grow by one item per pass, up to ``max_size`` if given. Each projected row represents
    baskets that contain a frequent ``prefix``, with candidate extensions in ``tail``. Both hold
    integer codes of frequent items only. Only candidate counts are shuffled, so unlike FP-growth,
    no single task holds all the baskets of a popular item.
    """
    num_baskets = max(baskets.count(), 1)
    min_count = min_support_count(num_baskets, min_support, min_images)
    item_codes, projected = _encode_baskets(baskets, min_count)
    next_prefix = F.array_append("prefix", F.col("code")).alias("codes")
    next_tail = F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail")
    levels = []
    for size in count(1):
        candidates = projected.select(
            "*", F.posexplode("tail").alias("position", "code")
        )
        counts = candidates.groupBy(*_CANDIDATE_KEY).agg(
            F.sum("copies").alias("images")
        )
        levels.append(
            materialize(
                counts.filter(F.col("images") >= min_count).select("*", next_prefix)
            )
        )
        if size == max_size or levels[-1].isEmpty():
            break
        frequent = lookup_join(
            candidates.filter("position + 1 < size(tail)"), levels[-1], _CANDIDATE_KEY
        )
        previous = projected
        projected = materialize(
            frequent.select(frequent.codes.alias("prefix"), next_tail, "copies")
        )
        drop_materialized(previous)
    drop_materialized(projected)
    exploded_itemsets = reduce(DataFrame.union, levels).withColumn(
        "code", F.explode("codes")
    )
    return materialize(
        lookup_join(exploded_itemsets, item_codes, "code")
        .groupBy("codes", "images")
        .agg(F.sort_array(F.collect_list("item")).alias("label_set"))
        .select(
            "label_set",
            F.size("label_set").alias("set_size"),
            "images",
            (F.col("images") / num_baskets).alias("support"),
            F.monotonically_increasing_id().alias("set_id"),
        )
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Generate single-consequent association rules from the output of `mine_frequent_itemsets`."""
    antecedents = itemsets.select(
        F.col("label_set").alias("antecedent"),
        F.col("images").alias("antecedent_images"),
    )
    consequents = _get_singleton_support(itemsets).toDF(
        "consequent", "consequent_support"
    )
    confidence = Ratio(F.col("images"), F.col("antecedent_images"))
    return (
        itemsets.filter(F.col("set_size") > 1)
        .withColumn("consequent", F.explode("label_set"))
        .withColumn("antecedent", F.array_remove("label_set", F.col("consequent")))
        .join(antecedents, "antecedent")
        .filter(~confidence.below(min_confidence))
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "images",
            "support",
            confidence.value().alias("confidence"),
            (confidence.value() / F.col("consequent_support")).alias("lift"),
        )
    )


def match_itemsets_to_images(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Pair each ``image_id`` with the ``set_id`` of every frequent multi-item set it contains.

    A basket is compared only with itemsets whose rarest item it contains, so the cost scales with
    the number of matches rather than the number of subsets of a large basket.
    """
    by_rarest_item = materialize(
        itemsets.filter(F.col("set_size") > 1)
        .select("set_id", "label_set", F.explode("label_set").alias("item"))
        .join(_get_singleton_support(itemsets), "item")
        .groupBy("set_id", "label_set")
        .agg(F.min_by("item", "support").alias("item"))
        .withColumn("needed", _bloom_signature("label_set"))
    )
    return (
        baskets.filter(F.size("items") > 1)
        .withColumn("present", _bloom_signature("items"))
        .withColumn("item", F.explode("items"))
        .transform(lookup_join, by_rarest_item, "item")
        .filter(
            "(needed & present) = needed AND size(array_except(label_set, items)) = 0"
        )
        .select("image_id", "set_id")
    )


def get_itemset_authors(posts: DataFrame, image_itemsets: DataFrame) -> DataFrame:
    """Return the distinct non-null authors for each ``set_id`` from `match_itemsets_to_images`."""
    author_images = posts.select("authorid", "image_id").dropna().distinct()
    joined = salted_join(
        author_images, image_itemsets, "image_id", hot_left=hot_keys(posts, "image_id")
    )
    return joined.select("set_id", "authorid").distinct()


def find_seasonal_itemsets(
    posts: DataFrame,
    image_itemsets: DataFrame,
    comparison: SeasonComparison = STUDY_SEASONS,
) -> DataFrame:
    """Return the seasonal itemsets from `match_itemsets_to_images` with their author counts."""
    image_itemsets = materialize(image_itemsets)
    itemset_labels = image_itemsets.select("image_id", F.lit("set"), "set_id").toDF(
        "image_id", *LABEL
    )
    monthly_counts = materialize(
        count_monthly_facts(
            count_monthly_image_posts(posts).join(itemset_labels, "image_id")
        )
    )
    seasonal_labels = find_seasonal_labels(monthly_counts, comparison)
    seasonal_itemsets = materialize(
        seasonal_labels.select(F.col("label_name").alias("set_id"), "season", "diff")
    )
    return (
        get_itemset_authors(
            posts, lookup_join(image_itemsets, seasonal_itemsets, "set_id", "left_semi")
        )
        .groupBy("set_id")
        .agg(F.count("*").alias("authors"))
        .join(seasonal_itemsets, "set_id", "right")
        .fillna({"authors": 0})
    )


def _encode_baskets(baskets: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Return a ``code`` per frequent item, and the deduplicated, encoded baskets with counts."""
    distinct_baskets = baskets.groupBy("items").agg(F.count("*").alias("copies"))
    indexed_baskets = materialize(
        distinct_baskets.withColumn("basket", F.monotonically_increasing_id())
    )
    items = indexed_baskets.select("basket", "copies", F.explode("items").alias("item"))
    item_counts = items.groupBy("item").agg(F.sum("copies").alias("images"))
    frequent_items = item_counts.filter(F.col("images") >= min_count)
    item_codes = materialize(
        frequent_items.select("item", F.monotonically_increasing_id().alias("code"))
    )
    encoded_baskets = materialize(
        lookup_join(items, item_codes, "item")
        .groupBy("basket", "copies")
        .agg(F.sort_array(F.collect_list("code")).alias("tail"))
        .select(F.array().cast("array<long>").alias("prefix"), "tail", "copies")
    )
    drop_materialized(indexed_baskets)
    return item_codes, encoded_baskets


def _get_singleton_support(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter(F.col("set_size") == 1).select(
        F.col("label_set")[0].alias("item"), "support"
    )


def _bloom_signature(items_column: str) -> Column:
    """Build a 64-bit Bloom filter, one bit per item, to prune itemsets before comparing strings."""
    return F.expr(
        f"aggregate({items_column}, 0L, (bits, name) -> bits | shiftleft(1L, hash(name) & 63))"
    )
