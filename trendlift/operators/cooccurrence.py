"""Image-level co-occurrence analysis for label groups (styles) and mirror accounts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.numbers import to_wide_decimal
from trendlift.operators.components import connected_components
from trendlift.operators.itemsets import (
    group_into_baskets,
    extract_image_items,
    min_support_count,
)
from trendlift.skew import hot_keys, salted_join
from trendlift.sources.scratch import lookup_join, materialize

# A frequent-items sketch with capacity k has a maximum error of 3.5 / k times the stream length.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_ROOM = 10_000

# Per-task sketches are merged in two stages: within this many salt buckets, then across buckets.
_MERGE_SALT_BUCKETS = 64


def group_cooccurring_labels(
    labels: DataFrame,
    min_support: float = 0.0005,
    min_images: int = 5,
    min_lift: int = 5,
) -> DataFrame:
    """Group items into connected components of frequent pairs with lift of at least ``min_lift``.

    Returns one row per item with its ``images`` count, the group's smallest item as
    ``group_name``, and the ``group_size``.
    """
    items, counts, total_images = _count_items(labels)
    min_count = min_support_count(total_images, min_support, min_images)
    # A pair is no more frequent than its items, so prune items that are too rare to meet the
    # support threshold or too common to meet the lift threshold.
    eligible = counts.filter(
        F.col("images").between(min_count, total_images // min_lift)
    )
    edges = (
        _explode_pairs(_build_eligible_baskets(items, eligible))
        .groupBy("item_a", "item_b")
        .count()
        .filter(F.col("count") >= min_count)
        .join(counts.toDF("item_a", "images_a"), "item_a")
        .join(counts.toDF("item_b", "images_b"), "item_b")
        .filter(
            to_wide_decimal("count") * total_images
            >= to_wide_decimal("images_a") * to_wide_decimal("images_b") * min_lift
        )
    )
    roots = connected_components(edges.select("item_a", "item_b")).toDF("item", "root")
    grouped = counts.join(roots, "item", "left").withColumn(
        "group_name", F.coalesce("root", "item")
    )
    sizes = grouped.groupBy("group_name").agg(
        F.count("*").cast("int").alias("group_size")
    )
    return grouped.join(sizes, "group_name").select(
        "item", "images", "group_name", "group_size"
    )


def estimate_frequent_label_pairs(
    labels: DataFrame, min_support: float = 0.004, error: float = 0.001
) -> DataFrame:
    """Estimate the item pairs in at least ``min_support`` of the images using fixed-size sketches.

    Count error is at most ``error`` times the number of images, so pairs just below the threshold
    may also be returned. Only items that meet the threshold themselves are paired. Pairs are
    hash-partitioned across enough sketches to meet the error bound, with headroom for skew.
    """
    items, counts, total_images = _count_items(labels)
    eligible = counts.filter(
        F.col("images") >= min_support_count(total_images, min_support, 1)
    )
    baskets = materialize(_build_eligible_baskets(items, eligible))
    basket_size = F.size("items").cast("long")
    total_pairs = (
        baskets.agg(F.sum(basket_size * (basket_size - 1) / 2)).first()[0] or 0
    )
    capacity = _SKETCH_ERROR_FACTOR * total_pairs / (error * max(total_images, 1))
    estimates = _sketch_pairs(
        _explode_pairs(baskets), shards=math.ceil(2 * capacity / _SKETCH_ROOM) or 1
    )
    return estimates.filter(
        F.col("count") >= (min_support - error) * total_images
    ).select(
        "item_a",
        "item_b",
        F.col("count").alias("approx_images"),
        F.lit(total_images).cast("long").alias("total_images"),
    )


def find_mirror_accounts(
    posts: DataFrame, max_authors: int = 20, min_shared: int = 3
) -> DataFrame:
    """Group accounts into connected components of pairs sharing at least ``min_shared`` images.

    Images posted by more than ``max_authors`` accounts are treated as stock photos and ignored.
    They are filtered out by count before any author lists are collected.
    """
    image_authors = (
        posts.select("image_id", F.col("authorid").alias("item")).dropna().distinct()
    )
    eligible = (
        image_authors.groupBy("image_id")
        .count()
        .filter(F.col("count").between(2, max_authors))
    )
    reposts = salted_join(
        image_authors,
        eligible,
        "image_id",
        "left_semi",
        hot_left=hot_keys(posts, "image_id"),
    )
    pair_counts = (
        _explode_pairs(group_into_baskets(reposts)).groupBy("item_a", "item_b").count()
    )
    edges = materialize(pair_counts.filter(F.col("count") >= min_shared).drop("count"))
    members = connected_components(edges).toDF("authorid", "group_id")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    endpoints = edges.select(F.explode(F.array("item_a", "item_b")).alias("authorid"))
    return (
        salted_join(members, sizes, "group_id", hot_left=hot_keys(members, "group_id"))
        .join(
            endpoints.groupBy("authorid").agg(F.count("*").alias("links")), "authorid"
        )
        .select("authorid", "group_id", "group_size", "links")
    )


def _count_items(labels: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return distinct (image, item) rows, ``images`` counts per item, and the total image count."""
    items = materialize(extract_image_items(labels).distinct())
    counts = materialize(items.groupBy("item").agg(F.count("*").alias("images")))
    return items, counts, items.select("image_id").distinct().count()


def _build_eligible_baskets(items: DataFrame, eligible: DataFrame) -> DataFrame:
    return group_into_baskets(lookup_join(items, eligible, "item", "left_semi"))


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each basket into ordered pairs, to be aggregated map-side before any shuffle.

    Callers must bound the basket size first. With a support threshold s, at most
    (mean basket size) / s items qualify, regardless of the number of images.
    """
    remaining_items = F.slice("items", F.col("position") + 2, F.size("items"))
    exploded = baskets.select(
        "items", F.posexplode("items").alias("position", "item_a")
    )
    return exploded.select("item_a", F.explode(remaining_items).alias("item_b"))


def _sketch_pairs(pairs: DataFrame, shards: int) -> DataFrame:
    # The sketch takes one string per pair, so add a length prefix to allow decoding it afterwards.
    encoded_pair = F.concat(F.length("item_a"), F.lit(" "), "item_a", "item_b").alias(
        "pair"
    )
    length_prefix = F.substring_index("item", " ", 1)
    payload = F.substr("item", F.length(length_prefix) + 2)
    return (
        pairs.select(
            encoded_pair, (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
        )
        .groupBy(F.pmod(F.xxhash64("pair"), F.lit(shards)).alias("shard"), "lane")
        .agg(F.expr(f"approx_top_k_accumulate(pair, {_SKETCH_ROOM}) AS sketch"))
        .groupBy("shard")
        .agg(F.expr(f"approx_top_k_combine(sketch, {_SKETCH_ROOM}) AS sketch"))
        .select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {_SKETCH_ROOM})")))
        .select(
            F.left(payload, length_prefix.cast("int")).alias("item_a"),
            F.substr(payload, length_prefix.cast("int") + 1).alias("item_b"),
            "count",
        )
    )
