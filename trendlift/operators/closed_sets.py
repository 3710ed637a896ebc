"""Closed frequent itemset mining. An itemset is closed if adding any item lowers its support.

Mining all frequent itemsets and filtering out the redundant ones does not scale on the data where
closed itemsets are most useful: if enough authors follow the same 40 trends, there are 2^40 of
them. Closed itemsets are instead generated directly by prefix-preserving closure extension (Uno et
al., "LCM ver. 2", 2004), with one search level per Spark job.

Each projected row represents ``weight`` baskets that contain the closed itemset ``parent`` and can
extend it with the items in ``tail``. Baskets with identical tails are merged, and ``common`` stores
the intersection of their items as a bitmask, so the data shrinks quickly at each level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.operators.itemsets import min_support_count
from trendlift.operators.windows import with_row_index
from trendlift.sources.scratch import lookup_join, materialize, drop_materialized

_WORD_BITS = 64


def mine_closed_itemsets(
    memberships: DataFrame, min_support: float, min_baskets: int
) -> DataFrame:
    """Mine closed frequent itemsets from distinct (``basket``, ``item``) rows.

    Returns the sorted ``items``, the number of ``baskets`` containing them, and their ``support``.
    """
    memberships = materialize(memberships.select("basket", "item"))
    total_baskets = max(memberships.select("basket").distinct().count(), 1)
    min_count = min_support_count(total_baskets, min_support, min_baskets)
    frequent = memberships.groupBy("item").count().filter(F.col("count") >= min_count)
    # Encode items by ascending frequency so the largest search branches have the shortest tails.
    item_codes = materialize(
        with_row_index(frequent, ["count", "item"], "code").select(
            "item", F.col("code").cast("int")
        )
    )
    num_words = item_codes.count() // _WORD_BITS + 1

    projection = _build_initial_projection(
        lookup_join(memberships, item_codes, "item"), num_words
    )
    levels, branches = [], memberships
    while not levels or not levels[-1].isEmpty():
        previous_branches = branches
        branches = materialize(_extend_prefixes(projection, num_words))
        drop_materialized(previous_branches)
        levels.append(materialize(_compute_closures(branches, num_words, min_count)))
        projection = lookup_join(branches, levels[-1], ["code", "parent"]).select(
            F.col("closure").alias("parent"),
            F.array_except("tail", "closure").alias("tail"),
            "common",
            "weight",
        )
    drop_materialized(branches)

    return (
        reduce(DataFrame.unionByName, levels)
        .select("closure", "baskets", F.explode("closure").alias("code"))
        .join(item_codes, "code")
        .groupBy("closure", "baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", "baskets", (F.col("baskets") / total_baskets).alias("support"))
    )


def _build_initial_projection(encoded_items: DataFrame, num_words: int) -> DataFrame:
    code = F.col("code")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), code % _WORD_BITS)
    mask = [
        F.bit_or(F.when(F.floor(code / _WORD_BITS) == word, bit).otherwise(0))
        for word in range(num_words)
    ]
    return (
        encoded_items.groupBy("basket")
        .agg(
            F.sort_array(F.collect_list("code")).alias("tail"),
            F.array(*mask).alias("common"),
        )
        .withColumns({"parent": F.array().cast("array<int>"), "weight": F.lit(1)})
    )


def _extend_prefixes(projection: DataFrame, num_words: int) -> DataFrame:
    """Extend each parent with each tail item, keeping the subsequent items as the new tail."""
    return (
        projection.select("*", F.posexplode("tail").alias("position", "code"))
        .groupBy(
            "parent",
            "code",
            F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail"),
        )
        .agg(
            _intersect_bitmasks(num_words).alias("common"),
            F.sum("weight").alias("weight"),
        )
    )


def _compute_closures(branches: DataFrame, num_words: int, min_count: int) -> DataFrame:
    """Compute each frequent extension's closure, skipping those an earlier item also generates."""
    closure = F.filter(
        F.sequence(F.lit(0), F.lit(num_words * _WORD_BITS - 1)),
        lambda code: F.bit_get(
            F.col("common")[(code / _WORD_BITS).cast("int")], code % _WORD_BITS
        )
        == 1,
    )
    return (
        branches.groupBy("parent", "code")
        .agg(
            _intersect_bitmasks(num_words).alias("common"),
            F.sum("weight").alias("baskets"),
        )
        .filter(F.col("baskets") >= min_count)
        .select("parent", "code", "baskets", closure.alias("closure"))
        .filter(F.array_min(F.array_except("closure", "parent")) == F.col("code"))
    )


def _intersect_bitmasks(num_words: int) -> Column:
    return F.array(*(F.bit_and(F.col("common")[word]) for word in range(num_words)))
