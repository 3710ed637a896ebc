"""Approximate aggregations that merge fixed-size sketches instead of shuffling raw rows."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.functions.dates import month_start
from trendlift.functions.numbers import nan_to_null
from trendlift.operators.authors import METRICS
from trendlift.operators.facts import fact_count, published_at
from trendlift.settings import LABEL
from trendlift.skew import get_shuffle_partitions
from trendlift.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_REACH_PRECISION = 14

# 2^13 retained hashes keep the standard error of the Jaccard index below 0.008.
_OVERLAP_PRECISION = 13

# A block of this many full sketches is about 25 MB.
_SKETCHES_PER_BLOCK = 512

# The relative rank error is at most 0.001.
_QUANTILE_ACCURACY = 1_000


def build_reach_sketches(facts: DataFrame) -> DataFrame:
    """Compute the exact ``fact_count`` and a HyperLogLog ``authors`` sketch per label and month."""
    return (
        facts.withColumn("month_start", month_start(published_at(facts)))
        .filter("authorid IS NOT NULL AND month_start IS NOT NULL")
        .groupBy(*LABEL, "month_start")
        .agg(
            fact_count(facts),
            F.hll_sketch_agg("authorid", _REACH_PRECISION).alias("authors"),
        )
    )


def estimate_reach_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct authors per label over a range of months, using only the sketches."""
    in_range = F.col("month_start").between(
        str(first_month.replace(day=1)), str(last_month)
    )
    return sketches.filter(in_range).groupBy(*LABEL).agg(*_reach_aggregates())


def estimate_reach_by_span(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per label and ``time_span``: each month, each year, and ``all``."""
    year = F.year("month_start")
    month = F.month("month_start")
    spans = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    exploded = sketches.withColumn("time_span", F.explode(spans))
    return exploded.groupBy(*LABEL, "time_span").agg(*_reach_aggregates())


def estimate_author_quantiles(posts: DataFrame) -> DataFrame:
    """Compute the value count and approximate median and 90th percentile per author and metric."""
    summaries = []
    for metric, column in METRICS.items():
        value = nan_to_null(F.col(column))
        quantiles = F.percentile_approx(value, [0.5, 0.9], _QUANTILE_ACCURACY)
        summaries.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.count(value).alias("value_count"),
                quantiles[0].alias("approx_median"),
                quantiles[1].alias("approx_p90"),
            )
        )
    return (
        posts.filter(F.col("authorid").isNotNull())
        .groupBy("authorid")
        .agg(F.array(*summaries).alias("summaries"))
        .select("authorid", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
    )


def estimate_audience_overlap(cohorts: DataFrame) -> DataFrame:
    """Estimate the Jaccard index between the author sets of every pair of labels.

    Each cohort is first aggregated into a theta sketch. Each output row then takes one comparison,
    so the cost depends on label cardinality, not on the number of authors. The self-join is on
    pairs of blocks, so a sketch is shuffled once per block rather than once per other label.
    """
    sketches = cohorts.groupBy(*LABEL).agg(
        F.count("*").alias("authors"),
        F.theta_sketch_agg("authorid", _OVERLAP_PRECISION).alias("sketch"),
    )
    sketches = materialize(sketches)
    num_partitions = get_shuffle_partitions(cohorts)
    num_blocks = max(
        math.ceil(sketches.count() / _SKETCHES_PER_BLOCK),
        math.isqrt(2 * num_partitions),
    )
    blocked = sketches.withColumn("block", F.pmod(F.hash(*LABEL), F.lit(num_blocks)))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        columns = (
            f"{name}_{suffix}"
            for name in ("type", "name", "authors", "sketch", "block")
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        replicated = blocked.toDF(*columns).withColumn(
            f"block_{other_suffix}", block_ids
        )
        return replicated.repartition(num_partitions, "block_a", "block_b")

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _OVERLAP_PRECISION)
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .filter("array(type_a, name_a) < array(type_b, name_b)")
        .withColumn(
            "approx_jaccard", F.least(intersection_size / union_size, F.lit(1.0))
        )
        .select(
            "type_a",
            "name_a",
            "type_b",
            "name_b",
            "authors_a",
            "authors_b",
            "approx_jaccard",
        )
    )


def _reach_aggregates() -> list[Column]:
    approx_authors = F.hll_sketch_estimate(F.hll_union_agg("authors"))
    return [
        F.sum("fact_count").alias("fact_count"),
        approx_authors.alias("approx_authors"),
    ]
