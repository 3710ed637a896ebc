"""Label adoption over time. An author adopts a label on the day they first post it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.dates import month_start
from trendlift.operators.lift import get_segment_members
from trendlift.settings import BASELINE, LABEL


def compute_adoption_curves(
    cohorts: DataFrame, authors: DataFrame, segment_column: str = BASELINE
) -> DataFrame:
    """Compute monthly cumulative adopters per segment, from a label's first to last adoption."""
    members = get_known_segment_members(authors, segment_column)
    sizes = members.groupBy("segmentation", "segment").agg(
        F.count("*").alias("segment_size")
    )
    map_key = F.struct("segment", "month_start")
    cumulative_window = Window.partitionBy(*LABEL, "segment").orderBy("month_start")
    return (
        count_adoptions(
            cohorts, members, month_start(F.col("first_posted")).alias("month_start")
        )
        .groupBy(*LABEL, "segmentation")
        .agg(
            F.expr(
                "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH) AS months"
            ),
            F.map_from_entries(F.collect_list(F.struct(map_key, "count"))).alias(
                "adoptions"
            ),
        )
        .join(sizes, "segmentation")
        .withColumn("month_start", F.explode("months"))
        .select(
            *LABEL,
            "segment",
            "month_start",
            F.zeroifnull(F.try_element_at("adoptions", map_key)).alias("new_adopters"),
            "segment_size",
        )
        .withColumn("adopters", F.sum("new_adopters").over(cumulative_window))
        .withColumn("adoption_rate", F.col("adopters") / F.col("segment_size"))
        .drop("segment_size")
    )


def compute_adoption_timing(
    cohorts: DataFrame, authors: DataFrame, segment_column: str = BASELINE
) -> DataFrame:
    """Compute the first and median adoption dates per label and segment.

    ``lag_days`` is measured from the label's earliest segment median. The median is exact and is
    derived from daily counts, whose cardinality is bounded by the date range.
    """
    members = get_known_segment_members(authors, segment_column)
    window = Window.partitionBy(*LABEL, "segment")
    reached_median = 2 * F.sum("count").over(window.orderBy("day")) >= F.sum(
        "count"
    ).over(window)
    earliest_median = F.min("median_day").over(Window.partitionBy(*LABEL))
    return (
        count_adoptions(
            cohorts, members, F.col("first_posted").cast("date").alias("day")
        )
        .withColumn("past_half", reached_median)
        .groupBy(*LABEL, "segment")
        .agg(
            F.sum("count").alias("adopters"),
            F.min("day").alias("first_day"),
            F.min(F.when(F.col("past_half"), F.col("day"))).alias("median_day"),
        )
        .withColumn("lag_days", F.datediff("median_day", earliest_median))
    )


def get_known_segment_members(authors: DataFrame, segment_column: str) -> DataFrame:
    """Return one row per distinct author and segment, excluding null author IDs."""
    return get_segment_members(
        authors.filter(F.col("authorid").isNotNull()), [segment_column]
    )


def count_adoptions(
    cohorts: DataFrame, members: DataFrame, period: Column
) -> DataFrame:
    """Count adoptions per label, segment and period for `get_known_segment_members` rows."""
    adoptions = cohorts.filter(F.col("first_posted").isNotNull())
    return (
        adoptions.join(members, "authorid")
        .groupBy(*LABEL, "segmentation", "segment", period)
        .count()
    )
