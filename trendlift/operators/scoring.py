"""Evaluation metrics for segmentations: trends explained, statistical significance and overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.numbers import safe_ratio, to_wide_decimal
from trendlift.functions.segments import normalize_country, follower_segment
from trendlift.functions.statistics import chi_squared_critical, wilson_interval
from trendlift.operators.lift import (
    TREND_KEY,
    max_lift_ratio,
    count_population_by,
    compute_segment_lift,
    get_segment_members,
    unpivot_segments,
    summarize_trends,
    with_author_weights,
)
from trendlift.settings import FOLLOWER_SEGMENTS


def build_scorecard(
    lifts: DataFrame, trend_key: Sequence[str] = TREND_KEY
) -> DataFrame:
    """Count each segmentation's trends with a lift above 2 and above 3, and find its top trend."""
    return (
        summarize_trends(lifts, trend_key)
        .groupBy(*trend_key[:-1], "segmentation")
        .agg(
            F.count("*").alias("trends"),
            F.count_if(max_lift_ratio().above(2)).alias("trends_above_2"),
            F.count_if(max_lift_ratio().above(3)).alias("trends_above_3"),
            F.avg("max_lift").alias("mean_max_lift"),
            F.min_by(
                trend_key[-1],
                F.when(F.col("max_lift").isNotNull(), F.col("trend_rank")),
            ).alias("best_trend"),
        )
    )


def with_lift_interval(lifts: DataFrame, z: float = 1.96) -> DataFrame:
    """Add the Wilson confidence bounds ``lift_low`` and ``lift_high``.

    Trends with an empty cohort are dropped. Smaller cohorts have wider intervals.
    """
    low, high = wilson_interval(F.col("members"), F.col("cohort_size"), z)
    return lifts.filter(F.col("cohort_size") > 0).withColumns(
        {
            "lift_low": low / F.col("overall_share"),
            "lift_high": high / F.col("overall_share"),
        }
    )


def chi_squared_test(
    lifts: DataFrame, trend_key: Sequence[str] = TREND_KEY
) -> DataFrame:
    """Test each trend's segment distribution against the population's (Pearson, 5% level)."""
    population = F.col("population_size")
    scaled_expected = to_wide_decimal("cohort_size") * to_wide_decimal("segment_size")
    expected = scaled_expected.cast("double") / population
    # Subtracting as integers makes the statistic exactly 0 for identical distributions.
    residual = (
        to_wide_decimal("members") * to_wide_decimal(population) - scaled_expected
    ).cast("double") / population
    is_significant = F.col("chi_squared") > chi_squared_critical(
        F.col("degrees_of_freedom")
    )
    return (
        lifts.filter(F.col("cohort_size") > 0)
        .groupBy(*trend_key[:-1], "segmentation", trend_key[-1])
        .agg(
            F.sum("members").alias("observed"),
            F.sum(residual * residual / expected).alias("chi_squared"),
            (F.count("*") - 1).cast("int").alias("degrees_of_freedom"),
            F.min(expected).alias("min_expected"),
        )
        .withColumn("significant", F.coalesce(is_significant, F.lit(False)))
    )


def compute_segment_overlap(
    members: DataFrame,
    authors: DataFrame,
    segmentations: Sequence[str],
    trend_key: Sequence[str] = TREND_KEY,
) -> DataFrame:
    """Compute the Jaccard index and P(trend | segment) for trend and segment author sets."""
    segment_members = get_segment_members(authors, segmentations)
    segment_sizes = segment_members.groupBy("segmentation", "segment").agg(
        F.count("authorid").alias("segment_authors")
    )
    trend_sizes = (
        members.groupBy(*trend_key)
        .agg(F.count("authorid").alias("trend_authors"))
        .withColumn("segmentation", F.explode(F.lit(list(segmentations))))
    )
    join_keys = [*trend_key[:-1], "segmentation", trend_key[-1], "segment"]
    intersection_sizes = (
        members.join(segment_members, "authorid")
        .groupBy(join_keys)
        .agg(F.count("*").alias("shared_authors"))
    )
    union_size = (
        F.col("trend_authors") + F.col("segment_authors") - F.col("shared_authors")
    )
    return (
        trend_sizes.join(segment_sizes, "segmentation")
        .join(intersection_sizes, join_keys, "left")
        .fillna({"shared_authors": 0})
        .withColumns(
            {
                "jaccard": safe_ratio("shared_authors", union_size),
                "adoption_rate": safe_ratio("shared_authors", "segment_authors"),
            }
        )
    )


def sweep_follower_bounds(
    members: DataFrame, authors: DataFrame, candidates: Sequence[tuple[int, int]]
) -> DataFrame:
    """Score the follower segmentation for every candidate pair of bounds, in one pass."""
    bounds = {f"bounds_{index}": pair for index, pair in enumerate(candidates)}
    followers = F.col("nb_followers")
    segmented = with_author_weights(authors).withColumns(
        {name: follower_segment(followers, pair) for name, pair in bounds.items()}
    )
    scores = build_scorecard(compute_segment_lift(members, segmented, list(bounds)))

    def count_segment_rows(name: str, segment: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col(name) == segment, F.col("author_rows"))))

    # A global aggregation returns a row even for an empty panel, so no candidate is dropped.
    candidate_structs = [
        F.struct(
            F.lit(name).alias("segmentation"),
            F.lit(lower).alias("lower_bound"),
            F.lit(upper).alias("upper_bound"),
            F.least(*(count_segment_rows(name, s) for s in FOLLOWER_SEGMENTS)).alias(
                "smallest"
            ),
        )
        for name, (lower, upper) in bounds.items()
    ]
    population_counts = count_population_by(segmented, *bounds)
    sizes = population_counts.agg(F.array(*candidate_structs).alias("rows")).select(
        F.inline("rows")
    )
    return sizes.join(scores, "segmentation", "left").select(
        "lower_bound",
        "upper_bound",
        F.zeroifnull("trends_above_2").alias("trends_above_2"),
        F.zeroifnull("trends_above_3").alias("trends_above_3"),
        "mean_max_lift",
        F.col("smallest").alias("smallest_segment"),
    )


def compute_composition_by_country(
    authors: DataFrame, segmentations: Sequence[str]
) -> DataFrame:
    """Compute each segment's share of author rows, overall and within each country."""
    population_counts = count_population_by(
        authors, normalize_country(F.col("country")).alias("country"), *segmentations
    )

    def count_rows_by(*columns: str) -> Column:
        return F.sum("author_rows").over(Window.partitionBy("segmentation", *columns))

    return (
        unpivot_segments(population_counts, ["country", "author_rows"], segmentations)
        .filter(F.col("segment").isNotNull())
        .groupBy("segmentation", "segment", "country")
        .agg(F.sum("author_rows").alias("author_rows"))
        .withColumn("all_rows", count_rows_by())
        .withColumns(
            {
                "share_in_country": F.col("author_rows") / count_rows_by("country"),
                "overall_share": count_rows_by("segment") / F.col("all_rows"),
                "country_share": count_rows_by("country") / F.col("all_rows"),
            }
        )
        .drop("all_rows")
    )
