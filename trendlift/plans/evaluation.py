"""Queries that measure how well segmentations explain trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.jobs.prepare import AUTHORS
from trendlift.jobs.study import Study
from trendlift.jobs.trends import (
    SET_AND_TREND,
    compare_trend_lift,
    evaluate,
    store_trends,
)
from trendlift.operators import adoption, lift, lift_variants, scoring
from trendlift.plans.panel import Panel
from trendlift.session import run_concurrently
from trendlift.settings import (
    BASELINE,
    FOLLOWER_SEGMENTS,
    LABEL,
    SEGMENTATIONS,
    SPORT_SEGMENTS,
)
from trendlift.sources import schemas
from trendlift.sources.scratch import materialize, new_scratch_path
from trendlift.sources.tables import write_table
from trendlift.sources.trend_store import trend_folder, write_trends
from trendlift.sources.warehouse import open_warehouse

CANDIDATE_BOUNDS = tuple(
    (lower, upper)
    for lower in (3_000, 6_000, 12_000, 24_000)
    for upper in (20_000, 40_000, 80_000, 160_000)
    if lower < upper
)


def evaluate_pattern_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored seasonal pattern trends by maximum follower-segment lift."""
    panel = Panel(spark, data_dir)
    prepared_dir = new_scratch_path(spark, "prepared")
    store_dir = new_scratch_path(spark, "trends")
    run_concurrently(
        spark,
        [
            lambda: write_table(panel.authors, prepared_dir, AUTHORS),
            lambda: store_trends(
                panel.pattern_members(), prepared_dir, store_dir, "pattern"
            ),
        ],
    )
    return evaluate(spark, trend_folder(store_dir, "pattern"))


def evaluate_custom_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored shoe brands by maximum sport-segment lift."""
    panel = Panel(spark, data_dir)
    trends_dir, authors_df = panel.with_segments(
        lambda: _store_trend_members(panel.brand_members(), "shoe_brand")
    )
    return evaluate(spark, trends_dir, authors_df, "is_sport", SPORT_SEGMENTS)


def evaluate_brand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shoe brands by maximum follower-segment lift."""
    panel = Panel(spark, data_dir)
    return lift.build_lift_report(
        *panel.with_authors(panel.brand_members), BASELINE, FOLLOWER_SEGMENTS
    )


def lift_single_trend(
    spark: SparkSession, data_dir: str, brand: str | None = None
) -> DataFrame:
    """Compute lift against the full panel for one shoe brand's cohort (the largest by default)."""
    panel = Panel(spark, data_dir)
    if brand is None:
        cohort_df = lift.filter_largest_trend(materialize(panel.brand_members()))
    else:
        cohort_df = panel.brand_members().filter(F.col("trend_name") == brand)
    return lift.compute_cohort_lift(cohort_df, panel.authors)


def join_trend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pattern trend's members to the follower segments and weights used for lift."""
    panel = Panel(spark, data_dir)
    members_df = panel.pattern_members().select("trend_name", "authorid")
    joined_df = lift.join_member_segments(members_df, panel.authors, [BASELINE])
    return joined_df.select("trend_name", "authorid", BASELINE, "author_rows")


def agg_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and share of each segment in the three standard segmentations."""
    panel = Panel(spark, data_dir)
    return lift.compute_segment_distribution(
        panel.segmented(panel.authors), SEGMENTATIONS
    )


def compare_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pattern trend and shoe brand lift across the three standard segmentations."""
    panel = Panel(spark, data_dir)
    return compare_trend_lift(*panel.with_segments(panel.study_members))


def run_trend_study(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the study through the prepare stage, resume to completion, and count rows per output."""
    taxonomy = Panel(spark, data_dir).taxonomy
    warehouse = open_warehouse(str(data_dir))
    target = target or new_scratch_path(spark, "study")
    Study(spark, target, taxonomy, warehouse).run(until="prepare")
    resumed_study = Study(spark, target, taxonomy, warehouse)
    resumed_study.run()
    return resumed_study.inventory()


def segmentation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each segmentation by the number of trends with maximum lift above 2 and above 3."""
    return scoring.build_scorecard(
        _compute_study_lifts(Panel(spark, data_dir)), SET_AND_TREND
    )


def trend_chi_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test of each trend's segment distribution against the panel's."""
    return scoring.chi_squared_test(
        _compute_study_lifts(Panel(spark, data_dir)), SET_AND_TREND
    )


def trend_segment_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity and adoption rate for each trend and segment."""
    panel = Panel(spark, data_dir)
    members_df, authors_df = panel.with_segments(
        lambda: materialize(panel.study_members())
    )
    return scoring.compute_segment_overlap(
        members_df, authors_df, SEGMENTATIONS, SET_AND_TREND
    )


def cohort_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fashion label's follower-segment lift with a 95% confidence interval."""
    panel = Panel(spark, data_dir)
    lift_df = scoring.with_lift_interval(
        lift.compute_segment_lift(panel.cohorts(), panel.authors, trend=LABEL)
    )
    return lift_df.select(
        *LABEL,
        "segment",
        "members",
        "cohort_size",
        "overall_share",
        "lift",
        "lift_low",
        "lift_high",
    )


def monthly_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fashion label's follower-segment lift by month."""
    panel = Panel(spark, data_dir)
    return lift_variants.compute_monthly_lift(panel.fashion_facts(), panel.authors)


def in_season_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pattern trend's lift for all members and for those who posted it in season."""
    panel = Panel(spark, data_dir)
    return lift_variants.compute_in_season_lift(panel.pattern_members(), panel.authors)


def combined_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shoe brand lift per segment combination across the three standard segmentations."""
    panel = Panel(spark, data_dir)
    return lift_variants.compute_combined_lift(
        *panel.with_segments(panel.brand_members), SEGMENTATIONS
    )


def country_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fashion label's follower-segment lift, adjusted for author country."""
    panel = Panel(spark, data_dir)
    return lift_variants.compute_country_adjusted_lift(panel.cohorts(), panel.authors)


def lift_at_posting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fashion label's lift using its authors' follower segments as of posting time."""
    panel = Panel(spark, data_dir)
    updates_df = panel.table(schemas.FOLLOWER_UPDATES)
    return lift_variants.compute_point_in_time_lift(
        panel.posts, panel.fashion_labels(), updates_df
    )


def follower_bounds_sweep(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[tuple[int, int]] = CANDIDATE_BOUNDS,
) -> DataFrame:
    """Score each candidate pair of follower bounds by the resulting pattern trend lift."""
    panel = Panel(spark, data_dir)
    return scoring.sweep_follower_bounds(
        panel.pattern_members(), panel.authors, candidates
    )


def segment_adoption_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative adoption rate per fashion label, follower segment and month."""
    panel = Panel(spark, data_dir)
    return adoption.compute_adoption_curves(panel.cohorts(), panel.authors)


def segment_adoption_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each follower segment's adoption lag in days behind the earliest, per fashion label."""
    panel = Panel(spark, data_dir)
    return adoption.compute_adoption_timing(panel.cohorts(), panel.authors)


def _store_trend_members(members_df: DataFrame, label_type: str) -> str:
    store_dir = new_scratch_path(members_df.sparkSession, "trends")
    write_trends(members_df, store_dir, label_type)
    return trend_folder(store_dir, label_type)


def _compute_study_lifts(panel: Panel) -> DataFrame:
    return lift.compute_segment_lift(
        *panel.with_segments(panel.study_members), SEGMENTATIONS, SET_AND_TREND
    )
