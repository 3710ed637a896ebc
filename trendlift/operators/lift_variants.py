"""Lift variants: monthly, in-season, country-adjusted, combined-segment and point-in-time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlift.functions.dates import month_start
from trendlift.functions.segments import normalize_country
from trendlift.functions.statistics import lift_ratio
from trendlift.operators.facts import published_at
from trendlift.operators.followers import join_segment_as_of
from trendlift.operators.lift import (
    count_members_by_cell,
    compute_lift_from_cells,
    count_population_by,
    compute_segment_lift,
)
from trendlift.settings import BASELINE, LABEL
from trendlift.skew import hot_keys
from trendlift.sources.scratch import materialize


def compute_monthly_lift(
    facts: DataFrame, authors: DataFrame, segment_column: str = BASELINE
) -> DataFrame:
    """Compute lift per label and month, using that month's active authors as the population."""
    weights = count_population_by(
        authors, "authorid", F.col(segment_column).alias("segment")
    ).dropna()
    activity = materialize(
        facts.select(
            *LABEL, "authorid", month_start(published_at(facts)).alias("month_start")
        )
        .filter(F.col("month_start").isNotNull())
        .distinct()
        .join(weights, "authorid")
    )
    population = (
        activity.drop(*LABEL)
        .distinct()
        .groupBy("month_start", "segment")
        .agg(F.sum("author_rows").alias("segment_size"))
        .withColumn(
            "population_size",
            F.sum("segment_size").over(Window.partitionBy("month_start")),
        )
    )
    return (
        activity.groupBy(*LABEL, "month_start", "segment")
        .agg(F.sum("author_rows").alias("members"))
        .withColumn(
            "cohort_size",
            F.sum("members").over(Window.partitionBy(*LABEL, "month_start")),
        )
        .join(population, ["month_start", "segment"])
        .withColumn("lift", lift_ratio().value())
        .select(*LABEL, "month_start", "segment", "members", "cohort_size", "lift")
    )


def compute_in_season_lift(
    members: DataFrame, authors: DataFrame, segment_column: str = BASELINE
) -> DataFrame:
    """Compute each seasonal trend's lift for all members and for those who posted in season."""
    scopes = F.when(F.col("posted_in_season"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    scoped_members = members.select(
        "trend_name", "authorid", F.explode(scopes).alias("narrow")
    )
    lifts = compute_segment_lift(
        scoped_members, authors, [segment_column], ["narrow", "trend_name"]
    )
    measures = [
        F.max(
            F.when(F.col("narrow") == in_season_only, F.col(measure)).otherwise(0)
        ).alias(prefix + measure)
        for measure in ("members", "lift")
        for in_season_only, prefix in ((False, ""), (True, "season_"))
    ]
    return lifts.groupBy("trend_name", "segment").agg(*measures)


def compute_combined_lift(
    members: DataFrame, authors: DataFrame, segmentations: Sequence[str]
) -> DataFrame:
    """Compute lift for each segment combination that has members, ranked within each trend."""
    columns = list(segmentations)
    population = authors.dropna(subset=columns)
    cell_sizes = count_population_by(population, *columns).withColumnRenamed(
        "author_rows", "cell_size"
    )
    trend_window = Window.partitionBy("trend_name")
    lift = lift_ratio(segment_size="cell_size")
    return (
        count_members_by_cell(members, population, columns)
        .join(cell_sizes, columns)
        .withColumn("cohort_size", F.sum("members").over(trend_window))
        .withColumn("population_size", cell_sizes.agg(F.sum("cell_size")).scalar())
        .withColumns({"lift": lift.value(), "exact_lift": lift.sort_key()})
        .withColumn(
            "cell_rank", F.rank().over(trend_window.orderBy(F.desc("exact_lift")))
        )
        .select("trend_name", *columns, "members", "cell_size", "lift", "cell_rank")
    )


def compute_country_adjusted_lift(
    members: DataFrame,
    authors: DataFrame,
    segment_column: str = BASELINE,
    trend_columns: Sequence[str] = LABEL,
) -> DataFrame:
    """Compute the ratio of observed members to those expected from the cohort's country mix."""
    population = authors.dropna(subset=[segment_column])
    population = population.withColumn("country", normalize_country(F.col("country")))
    cell_counts = materialize(
        count_members_by_cell(
            members, population, ["country", segment_column], trend_columns
        )
    )
    share = F.col("author_rows") / F.sum("author_rows").over(
        Window.partitionBy("country")
    )
    segment = F.col(segment_column).cast("string").alias("segment")
    shares_by_country = count_population_by(population, "country", segment).withColumn(
        "share", share
    )
    expected = (
        cell_counts.select(*trend_columns, "country", "members")
        .join(shares_by_country, "country")
        .groupBy(*trend_columns, "segment")
        .agg(F.sum(F.col("members") * F.col("share")).alias("expected_members"))
    )
    return (
        compute_lift_from_cells(
            cell_counts, population, [segment_column], trend_columns
        )
        .filter(F.col("cohort_size") > 0)
        .join(expected, [*trend_columns, "segment"], "left")
        .select(
            *trend_columns,
            "segment",
            "members",
            F.zeroifnull("expected_members").alias("expected_members"),
            F.try_divide("members", "expected_members").alias("adjusted_lift"),
        )
    )


def compute_point_in_time_lift(
    posts: DataFrame, labels: DataFrame, follower_snapshots: DataFrame
) -> DataFrame:
    """Compute lift over image posts, using each author's follower segment as of posting time."""
    image_posts = (
        posts.select("authorid", "image_id", published_at(posts).alias("shown_at"))
        .dropna()
        .distinct()
    )
    segmented_posts = join_segment_as_of(
        image_posts, "shown_at", follower_snapshots, hot_keys(posts, "authorid")
    )
    counts_by_image = materialize(
        segmented_posts.filter(F.col("segment").isNotNull())
        .groupBy("image_id", "segment")
        .count()
    )
    segment_sizes = counts_by_image.groupBy("segment").agg(
        F.sum("count").alias("segment_size")
    )
    return (
        counts_by_image.join(labels.select("image_id", *LABEL).distinct(), "image_id")
        .groupBy(*LABEL, "segment")
        .agg(F.sum("count").alias("showings"))
        .withColumn("cohort_size", F.sum("showings").over(Window.partitionBy(*LABEL)))
        .join(segment_sizes, "segment")
        .withColumn("population_size", counts_by_image.agg(F.sum("count")).scalar())
        .select(
            *LABEL, "segment", "showings", lift_ratio("showings").value().alias("lift")
        )
    )
