"""Trend detection queries for individual labels."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.jobs.prepare import CLOTHING_FACTS, FACTS, write_facts
from trendlift.jobs.trends import detect_cohorts, detect_seasonal
from trendlift.operators import seasonality
from trendlift.operators.facts import filter_clothing, build_weighted_facts
from trendlift.plans.panel import Panel
from trendlift.session import run_concurrently
from trendlift.settings import LABEL, STUDY_SEASONS
from trendlift.sources.scratch import new_scratch_path
from trendlift.sources.tables import (
    read_partitioned_table,
    table_path,
    write_partitioned_table,
)
from trendlift.sources.trend_store import read_all_trends


def detect_seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the patterns whose volume differs between summer and winter, with their authors."""
    return _detect_seasonal(Panel(spark, data_dir), "pattern")


def detect_seasonal_shoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the shoe styles whose volume differs between summer and winter, with their authors."""
    return _detect_seasonal(Panel(spark, data_dir), "shoe")


def detect_shoe_brand_cohorts(
    spark: SparkSession, data_dir: str, label_type: str = "shoe_brand"
) -> DataFrame:
    """Store one trend per label of ``label_type``, containing every author who posted it."""
    panel = Panel(spark, data_dir)
    prepared_dir = _prepare(
        filter_clothing(panel.facts_of(label_type), panel.taxonomy), CLOTHING_FACTS
    )
    members_df = detect_cohorts(
        spark, prepared_dir, new_scratch_path(spark, "trends"), label_type
    )
    return members_df.select("trend_name", "authorid")


def detect_label_cohorts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each fashion label's author cohort under ``target``, partitioned by label type."""
    path = table_path(target or new_scratch_path(spark, "cohorts"), "label_cohorts")
    write_partitioned_table(Panel(spark, data_dir).cohorts(), path, "label_type")
    return read_partitioned_table(spark, path, "label_type")


def replace_trend_sets(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Store pattern and shoe trends, overwrite patterns using ``threshold``, and count members."""
    label_types = ("pattern", "shoe")
    prepared_dir = _prepare(Panel(spark, data_dir).facts_of(*label_types), FACTS)
    store_dir = new_scratch_path(spark, "trends")
    detect = partial(detect_seasonal, spark, prepared_dir, store_dir)
    run_concurrently(spark, [partial(detect, label_type) for label_type in label_types])
    detect("pattern", replace(STUDY_SEASONS, threshold=threshold))
    members_df = read_all_trends(spark, store_dir)
    return members_df.groupBy("label_type", "trend_name").agg(
        F.count("*").alias("members")
    )


def monthly_label_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's monthly volume, zero-filled and min-max scaled to [0, 1]."""
    series_df = seasonality.build_label_series(
        _count_monthly_facts(Panel(spark, data_dir))
    )
    return series_df.select(*LABEL, "month_start", "fact_count", "scaled_count")


def rank_seasonal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labels by seasonality and rank them within each type, from summer to winter."""
    scores_df = seasonality.score_seasonality(
        _count_monthly_facts(Panel(spark, data_dir))
    )
    ranked_df = seasonality.rank_by_season(scores_df)
    return ranked_df.select(
        *LABEL, "summer_mean", "winter_mean", "diff", "season", "label_rank"
    )


def recurring_seasonal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seasonal labels for each year and flag recurring trends."""
    return seasonality.detect_yearly_seasons(
        _count_monthly_facts(Panel(spark, data_dir))
    )


def seasonal_author_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seasonal labels by the share of active authors who post them."""
    return seasonality.detect_seasons_by_author_share(
        Panel(spark, data_dir).fashion_facts()
    )


def _count_monthly_facts(panel: Panel) -> DataFrame:
    return seasonality.count_monthly_facts(
        build_weighted_facts(panel.posts, panel.labels)
    )


def _prepare(facts_df: DataFrame, table_name: str) -> str:
    """Write only the facts one detection run needs to a scratch directory and return its path."""
    prepared_dir = new_scratch_path(facts_df.sparkSession, "prepared")
    write_facts(facts_df, prepared_dir, table_name)
    return prepared_dir


def _detect_seasonal(panel: Panel, label_type: str) -> DataFrame:
    prepared_dir = _prepare(panel.facts_of(label_type), FACTS)
    members_df = detect_seasonal(
        panel.spark, prepared_dir, new_scratch_path(panel.spark, "trends"), label_type
    )
    return members_df.select("trend_name", "season", "label_name", "authorid")
