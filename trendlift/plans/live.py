"""Queries that backfill each streaming job from the stored tables and return its output table.

Pass a ``target`` directory to make a job resumable. Once resumed, it reads new files from
``<target>/landing``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendlift.plans.panel import Panel
from trendlift.skew import hot_keys, find_hot_join_keys
from trendlift.sources import files, schemas
from trendlift.sources.scratch import new_scratch_path
from trendlift.streaming import cohorts, engagement, facts, history, seasonal
from trendlift.streaming.backfill import backfill


def stream_post_label_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join incoming post rows to the image labels loaded within a week of them."""
    panel = Panel(spark, data_dir)
    target, posts_dir, labels_dir = _prepare_job_folders(
        spark, target, schemas.POSTS, schemas.LABELS
    )
    hot_images = find_hot_join_keys(panel.posts, panel.labels, "image_id")
    job = partial(
        facts.start_fact_stream,
        spark,
        posts_dir,
        labels_dir,
        target,
        hot_images=hot_images,
    )
    # Each load is bounded in size and its files are unordered, so read them in one micro-batch.
    uncapped_job = partial(job, batch_bytes=None)
    tables = {posts_dir: panel.posts, labels_dir: panel.labels}
    backfill(tables, "loaded_at", uncapped_job, holds_rows=True)
    return facts.read_streamed_facts(spark, target)


def stream_seasonal_trends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update monthly label counts and seasonal trends as detections arrive."""
    panel = Panel(spark, data_dir)
    target, landing_dir = _prepare_job_folders(spark, target, schemas.LABELS)
    hot_images = hot_keys(panel.labels, "image_id")
    job = partial(
        seasonal.start_seasonal_stream,
        spark,
        landing_dir,
        panel.posts,
        target,
        hot_images=hot_images,
    )
    backfill({landing_dir: panel.labels}, "loaded_at", job)
    return seasonal.trend_table(spark, target).read()


def stream_cohort_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add authors to fashion label cohorts as their posts arrive, exactly once per cohort."""
    panel = Panel(spark, data_dir)
    target, landing_dir = _prepare_job_folders(spark, target, schemas.POSTS)
    job = partial(
        cohorts.start_cohort_stream,
        spark,
        landing_dir,
        panel.labels,
        panel.taxonomy,
        target,
    )
    backfill({landing_dir: panel.posts}, "loaded_at", job)
    return cohorts.member_table(spark, target).read()


def stream_author_engagement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each author's post count, engagement and collaboration count as posts arrive."""
    target, landing_dir = _prepare_job_folders(spark, target, schemas.POSTS)
    job = partial(engagement.start_engagement_stream, spark, landing_dir, target)
    backfill({landing_dir: Panel(spark, data_dir).posts}, "loaded_at", job)
    return engagement.engagement_table(spark, target).read()


def stream_brand_lift(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each shoe brand's lift by follower segment as detections arrive."""
    panel = Panel(spark, data_dir)
    target, landing_dir = _prepare_job_folders(spark, target, schemas.LABELS)
    job = partial(
        cohorts.start_lift_stream,
        spark,
        landing_dir,
        panel.posts,
        panel.authors,
        target,
    )
    backfill({landing_dir: panel.labels}, "loaded_at", job)
    return cohorts.lift_table(spark, target).read()


def stream_segment_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each author's follower segment history as readings arrive, including late data."""
    target, landing_dir = _prepare_job_folders(spark, target, schemas.FOLLOWER_UPDATES)
    job = partial(history.start_history_stream, spark, landing_dir, target)
    backfill(
        {landing_dir: Panel(spark, data_dir).table(schemas.FOLLOWER_UPDATES)},
        "update_id",
        job,
    )
    return history.history_table(spark, target).read()


def _prepare_job_folders(
    spark: SparkSession, target: str | None, *tables: str
) -> list[str]:
    """Return the job's target path followed by a landing path under it for each table."""
    target = target or new_scratch_path(spark, "stream")
    return [target, *(files.join_path(target, "landing", table) for table in tables)]
