"""Queries that upsert into and incrementally refresh stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.jobs import upserts
from trendlift.jobs.refresh import IncrementalFacts
from trendlift.plans.panel import Panel
from trendlift.sources import schemas
from trendlift.sources.scratch import new_scratch_path

LOAD_CUTOFFS = ("2024-01-01", "2024-02-01")


def upsert_post_images(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert re-crawled and new post rows into the post table in the ``target`` directory."""
    panel = Panel(spark, data_dir)
    target = target or new_scratch_path(spark, "posts")
    upserts.seed_posts(panel.posts, target)
    return upserts.upsert_post_updates(panel.table(schemas.POST_UPDATES), target)


def upsert_author_followers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest follower counts and segments into the table in ``target``."""
    panel = Panel(spark, data_dir)
    target = target or new_scratch_path(spark, "followers")
    upserts.seed_followers(panel.authors, target)
    merged = upserts.upsert_follower_readings(
        panel.table(schemas.FOLLOWER_UPDATES), target
    )
    return merged.drop("update_id")


def refresh_author_shares(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = LOAD_CUTOFFS
) -> DataFrame:
    """Build facts and content shares incrementally, then compare the latest and initial shares."""
    panel = Panel(spark, data_dir)
    store = IncrementalFacts(spark, new_scratch_path(spark, "refresh"), panel.taxonomy)
    store.catch_up(panel.posts, panel.labels, cutoffs)
    initial_shares = store.shares.read(version=0).select(
        "authorid",
        F.col("images").alias("first_images"),
        F.col("prop_sport_posts").alias("first_prop_sport_posts"),
    )
    latest_shares = store.shares.read().drop("collab_images", "sport_images")
    return latest_shares.join(initial_shares, "authorid", "left").fillna(
        0, initial_shares.columns[1:]
    )
