"""Upsert changes into the post and follower tables without a full reload from the warehouse.

Both merges are idempotent, and batches can be applied in any order. Each writes only the changed
rows as a new version, so the previous version stays readable until the merge completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlift.operators.authors import get_max_followers
from trendlift.operators.facts import PUBLICATION_DATE_COLUMN, published_at
from trendlift.operators.followers import get_latest_readings
from trendlift.operators.updates import (
    POST_KEY,
    get_latest_post_rows,
    filter_newer_than_stored,
    parse_update_dates,
    get_rejected_updates,
)
from trendlift.sources import files
from trendlift.sources.schemas import POST_COLUMNS
from trendlift.sources.versioned import VersionedTable


def post_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, files.join_path(base_dir, "posts"), POST_KEY, repeated_keys=True
    )


def follower_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(base_dir, "followers"), ["authorid"])


def quarantine_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    """Return the table of rejected post updates, stored as received with a ``reason`` column."""
    return VersionedTable(spark, files.join_path(base_dir, "quarantine"), ["update_id"])


def seed_posts(posts: DataFrame, base_dir: str) -> None:
    """Initialize the post table from a warehouse snapshot, unless it already exists."""
    seed_df = posts.withColumn(PUBLICATION_DATE_COLUMN, published_at(posts)).select(
        *POST_COLUMNS, F.lit(None).cast("long").alias("update_id")
    )
    post_table(posts.sparkSession, base_dir).replace(seed_df, version=0)


def upsert_post_updates(updates: DataFrame, base_dir: str) -> DataFrame:
    """Upsert the latest update for each post and image, and return the updated table."""
    spark = updates.sparkSession
    table = post_table(spark, base_dir)
    changes = filter_newer_than_stored(
        get_latest_post_rows(updates), table.read(), POST_KEY, ["update_id"]
    )
    quarantine_table(spark, base_dir).merge(get_rejected_updates(updates))
    table.merge(changes)
    return table.read()


def validate_update_dates(updates: DataFrame, base_dir: str) -> DataFrame:
    """Parse the dates of post updates, and quarantine updates with unparseable dates."""
    invalid_updates = get_rejected_updates(updates).filter(
        F.col("reason") == "bad_date"
    )
    quarantine_table(updates.sparkSession, base_dir).merge(invalid_updates)
    return parse_update_dates(updates)


def seed_followers(authors: DataFrame, base_dir: str) -> None:
    """Initialize the follower table with each author's maximum count, unless it already exists."""
    seed_df = get_max_followers(authors).withColumns(
        {
            "observed_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("long"),
        }
    )
    follower_table(authors.sparkSession, base_dir).replace(seed_df, version=0)


def upsert_follower_readings(updates: DataFrame, base_dir: str) -> DataFrame:
    """Upsert each author's latest follower count and segment, and return the updated table."""
    table = follower_table(updates.sparkSession, base_dir)
    sequence_cols = ["observed_at", "update_id"]
    table.merge(
        filter_newer_than_stored(
            get_latest_readings(updates), table.read(), ["authorid"], sequence_cols
        )
    )
    return table.read()
