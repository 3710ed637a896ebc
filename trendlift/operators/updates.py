"""Validation and deduplication of update batches before they are upserted into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlift.functions.dates import date_status, month_start, parse_timestamp
from trendlift.operators.facts import PUBLICATION_DATE_COLUMN
from trendlift.sources.schemas import POST_COLUMNS

POST_KEY = ("post_id", "image_id")


def parse_update_dates(updates: DataFrame) -> DataFrame:
    """Return one row per update with its date parse status, parsed timestamp and month."""
    raw_date = F.col(PUBLICATION_DATE_COLUMN)
    return (
        updates.select("update_id", raw_date)
        .distinct()
        .select(
            "update_id",
            date_status(raw_date).alias("date_status"),
            parse_timestamp(raw_date).alias("published_at"),
        )
        .withColumn("month_start", month_start(F.col("published_at")))
    )


def rejection_reason() -> Column:
    """Return the reason a post update is rejected, or null if it is valid."""
    return F.when(
        date_status(F.col(PUBLICATION_DATE_COLUMN)) == "bad", "bad_date"
    ).when(F.col("post_id").isNull() | F.col("image_id").isNull(), "null_key")


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct rejected post updates with their original values and a ``reason``."""
    validated = updates.withColumn("reason", rejection_reason())
    return validated.filter(F.col("reason").isNotNull()).distinct()


def get_latest_post_rows(updates: DataFrame) -> DataFrame:
    """Return the valid update with the highest id per post and image, as a post row."""
    value_cols = [name for name in POST_COLUMNS if name not in POST_KEY]
    return (
        updates.filter(rejection_reason().isNull())
        .groupBy(*POST_KEY)
        .agg(F.max_by(F.struct("update_id", *value_cols), "update_id").alias("latest"))
        .select(*POST_KEY, "latest.*")
        .withColumn(
            PUBLICATION_DATE_COLUMN, parse_timestamp(F.col(PUBLICATION_DATE_COLUMN))
        )
        .select(*POST_COLUMNS, "update_id")
    )


def filter_newer_than_stored(
    updates: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    sequence_cols: Sequence[str],
) -> DataFrame:
    """Keep updates that have a new key or are newer than the stored row by ``sequence_cols``.

    Stored rows that were never updated have a null sequence, so any update supersedes them. This
    check makes upserts idempotent and allows batches to be applied out of order.
    """
    stored_versions = stored.filter(F.col(sequence_cols[0]).isNotNull()).select(
        *keys, F.struct(*sequence_cols).alias("_applied")
    )
    return (
        updates.join(stored_versions, list(keys), "left")
        .filter(
            F.col("_applied").isNull() | (F.struct(*sequence_cols) > F.col("_applied"))
        )
        .select(stored.columns)
    )
