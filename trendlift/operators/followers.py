"""Follower counts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.segments import follower_segment
from trendlift.operators.windows import with_previous_non_null
from trendlift.settings import BASELINE
from trendlift.skew import HotKeys, hot_keys


def clean_follower_readings(updates: DataFrame) -> DataFrame:
    """Drop incomplete readings and deduplicate by author and time, keeping the max update ID."""
    return (
        updates.dropna(subset=["authorid", "observed_at", "nb_followers"])
        .groupBy("authorid", "observed_at")
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("nb_followers", "update_id").alias("nb_followers"),
        )
    )


def get_latest_readings(updates: DataFrame) -> DataFrame:
    """Return each author's most recently observed follower count and its segment."""
    return (
        updates.dropna(subset=["authorid", "observed_at", "nb_followers"])
        .groupBy("authorid")
        .agg(
            F.max(F.struct("observed_at", "update_id", "nb_followers")).alias("latest")
        )
        .select("authorid", "latest.*")
        .withColumn(BASELINE, follower_segment(F.col("nb_followers")))
    )


def join_segment_as_of(
    events: DataFrame, time_column: str, updates: DataFrame, hot_event_keys: HotKeys
) -> DataFrame:
    """Add to each event the ``segment`` of its author's latest reading at or before its time.

    Events and readings are unioned and sorted by ``time_column`` per author. This keeps the work
    linear, whereas a range join would pair every event with every earlier reading.
    ``hot_event_keys`` holds the author IDs that are hot keys in ``events``.
    """
    readings = clean_follower_readings(updates).select(
        "authorid",
        F.col("observed_at").alias(time_column),
        follower_segment(F.col("nb_followers")).alias("_reading"),
    )
    timeline = events.unionByName(readings, allowMissingColumns=True)
    tiebreakers = [
        name for name in events.columns if name not in ("authorid", time_column)
    ]
    order = [time_column, F.col("_reading").asc_nulls_last(), *tiebreakers]
    hot_authors = {**hot_event_keys, **hot_keys(updates, "authorid")}
    filled = with_previous_non_null(
        timeline, "authorid", order, F.col("_reading"), "segment", hot_authors
    )
    return filled.filter(F.col("_reading").isNull()).drop("_reading")


def build_segment_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per author and run of readings in the same segment.

    ``valid_to`` is the start of the next interval, or null for the current one.
    """
    hot_authors = hot_keys(updates, "authorid")
    readings = clean_follower_readings(updates).select(
        "authorid",
        "observed_at",
        follower_segment(F.col("nb_followers")).alias("segment"),
    )
    # In descending order, the first pass finds the next reading and the second the interval's end.
    descending_order = [F.desc("observed_at")]
    with_next = with_previous_non_null(
        readings,
        "authorid",
        descending_order,
        F.struct("observed_at", "segment"),
        "following",
        hot_authors,
    )
    changed_at = F.when(
        F.col("following.segment") != F.col("segment"), F.col("following.observed_at")
    )
    return (
        with_previous_non_null(
            with_next,
            "authorid",
            descending_order,
            changed_at,
            "later_change",
            hot_authors,
        )
        .groupBy(
            "authorid",
            F.coalesce(changed_at, "later_change").alias("valid_to"),
            "segment",
        )
        .agg(F.min("observed_at").alias("valid_from"), F.count("*").alias("readings"))
        .select("authorid", "valid_from", "valid_to", "segment", "readings")
    )
