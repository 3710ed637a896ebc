"""Maintain each author's follower segment history, including late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendlift.operators.followers import build_segment_history, clean_follower_readings
from trendlift.skew import hot_keys, salted_join
from trendlift.sources import files, schemas
from trendlift.sources.scratch import materialize, short_lived_tables
from trendlift.sources.versioned import VersionedTable
from trendlift.streaming.runtime import read_landing_stream, start


def history_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(
        spark, files.join_path(target, "history"), ["authorid"], repeated_keys=True
    )


def start_history_stream(
    spark: SparkSession, reading_landing: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Store incoming readings and rebuild the segment history of the affected authors.

    A late reading can split or merge any earlier interval, so all readings must be retained.
    They are stored in a table because a single author could have too many for per-key state.
    """
    readings = VersionedTable(
        spark, files.join_path(target, "readings"), bucket_by="authorid"
    )
    history = history_table(spark, target)

    @short_lived_tables(spark)
    def update_history(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = clean_follower_readings(batch_df)
        readings.merge(new_readings, batch_id)
        affected_readings = readings.read(batch_id, near=new_readings)
        if batch_id > 0:
            authors = new_readings.select("authorid").distinct()
            hot_authors = hot_keys(affected_readings, "authorid")
            affected_readings = materialize(
                salted_join(
                    affected_readings,
                    authors,
                    "authorid",
                    "left_semi",
                    hot_left=hot_authors,
                )
            )
        history.merge(build_segment_history(affected_readings), batch_id)

    stream = read_landing_stream(spark, reading_landing, schemas.FOLLOWER_UPDATES)
    return start(stream.writeStream.foreachBatch(update_history), target, interval)
