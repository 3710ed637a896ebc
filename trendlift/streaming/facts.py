"""Build facts with a stream-stream join of posts and labels.

The stream joins rows that arrive on time. When a row arrives behind the watermark, its matches
have been evicted from state, so it is stored for `compute_late_facts` to join in batch mode.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlift.functions.dates import to_event_time
from trendlift.operators.facts import PUBLICATION_DATE_COLUMN, flag_collabs
from trendlift.settings import LABEL
from trendlift.skew import HotKeys, find_hot_join_keys, salted_join
from trendlift.sources import files, schemas
from trendlift.sources.versioned import VersionedTable
from trendlift.streaming.runtime import (
    MAX_BATCH_BYTES,
    read_landing_batch,
    read_landing_stream,
    start,
    store_batch,
)

PAIRING_HOURS = 168
WATERMARK_DELAY = "24 hours"

_POST_COLUMNS = (
    "authorid",
    "post_id",
    "image_id",
    PUBLICATION_DATE_COLUMN,
    "is_collab",
    "post_loaded_at",
)
_LABEL_COLUMNS = ("image_id", *LABEL, "label_loaded_at")
_FACT_COLUMNS = (*_POST_COLUMNS[:4], *LABEL, *_POST_COLUMNS[4:], "label_loaded_at")

# Load times determine which rows match; the event-time columns only drive state eviction. Spark
# adds intervals to timestamps in the session time zone, so the event-time bound allows for DST.
_EVENT_TIME_TOLERANCE_HOURS = 3


def start_fact_stream(
    spark: SparkSession,
    post_landing: str,
    label_landing: str,
    target: str,
    interval: str | None = None,
    *,
    pairing_hours: int = PAIRING_HOURS,
    lateness: str = WATERMARK_DELAY,
    batch_bytes: int | None = MAX_BATCH_BYTES,
    hot_images: tuple[HotKeys, HotKeys] = ({}, {}),
) -> StreamingQuery:
    """Append a fact for each post and label of an image loaded at most ``pairing_hours`` apart.

    Either side may arrive first. Watermarks are based on ``loaded_at``, so state covers only the
    join window plus ``lateness``, the allowed delay for out-of-order files. Later rows are
    available from `read_late_rows`. Each batch reads up to ``batch_bytes`` per side.

    ``hot_images`` holds the hot keys for posts and labels, which are salted across state
    partitions. Restarts reuse the first run's hot keys, since rows only match with the same salts.
    """
    post_hot_keys, label_hot_keys = _get_or_create_hot_keys(spark, target, *hot_images)
    posts, labels = _prepare_join_inputs(
        read_landing_stream(spark, post_landing, schemas.POSTS, batch_bytes),
        read_landing_stream(spark, label_landing, schemas.LABELS, batch_bytes),
    )
    facts_and_inputs = (
        salted_join(
            _with_watermark(posts, "post", lateness),
            _with_watermark(labels, "label", lateness),
            "image_id",
            hot_left=post_hot_keys,
            hot_right=label_hot_keys,
        )
        .filter(_within_join_window("loaded_at", pairing_hours))
        .filter(
            _within_join_window("clock", pairing_hours + _EVENT_TIME_TOLERANCE_HOURS)
        )
        .select(*_FACT_COLUMNS)
        .unionByName(posts, allowMissingColumns=True)
        .unionByName(labels, allowMissingColumns=True)
    )

    def write_facts_and_late_rows(batch_df: DataFrame, batch_id: int) -> None:
        event_time = to_event_time(F.coalesce("post_loaded_at", "label_loaded_at"))
        is_late = event_time <= F.timestamp_millis(
            F.lit(_read_watermark_ms(spark, target, batch_id - 1))
        )
        store_batch(
            _output_table(spark, target).merge,
            batch_df.filter(_is_fact() | is_late),
            batch_id,
        )

    return start(
        facts_and_inputs.writeStream.foreachBatch(write_facts_and_late_rows),
        target,
        interval,
    )


def read_streamed_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the facts from all completed batches."""
    return _output_table(spark, target).read().filter(_is_fact())


def read_late_rows(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """Read the post rows and label rows that arrived too late for the streaming join."""
    output_df = _output_table(spark, target).read()
    posts = output_df.filter("label_loaded_at IS NULL")
    labels = output_df.filter("post_loaded_at IS NULL")
    return posts.select(*_POST_COLUMNS), labels.select(*_LABEL_COLUMNS)


def compute_late_facts(
    spark: SparkSession,
    post_landing: str,
    label_landing: str,
    target: str,
    pairing_hours: int = PAIRING_HOURS,
) -> DataFrame:
    """Compute facts for late rows by joining them against all data in the landing folders.

    Once the stream has caught up, these and the streamed facts cover every match exactly once.
    """
    late_posts, late_labels = read_late_rows(spark, target)
    posts, labels = _prepare_join_inputs(
        read_landing_batch(spark, post_landing, schemas.POSTS),
        read_landing_batch(spark, label_landing, schemas.LABELS),
    )

    def join_within_window(left: DataFrame, right: DataFrame) -> DataFrame:
        hot_left, hot_right = find_hot_join_keys(left, right, "image_id")
        joined = salted_join(
            left, right, "image_id", hot_left=hot_left, hot_right=hot_right
        )
        return joined.filter(_within_join_window("loaded_at", pairing_hours)).select(
            *_FACT_COLUMNS
        )

    return join_within_window(late_posts, labels).union(
        join_within_window(posts.exceptAll(late_posts), late_labels)
    )


def _output_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the table of facts and late rows. Each batch writes it once and never reads it."""
    return VersionedTable(spark, files.join_path(target, "facts"), max_changes=None)


def _is_fact() -> Column:
    return F.col("post_loaded_at").isNotNull() & F.col("label_loaded_at").isNotNull()


def _prepare_join_inputs(
    posts: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    not_null_filter = "image_id IS NOT NULL AND loaded_at IS NOT NULL"
    posts = flag_collabs(posts.filter(not_null_filter)).withColumnRenamed(
        "loaded_at", "post_loaded_at"
    )
    labels = labels.filter(not_null_filter).withColumnRenamed(
        "loaded_at", "label_loaded_at"
    )
    return posts.select(*_POST_COLUMNS), labels.select(*_LABEL_COLUMNS)


def _read_watermark_ms(spark: SparkSession, target: str, batch_id: int) -> int:
    """Return a batch's watermark in milliseconds, the late-row cutoff for the next batch's join.

    It is read from the checkpoint because query progress reports do not survive a restart.
    """
    if batch_id < 0:
        return 0
    offset_log_entry = files.read_text(
        spark, files.join_path(target, "checkpoint", "offsets", str(batch_id))
    )
    return json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"]


def _within_join_window(column_suffix: str, hours: int) -> Column:
    max_gap = F.expr(f"INTERVAL {int(hours)} HOURS")
    post_time = F.col(f"post_{column_suffix}")
    label_time = F.col(f"label_{column_suffix}")
    return (label_time >= post_time - max_gap) & (label_time <= post_time + max_gap)


def _with_watermark(df: DataFrame, side: str, lateness: str) -> DataFrame:
    event_time = to_event_time(F.col(f"{side}_loaded_at"))
    return df.withColumn(f"{side}_clock", event_time).withWatermark(
        f"{side}_clock", lateness
    )


def _get_or_create_hot_keys(
    spark: SparkSession, target: str, *hot_keys_per_side: HotKeys
) -> list[HotKeys]:
    path = files.join_path(target, "hot_images.json")
    if not files.exists(spark, files.join_path(target, "checkpoint")):
        files.write_text(
            spark,
            path,
            [json.dumps([list(hot_keys.items()) for hot_keys in hot_keys_per_side])],
        )
    return [dict(items) for items in json.loads(files.read_text(spark, path))]
