"""Maintain monthly label counts and the list of seasonal trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendlift.operators.facts import count_monthly_image_posts
from trendlift.operators.seasonality import count_monthly_facts, find_seasonal_labels
from trendlift.settings import LABEL, STUDY_SEASONS, SeasonComparison
from trendlift.skew import HotKeys, salted_join
from trendlift.sources import files, schemas
from trendlift.sources.scratch import materialize
from trendlift.sources.versioned import VersionedTable
from trendlift.streaming.runtime import read_landing_stream, start, store_batch


def monthly_count_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(target, "monthly_counts"))


def trend_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(target, "trends"))


def start_seasonal_stream(
    spark: SparkSession,
    label_landing: str,
    posts: DataFrame,
    target: str,
    interval: str | None = None,
    *,
    test: SeasonComparison = STUDY_SEASONS,
    hot_images: HotKeys | None = None,
) -> StreamingQuery:
    """Count incoming labels by the months their images were posted and rerun the seasonality test.

    There is no watermark because labels count however late they arrive. The state is one counter
    per label and month. A new peak rescales a label's entire series, so both small tables are
    overwritten after every batch.
    """
    monthly_image_posts = materialize(count_monthly_image_posts(posts))
    labels = read_landing_stream(spark, label_landing, schemas.LABELS).select(
        "image_id", *LABEL
    )
    counts = count_monthly_facts(
        salted_join(labels, monthly_image_posts, "image_id", hot_left=hot_images)
    )
    stored_counts = monthly_count_table(spark, target)
    stored_trends = trend_table(spark, target)

    def write_counts_and_trends(all_counts: DataFrame, batch_id: int) -> None:
        store_batch(stored_counts.replace, all_counts, batch_id)
        stored_trends.replace(
            find_seasonal_labels(stored_counts.read(batch_id), test), batch_id
        )

    return start(
        counts.writeStream.outputMode("complete").foreachBatch(write_counts_and_trends),
        target,
        interval,
    )
