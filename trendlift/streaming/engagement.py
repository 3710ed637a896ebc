"""Incrementally update engagement statistics for each author."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlift.operators.authors import engagement_aggregates
from trendlift.operators.facts import PUBLICATION_DATE_COLUMN
from trendlift.sources import files, schemas
from trendlift.sources.versioned import VersionedTable
from trendlift.streaming.runtime import read_landing_stream, start, store_batch


def engagement_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, files.join_path(target, "engagement"), ["authorid"])


def start_engagement_stream(
    spark: SparkSession, post_landing: str, target: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate incoming post rows per author and upsert the authors updated in each batch.

    The state holds a few values per author, and rows are partially aggregated before the shuffle,
    so high-volume accounts do not cause skew.
    """
    posts = read_landing_stream(spark, post_landing, schemas.POSTS)
    author_stats = (
        posts.filter(F.col("authorid").isNotNull())
        .groupBy("authorid")
        .agg(
            *engagement_aggregates(posts),
            F.max(PUBLICATION_DATE_COLUMN).alias("last_posted"),
        )
    )
    table = engagement_table(spark, target)
    writer = author_stats.writeStream.outputMode("update")
    return start(
        writer.foreachBatch(
            lambda batch_df, batch_id: store_batch(table.merge, batch_df, batch_id)
        ),
        target,
        interval,
    )
