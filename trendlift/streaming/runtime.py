"""Helpers for reading landing folders and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlift.sources import files
from trendlift.sources.schemas import get_schema_ddl

# A backlog is processed in micro-batches of this size.
MAX_BATCH_BYTES = 256 << 30


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a landing folder as a stream, using the input table's declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(table_name)).option(
        "recursiveFileLookup", True
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder)


def read_landing_batch(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all files currently in a landing folder as a batch DataFrame."""
    return spark.read.schema(get_schema_ddl(table_name)).parquet(
        folder, recursiveFileLookup=True
    )


def start(
    writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``target``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = files.join_path(target, "checkpoint")
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def store_batch(
    write: Callable[[DataFrame, int], bool], batch_df: DataFrame, batch_id: int
) -> None:
    """Write the output of a stateful batch as table version ``batch_id``.

    After a restart, Spark may replay a batch whose version is already written. The batch must
    still be evaluated to update the query's state.
    """
    if not write(batch_df, batch_id):
        batch_df.write.format("noop").mode("append").save()
