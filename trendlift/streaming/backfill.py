"""Backfill a streaming job by replaying historical data in its original arrival order."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlift.session import setting
from trendlift.sources import files
from trendlift.sources.scratch import new_scratch_path

# Approximate number of rows per backfill chunk, which bounds batch size and state size.
ROWS_PER_CHUNK = 2_000_000_000
_HELD_ROWS_PER_CORE = 1_500_000

_ROWS_PER_PARTITION = 250_000
_PARTITIONS_PER_CORE = 4

# Up to this many chunks, each one is filtered directly from the source table.
_MAX_SCANS = 8

# Most rows in state expire with their chunk. These settings release them immediately and let
# the next run load a snapshot instead of replaying the deltas.
_BACKFILL_STATE_CONF = {
    "spark.sql.streaming.maxBatchesToRetainInMemory": 1,
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": 1,
}


def backfill(
    history: Mapping[str, DataFrame],
    arrival_column: str,
    start_job: Callable[[], StreamingQuery],
    min_chunks: int = 2,
    holds_rows: bool = False,
) -> None:
    """Write each table to its landing folder in chunks, running the job after every chunk.

    ``history`` maps landing folders to tables. All tables are split at the same values of
    ``arrival_column`` so they stay in sync, with nulls first. The boundaries are persisted and
    each chunk is written only once, so an interrupted backfill can be rerun.

    Set ``holds_rows`` for a job that buffers every row of a batch in state, such as a
    stream-stream join. A longer history then produces more chunks instead of larger ones.
    """
    first_landing, first_table = next(iter(history.items()))
    spark = first_table.sparkSession
    boundaries_path = files.join_path(first_landing, "_backfill.json")
    total_rows = sum(table.count() for table in history.values())
    if not files.exists(spark, _chunk_path(first_landing, 0)):
        max_state_rows = _HELD_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        max_chunk_rows = (
            min(max_state_rows, ROWS_PER_CHUNK) if holds_rows else ROWS_PER_CHUNK
        )
        boundaries = _compute_chunk_boundaries(
            list(history.values()),
            arrival_column,
            max(min_chunks, math.ceil(total_rows / max_chunk_rows)),
        )
        files.write_text(spark, boundaries_path, [json.dumps(boundaries)])
    boundaries = json.loads(files.read_text(spark, boundaries_path))
    chunks_by_landing = {
        landing: _split_into_chunks(table, arrival_column, boundaries)
        for landing, table in history.items()
    }
    for chunk_index in range(len(boundaries) + 1):
        for landing, chunks in chunks_by_landing.items():
            if not files.is_write_complete(spark, _chunk_path(landing, chunk_index)):
                chunks[chunk_index].write.mode("overwrite").parquet(
                    _chunk_path(landing, chunk_index)
                )
        _start_with_sized_partitions(
            spark, start_job, total_rows, holds_rows
        ).awaitTermination()


def _start_with_sized_partitions(
    spark: SparkSession,
    start_job: Callable[[], StreamingQuery],
    rows: int,
    holds_rows: bool,
) -> StreamingQuery:
    """Start the job with shuffle partitions capped according to row count and cluster size.

    A stream's partition count is fixed on first start, and every batch commits each state
    partition. Each task also reports a metric for every state partition of the stream, so the
    size of a batch's task results grows quadratically with the partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions_key = "spark.sql.shuffle.partitions"
    max_partitions = min(
        max(cores, math.ceil(rows / _ROWS_PER_PARTITION)), _PARTITIONS_PER_CORE * cores
    )
    with ExitStack() as stack:
        if max_partitions < int(spark.conf.get(partitions_key)):
            stack.enter_context(setting(spark, partitions_key, max_partitions))
        for key, value in _BACKFILL_STATE_CONF.items():
            if holds_rows and spark.conf.get(key, None) is None:
                stack.enter_context(setting(spark, key, value))
        return start_job()


def _split_into_chunks(
    table: DataFrame, arrival_column: str, boundaries: list[str]
) -> list[DataFrame]:
    """Split a table into chunks. If there are many, stage them in one pass to avoid rescans."""
    predicates = _build_chunk_filters(table, arrival_column, boundaries)
    if len(predicates) <= _MAX_SCANS:
        return [table.filter(predicate) for predicate in predicates]
    chunk_index_expr = F.coalesce(
        *(F.when(predicate, index) for index, predicate in enumerate(predicates))
    )
    indexed_df = table.withColumn("delivery_number", chunk_index_expr)
    path = new_scratch_path(table.sparkSession, "deliveries")
    indexed_df.write.partitionBy("delivery_number").parquet(path)
    staged_df = table.sparkSession.read.schema(indexed_df.schema).parquet(path)
    return [
        staged_df.filter(F.col("delivery_number") == index).drop("delivery_number")
        for index in range(len(predicates))
    ]


def _chunk_path(landing: str, chunk_index: int) -> str:
    return files.join_path(landing, f"backfill-{chunk_index:06d}")


def _compute_chunk_boundaries(
    tables: list[DataFrame], arrival_column: str, num_chunks: int
) -> list[str]:
    """Return quantiles that split the rows evenly, as strings to avoid time zone conversion."""
    if any(arrival_column not in table.columns for table in tables):
        return []
    arrivals = reduce(
        DataFrame.union, (table.select(arrival_column) for table in tables)
    )
    probabilities = [step / num_chunks for step in range(1, num_chunks + 1)]
    quantiles = arrivals.agg(
        F.percentile_approx(arrival_column, probabilities, 10 * num_chunks).cast(
            "array<string>"
        )
    )
    return list(dict.fromkeys((quantiles.first()[0] or [])[:-1]))


def _build_chunk_filters(
    table: DataFrame, arrival_column: str, boundaries: list[str]
) -> list[Column]:
    if not boundaries:
        return [F.lit(True)]
    arrival = F.col(arrival_column)
    bounds = [
        F.lit(boundary).cast(table.schema[arrival_column].dataType)
        for boundary in boundaries
    ]
    range_filters = [
        (arrival > lower) & (arrival <= upper) for lower, upper in pairwise(bounds)
    ]
    return [
        arrival.isNull() | (arrival <= bounds[0]),
        *range_filters,
        arrival > bounds[-1],
    ]
