"""Shuffle many small rows between Arrow tasks as a few compressed Arrow IPC payloads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHARD_PAYLOAD_SCHEMA = "shard int, parcel binary"


def serialize_by_shard(table: pa.Table, shards: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize each shard's rows into a single `SHARD_PAYLOAD_SCHEMA` row."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for shard, row_indices in group_indices_by_value(shards):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table.take(row_indices))
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "parcel": [sink.getvalue().to_pybytes()],
            }
        )


def map_shards(
    df: DataFrame,
    shards: int,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's rows from `serialize_by_shard`, with one task per shard."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        tables = [
            pa.ipc.open_stream(payload.as_py(), options=options).read_all()
            for batch in batches
            for payload in batch["parcel"]
        ]
        if tables:
            shard_table = pa.concat_tables(tables).combine_chunks()
            tables.clear()
            yield from func(shard_table)

    return df.repartitionById(shards, "shard").mapInArrow(process_partition, schema)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))
