"""Resize Arrow batches within a task to a target row count or cost."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch(
    batches: Iterable[pa.RecordBatch],
    limit: int,
    cost_fn: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> Iterator[pa.Table]:
    """Regroup rows into tables, ending each at the row where its total cost reaches ``limit``.

    ``cost_fn`` returns the cost of each row in a batch. By default, every row costs 1.
    """
    buffered, threshold = [], limit
    for batch in batches:
        cum_cost = np.cumsum(
            cost_fn(batch) if cost_fn else np.ones(len(batch), dtype=np.int64)
        )
        start = 0
        while (end := np.searchsorted(cum_cost, threshold)) < len(batch):
            yield pa.Table.from_batches([*buffered, batch[start : end + 1]])
            buffered = []
            threshold = cum_cost[end] + limit
            start = end + 1
        if start < len(batch):
            buffered.append(batch[start:])
        if len(batch):
            threshold -= cum_cost[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)
