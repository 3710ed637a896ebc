"""Memory usage of MinHash band key computation in a Python worker."""

import tracemalloc

import numpy as np
import pyarrow as pa

from trendlift.operators import lookalikes


def make_label_sets_batch(num_rows):
    rng = np.random.default_rng(0)
    labels = [
        rng.choice(500, size, replace=False) for size in rng.integers(10, 200, num_rows)
    ]
    return pa.record_batch(
        {"style": [str(i) for i in range(num_rows)], "labels": labels}
    )


def test_hashing_full_batch_of_large_sets_stays_within_memory_limit():
    batch = make_label_sets_batch(10_000)
    tracemalloc.start()
    try:
        hashed_count = sum(map(len, lookalikes._compute_band_keys([batch], (20, 16))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert hashed_count == len(batch) and peak_bytes < 16 << 20


def test_band_keys_are_independent_of_slice_boundaries(monkeypatch):
    batch = make_label_sets_batch(50)
    expected = pa.Table.from_batches(lookalikes._compute_band_keys([batch], (7, 5)))
    monkeypatch.setattr(lookalikes, "_HASHES_PER_SLICE", 300)
    assert (
        pa.Table.from_batches(
            lookalikes._compute_band_keys([batch[:9], batch[9:]], (7, 5))
        )
        == expected
    )
