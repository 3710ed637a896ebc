"""Distributed truncated SVD of a sparse matrix with any number of rows and columns.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). The matrix is partitioned
into row blocks. Each iteration joins a block to the vectors of its columns and sums the partial
products, so a vector is shuffled once per block rather than once per entry. The matrix and vectors
stay distributed; only a ``size`` x ``size`` Gram matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlift.functions.batches import rebatch
from trendlift.functions.vectors import as_lists, as_matrix
from trendlift.skew import estimate_num_partitions
from trendlift.sources.scratch import lookup_join, materialize, drop_materialized

# Eigenvalues below this fraction of the largest are treated as numerical noise.
_RANK_TOLERANCE = 1e-12

# Each row counts as extra entries towards the block size, since a task holds a vector for it.
_ENTRIES_PER_BLOCK = 2_000_000
_ROW_OVERHEAD = 8


class _Block(NamedTuple):
    """A block's COO entries for the columns that have a vector; ``columns`` indexes ``vectors``."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray


def compute_row_vectors(
    entries: DataFrame, factors: DataFrame, row: str, column: str, size: int
) -> DataFrame:
    """Compute each row's ``vector`` as the weighted sum of its columns' materialized factors."""
    blocks = _entries_to_blocks(entries, row, column)
    sums = project_rows(
        blocks, factors.select(F.col(column).alias("column"), "vector"), size
    )
    return sums.where(F.col("vector").isNotNull()).withColumnRenamed("row", row)


def compute_column_vectors(
    entries: DataFrame, row_vectors: DataFrame, row: str, column: str, size: int
) -> DataFrame:
    """Compute each column's ``vector`` as the weighted sum of its rows' vectors."""
    return _sum_weighted_vectors(entries.join(row_vectors, row), column, size)


def compute_column_factors(
    entries: DataFrame,
    row: str,
    column: str,
    size: int,
    iterations: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute a factor ``vector`` per column from (``row``, ``column``, ``weight``) entries.

    Component i, taken over all columns, approximates the i-th right singular vector. If the
    matrix rank is less than ``size``, the trailing components are 0.
    """
    blocks = _entries_to_blocks(entries.where(F.col(row).isNotNull()), row, column)
    columns = count_column_entries(blocks).select("column", F.lit(1.0).alias("weight"))
    factors = factorize_blocks(blocks, columns, size, iterations, seed)
    drop_materialized(blocks)
    return factors.select(F.col("column").alias(column), "vector")


def build_row_blocks(rows: DataFrame) -> DataFrame:
    """Materialize a matrix as row blocks, given each ``row`` with its ``columns`` and ``weights``.

    If ``weights`` is absent, every entry is 1. Column keys are dictionary-encoded within each
    block.
    """
    types = dict(rows.dtypes)
    schema = (
        f"rows array<{types['row']}>, columns {types['columns']}, counts array<long>, "
        "width long, sizes binary, codes binary, weights binary"
    )
    packed = rows.mapInArrow(partial(_pack_blocks, limit=_ENTRIES_PER_BLOCK), schema)
    # Write one block per file, because Parquet is read thousands of rows at a time.
    blocks = packed.withColumn("block", F.monotonically_increasing_id())
    return materialize(blocks, maxRecordsPerFile=1)


def count_column_entries(blocks: DataFrame) -> DataFrame:
    """Return the entry ``count`` for each ``column`` in the output of `build_row_blocks`."""
    counts = blocks.select(
        F.inline(F.arrays_zip("columns", "counts")).alias("column", "count")
    )
    return counts.groupBy("column").agg(F.sum("count").alias("count"))


def factorize_blocks(
    blocks: DataFrame,
    columns: DataFrame,
    size: int,
    iterations: int = 3,
    seed: int = 0,
    unit_rows: bool = False,
) -> DataFrame:
    """Compute factors as in `compute_column_factors` from the output of `build_row_blocks`.

    ``columns`` lists each ``column`` to include with a ``weight``, which scales its entries and is
    kept in the result. With ``unit_rows``, each row is L2-normalised after weighting.
    """

    def multiply_block(packed: pa.Table, factors: pa.Table) -> pa.Table:
        rows, columns, weights, vectors = _unpack_block(packed, factors, size)
        weights = weights * factors["weight"].to_numpy()[columns]
        if unit_rows:
            weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        row_vectors = _sparse_matmul(rows, columns, weights, vectors)
        product = _sparse_matmul(columns, rows, weights, row_vectors, len(factors))
        return factors.select(["column", "weight"]).append_column(
            "vector", as_lists(product)
        )

    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(size)),
        lambda i: F.xxhash64("column", i, F.lit(seed)) / 2.0**63,
    )
    factors = materialize(
        columns.select("column", "weight", random_vector.alias("vector"))
    )
    schema = f"column {factors.dtypes[0][1]}, weight double, vector array<double>"
    total = F.expr(
        f"array({', '.join(f'sum(vector[{i}])' for i in range(size))}) AS vector"
    )
    for _ in range(iterations):
        partials = _map_blocks_with_factors(
            blocks.drop("rows"), factors, multiply_block, schema
        )
        factors = _orthonormalize(
            materialize(partials.groupBy("column", "weight").agg(total)), size
        )
    return factors


def project_rows(blocks: DataFrame, factors: DataFrame, size: int) -> DataFrame:
    """Project each ``row`` from `build_row_blocks` onto the materialized column factors.

    A row's ``vector`` is the weighted sum of its columns' vectors, or null if none of them has one.
    """

    def project_block(packed: pa.Table, factors: pa.Table) -> pa.Table:
        keys = pc.list_flatten(packed["rows"])
        block = _unpack_block(packed, factors, size)
        null_mask = np.bincount(block.rows, minlength=len(keys)) == 0
        return pa.table(
            {
                "row": keys,
                "vector": as_lists(_sparse_matmul(*block, len(keys)), null_mask),
            }
        )

    key_type = blocks.schema["rows"].dataType.elementType.simpleString()
    return _map_blocks_with_factors(
        blocks, factors, project_block, f"row {key_type}, vector array<double>"
    )


def _entries_to_blocks(entries: DataFrame, row: str, column: str) -> DataFrame:
    entry = F.struct(
        F.col(column).alias("column"), F.col("weight").cast("double").alias("weight")
    )
    rows = (
        entries.where(F.col(column).isNotNull() & F.col("weight").isNotNull())
        .repartition(
            estimate_num_partitions(entries, entries.count(), _ENTRIES_PER_BLOCK), row
        )
        .groupBy(row)
        .agg(F.collect_list(entry).alias("entries"))
        .select(row, "entries.column", "entries.weight")
    )
    return build_row_blocks(rows.toDF("row", "columns", "weights"))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    def get_row_sizes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return pc.list_value_length(rows["columns"]).to_numpy().astype(np.int32)

    for rows in rebatch(
        batches, limit, lambda batch: get_row_sizes(batch) + _ROW_OVERHEAD
    ):
        encoded = pc.list_flatten(rows["columns"]).combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        width = len(encoded.dictionary)
        weights = None
        if "weights" in rows.column_names:
            weights = pc.list_flatten(rows["weights"]).to_numpy().tobytes()
        yield pa.record_batch(
            {
                "rows": pa.ListArray.from_arrays(
                    [0, len(rows)], rows["row"].combine_chunks()
                ),
                "columns": pa.ListArray.from_arrays([0, width], encoded.dictionary),
                "counts": pa.ListArray.from_arrays([0, width], np.bincount(codes)),
                "width": [width],
                "sizes": [get_row_sizes(rows).tobytes()],
                "codes": [codes.astype(np.min_scalar_type(width)).tobytes()],
                "weights": pa.array([weights], pa.binary()),
            }
        )


def _unpack_block(packed: pa.Table, factors: pa.Table, size: int) -> _Block:
    (block,) = packed.select(["width", "sizes", "codes", "weights"]).to_pylist()
    row_sizes = np.frombuffer(block["sizes"], np.int32)
    codes = np.frombuffer(block["codes"], np.min_scalar_type(block["width"]))
    weights = (
        np.frombuffer(block["weights"]) if block["weights"] else np.ones(len(codes))
    )
    factor_indices = np.full(block["width"], -1)
    factor_indices[factors["code"].to_numpy()] = np.arange(len(factors))
    rows = np.repeat(np.arange(len(row_sizes)), row_sizes)
    columns = factor_indices[codes]
    valid = columns >= 0
    return _Block(
        rows[valid], columns[valid], weights[valid], as_matrix(factors["vector"], size)
    )


def _map_blocks_with_factors(
    blocks: DataFrame,
    factors: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with the ``factors`` of its columns and apply ``func`` to each pair."""
    block_columns = blocks.select(
        F.col("block").alias("asking"), F.posexplode("columns").alias("code", "column")
    )
    num_partitions = 2 * estimate_num_partitions(blocks, len(blocks.inputFiles()), 1)
    block_groups = (
        blocks.drop("columns", "counts")
        .repartition(num_partitions, "block")
        .groupBy("block")
    )
    factor_groups = (
        lookup_join(block_columns, factors, "column")
        .repartition(num_partitions, "asking")
        .groupBy("asking")
    )
    return block_groups.cogroup(factor_groups).applyInArrow(func, schema)


def _sparse_matmul(
    target: np.ndarray,
    source: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
    min_rows: int = 0,
) -> np.ndarray:
    """Multiply a sparse matrix by ``vectors`` one component at a time to avoid per-entry vectors."""
    components = np.ascontiguousarray(vectors.T)
    sums = [
        np.bincount(target, weights * values[source], min_rows) for values in components
    ]
    return np.array(sums, dtype=np.float64).T


def _sum_weighted_vectors(df: DataFrame, group_key: str, size: int) -> DataFrame:
    sums = ", ".join(f"sum(weight * vector[{i}])" for i in range(size))
    return df.groupBy(group_key).agg(F.expr(f"array({sums}) AS vector"))


def _orthonormalize(vectors: DataFrame, size: int) -> DataFrame:
    partial_sums = vectors.select("vector").mapInPandas(
        _partial_gram, "cell int, value double"
    )
    gram = np.zeros(size * size)
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        gram[cell] = value
    eigvals, eigvecs = np.linalg.eigh(gram.reshape(size, size))
    nonzero = eigvals > _RANK_TOLERANCE * eigvals.max()
    # Eigenvector signs are arbitrary, so fix them to make the result deterministic.
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(size)])
    whitening = (eigvecs * signs * nonzero / np.sqrt(np.where(nonzero, eigvals, 1.0)))[
        :, ::-1
    ]

    @F.pandas_udf("array<double>")
    def whiten(batch: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(batch.to_list()) @ whitening))

    return materialize(vectors.withColumn("vector", whiten("vector")))


def _partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        block = np.stack(batch["vector"].to_list())
        gram = (block.T @ block).ravel()
        yield pd.DataFrame({"cell": np.arange(len(gram)), "value": gram})
