"""Vector operations on array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product in double precision, or null if any element is missing."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def l2_norm(vector: Column | str) -> Column:
    """Return the L2 norm in double precision, or null if any element is missing."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def unit_vector(vector: Column) -> Column:
    """Return the L2-normalized vector as floats, or null for the zero vector."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: F.when(
            sum_squares > 0,
            F.transform(vector, lambda x: (x / F.sqrt(sum_squares)).cast("float")),
        ),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack equal-length Arrow vectors as rows of a float64 matrix. Null elements become NaN."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(-1, dim)


def as_lists(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, with nulls where ``null_mask`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)
