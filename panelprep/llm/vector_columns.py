"""Embedding columns: which rows hold a vector to work with, and their values as a numpy matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Whether a vector and all its components are neither null nor infinite nor NaN."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def padded(column: str, size: int) -> Column:
    """The vector, with zeros behind it up to `size` components."""
    zero = F.lit(0.0).cast("float")
    return F.concat(F.col(column).cast("array<float>"), F.array_repeat(zero, F.lit(size) - F.size(column)))


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors of a column, all of `size` components, as the rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
