"""Columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: str) -> Column:
    """True where a vector is there and each of its entries is a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of ``width`` entries per vector; a shorter vector is filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values, lengths = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), dtype=values.dtype)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def widest(*columns: pa.Array | pa.ChunkedArray) -> int:
    """The length of the longest vector in the columns."""
    return max((int(np.max(c.combine_chunks().value_lengths())) for c in columns if len(c)), default=0)
