"""Arrow columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    bounded = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, bounded), F.lit(False))


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int, dtype=np.float64) -> np.ndarray:
    """A row for each vector; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    out = np.zeros((len(vectors), width), dtype)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
