"""Columns of vectors: which rows can take part, and their numbers as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and holds no null, NaN or infinite component.

    Vectors can only be compared with others of their length, so those that do
    not have the table's most common length (the greatest of several) are left out.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & finite)
    length = rows.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(column) == (length["n"] if length else 0))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)
