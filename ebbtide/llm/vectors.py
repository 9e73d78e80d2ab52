"""Embedding vectors as the jobs of this package read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: str | Column) -> Column:
    """Whether a vector has a direction: it is not null, empty or zero, and all
    its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long vectors in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaled by their largest component first, so
    that squares neither vanish nor overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))


def with_doubles(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector, comparable`` with components in double precision."""
    vector = F.col(vector_col).cast("array<double>")
    return frame.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"),
                        comparable(vector).alias("comparable"))
