"""The highest inner products of whole-number vectors, exactly.

Vectors are cut into slices of dimensions, and blocks of rows are scored slice
by slice.  First, each block gives the scores of the rows that lead in one of
the slices; the k-th highest of all is a safe cutoff.  A row that reaches the
cutoff must reach an equal share of it in some slice, so in the second phase
each block collects the entries that do.  In the third it resolves their full
scores, of which at most k for each query leave the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbtide.llm.tables import written
from ebbtide.session import ship_package

SLICES = 2
#: Components in a block of rows, and scores that are held at a time.
BLOCK, HELD = 1 << 22, 1 << 22

_ENTRIES = "query_id long, vec_id long, score long"


def whole_vectors(frame: DataFrame, scale: int = 256, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` with every component times ``scale``, rounded down.

    Rows without id, and vectors that are null or hold null or non-finite
    components, are left out.  Of rows with the same id, the one with the
    smallest vector counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (frame.where(usable & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scores(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Inner products (slice, query, row) of some queries at a time with all rows."""
    a, b = _matrix(queries["vector"]), _matrix(rows["vector"])
    # No sum can exceed the product of the lengths, so this type is exact.
    most = math.prod(np.sqrt(np.square(x.astype(float)).sum(axis=1).max()) for x in (a, b))
    kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64
    cuts = np.linspace(0, a.shape[1], SLICES + 1).astype(int)
    parts = [(a[:, i:j].astype(kind), b[:, i:j].astype(kind).T) for i, j in zip(cuts, cuts[1:])]
    step = max(1, HELD // len(b))
    for i in range(0, len(a), step):
        yield slice(i, i + step), np.stack([x[i:i + step] @ y for x, y in parts])


def _entries(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """At most ``k`` entries of each query: the highest of those that reach
    their share of its cutoff in a slice or, without cutoffs, lead in a slice."""
    out = [[np.zeros(0, np.int64)] for _ in range(3)]
    if queries.num_rows and rows.num_rows:
        query_ids, vec_ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        for part, scores in _scores(queries, rows):
            if "cutoff" in queries.column_names:
                share = queries["cutoff"].to_numpy()[part, None] // SLICES
                reached = (scores >= share.astype(scores.dtype)).any(axis=0)
            else:
                n = min(k, len(vec_ids))
                reached = np.zeros(scores.shape[1:], bool)
                for lead in np.argpartition(scores, -n, axis=2)[:, :, -n:]:
                    np.put_along_axis(reached, lead, True, axis=1)
            which, at = np.nonzero(reached)
            score = scores[:, which, at].sum(axis=0).astype(np.int64)
            order = np.lexsort((vec_ids[at], -score, which))
            first = np.searchsorted(which, which)  # where the entries of each query begin
            order = order[np.arange(len(order)) - first < k]
            for column, values in zip(out, (query_ids[part][which[order]], vec_ids[at[order]], score[order])):
                column.append(values)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))


def _best(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: int = 256,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest score for each query, the query's
    own id left out.

    The score is the inner product of the vectors after each component was
    multiplied by ``scale`` and rounded down; it must fit in 64 bits.  Returns
    ``query_id, rank, vec_id, score``, ranked from 1 by score, then by smaller
    id.  Queries with fewer candidates get them all.  Vectors are compared with
    those of the same length.  See ``whole_vectors`` for rows that take no part.
    """
    spark = queries.sparkSession
    ship_package(spark)
    k += 1  # the query's own vector may be among the highest
    asked = written(whole_vectors(queries, scale, id_col, vector_col))
    # Of equal vectors, only those with the smallest ids can be in a result.
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = written(whole_vectors(candidates, scale, id_col, vector_col)
                   .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k).drop("copy"))

    def blocks(frame: DataFrame, least: int = 1) -> int:
        size = frame.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
        return max(math.ceil(size / BLOCK), least)

    query_blocks, row_blocks = blocks(asked), blocks(rows, spark.sparkContext.defaultParallelism)

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row goes to one block of its own kind, against all of the other."""
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
                .withColumn("width", F.size("vector")))

    keys = ("query_block", "row_block", "width")
    right = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)

    def highest(asked: DataFrame) -> DataFrame:
        left = dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
        return left.cogroup(right).applyInArrow(lambda a, b: _entries(a, b, k), _ENTRIES)

    cutoff = (_best(highest(asked), k).groupBy(F.col("query_id").alias("vec_id"))
              .agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff")))
    marked = written(asked.join(cutoff, "vec_id", "left")
                     .select("vec_id", "vector", F.coalesce("cutoff", F.lit(-2**63)).alias("cutoff")))
    return (_best(highest(marked).where("query_id <> vec_id"), k - 1)
            .select("query_id", "rank", "vec_id", "score"))
