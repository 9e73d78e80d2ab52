"""Nearest neighbours by cosine with randomly rotated one-bit codes.

A vector of length 1 is rotated at random into ``bits`` dimensions, of which
only the signs are kept, packed, with one correction scalar: the inner product
of the rotated vector and its signs.  Signs and scalar give an estimate of the
inner product with any query and a bound on its error.  The estimate picks the
first few candidates, whose exact scores set a mark; every vector whose upper
bound reaches the mark is then scored exactly.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbtide.llm.tables import written
from ebbtide.llm.vectors import matrix, unit, with_doubles
from ebbtide.session import ship_package

#: Bits in a code for each dimension of a vector.
BITS = 4
#: Width of the error bound in standard errors.
MARGIN = 3.0
#: Queries and candidates that are compared in one task.
QUERIES, CANDIDATES = 1024, 16384


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """``size`` orthonormal rows in ``BITS`` times as many dimensions, a
    multiple of 8."""
    bits = 8 * math.ceil(max(BITS * size, 64) / 8)
    return np.linalg.qr(np.random.default_rng(size).normal(size=(bits, size)))[0].T


def encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs and correction scalar of rows of length 1."""
    rotated = rows @ _rotation(rows.shape[1])
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])


def estimate(codes: np.ndarray, scalars: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner product of each query (row) and code (column), and how
    far each code's estimates may be off."""
    rotated = (queries @ _rotation(queries.shape[1])).astype(np.float32)
    bits = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    scale = (1 / (math.sqrt(bits) * scalars)).astype(np.float32)
    error = MARGIN * np.sqrt(np.maximum(1 - scalars**2, 0)) / scalars / math.sqrt(bits - 1)
    return (rotated @ signs.T) * scale, error


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of these candidates for each of these queries."""
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    if queries.num_rows and candidates.num_rows:
        asked, x = unit(matrix(queries["vector"])), unit(matrix(candidates["vector"]))
        codes = np.stack([np.frombuffer(c.as_py(), np.uint8) for c in candidates["code"]])
        guesses, error = estimate(codes, candidates["scalar"].to_numpy(), asked)
        ids = candidates["vec_id"].to_numpy()
        for own, query, guess in zip(queries["vec_id"].to_numpy(), asked, guesses):
            guess[ids == own] = -np.inf
            near = np.arange(len(ids))
            if len(ids) > k:
                first = np.argpartition(guess, -k)[-k:]
                mark = np.where(np.isinf(guess[first]), -np.inf, (x[first] * query).sum(axis=1)).min()
                near = np.flatnonzero(guess + error >= mark - 1e-6)
            near = near[ids[near] != own]
            score = (x[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            for column, values in zip(out, (np.full(len(best), own), ids[near[best]], score[best])):
                column.append(values)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, out))))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest candidates of each query, the query's own id left out.

    Returns ``query_id, rank, vec_id, score``, ranked from 1 by cosine, then by
    smaller id.  Queries with fewer candidates get them all.  Rows without id,
    and vectors that are null, zero or hold null or non-finite components,
    take no part.  Vectors are compared with those of the same length.  Of
    queries with the same id, the one with the smallest vector counts.
    """
    ship_package(queries.sparkSession)
    asked = (with_doubles(queries, id_col, vector_col).where("comparable and vec_id is not null")
             .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    coded = "code binary, scalar double"

    @F.arrow_udf(f"struct<{coded}>")
    def code_of(batch: pa.Array) -> pa.Array:
        sizes = batch.value_lengths().to_numpy()
        codes, scalars = np.empty(len(batch), object), np.zeros(len(batch))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            packed, scalars[at] = encode(unit(matrix(batch.take(pa.array(at)))))
            codes[at] = [row.tobytes() for row in packed]
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(scalars)], ["code", "scalar"])

    index = written(with_doubles(candidates, id_col, vector_col).where("comparable and vec_id is not null")
                    .select("vec_id", "vector", code_of("vector").alias("coded"))
                    .select("vec_id", "vector", "coded.*"))
    asked = written(asked)
    query_blocks = math.ceil(asked.count() / QUERIES) or 1
    blocks = math.ceil(index.count() / CANDIDATES) or 1

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row goes to one block of its own kind, against all of the other."""
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
                .withColumn("width", F.size("vector")))

    keys = ("query_block", "block", "width")
    left = dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys)
    right = dealt(index, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(
        lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
