"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1 and projected on random directions; each
projection is shifted by a random offset and cut into cells of equal width.
Vectors in the same cell of all projections of a table share a bucket, and
only these are compared, by their exact cosine.

Equal vectors are one node.  Large buckets are cut into parts and compared part
by part, so no task grows with a bucket.  A pair that several tables find
counts in the first of them only.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.blocks import pair_hash
from ebbtide.llm.components import components
from ebbtide.llm.tables import written
from ebbtide.llm.vectors import matrix, unit, with_doubles
from ebbtide.session import ship_package

COSINE = 0.9
CELL = 2.0
#: Greatest chance to miss a pair at the least cosine.
MISSED = 1e-4
#: Vectors that an average bucket may hold, and rows compared at a time.
BUCKET, PART = 128, 1024


def _same_cell(distance: float) -> float:
    """Chance that two vectors at this distance share a cell."""
    r = CELL / distance
    tail = math.erfc(r / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(n: int, cosine: float) -> tuple[int, int]:
    """Number of tables and of projections in each, for ``n`` vectors."""
    near, far = _same_cell(math.sqrt(2 - 2 * cosine)), _same_cell(math.sqrt(2))
    width = max(2, math.ceil(math.log(max(n / BUCKET, 1)) / -math.log(far)))
    return math.ceil(math.log(MISSED) / math.log(1 - near**width)), width


@lru_cache(maxsize=4)
def _projections(size: int, tables: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    return rng.normal(size=(size, tables * width)), rng.uniform(0, CELL, tables * width)


def buckets(rows: np.ndarray, tables: int, width: int) -> np.ndarray:
    """Bucket of each row (of length 1) in each table."""
    directions, offsets = _projections(rows.shape[1], tables, width)
    cells = np.floor((rows @ directions + offsets) / CELL).astype(np.int64).view(np.uint64)
    cells = cells.reshape(len(rows), tables, width)
    out = np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(rows.shape[1] << 32),
                          (len(rows), tables))
    for i in range(width):
        out = pair_hash(out, cells[:, :, i])
    return out


def _labels(linked: np.ndarray) -> np.ndarray:
    """The first row that links reach from each row."""
    labels = np.arange(len(linked))
    while True:
        least = np.where(linked, labels, len(labels)).min(axis=1, initial=len(labels))
        least = np.minimum(labels, least)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def _compare(rows: pa.Table, cosine: float, tables: int, width: int):
    """Links among the rows of one bucket, or between two parts of it: for each
    row with links its node, the copies that it links with, and a node that
    it is connected to."""
    x = unit(matrix(rows["vector"]))
    part, ends = rows["part"].to_numpy(), (rows["low"][0].as_py(), rows["high"][0].as_py())
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    if ends[0] != ends[1]:
        linked &= part[:, None] != part
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked = linked[np.ix_(some, some)]
    codes = buckets(x[some], tables, width)
    counted = linked.copy()
    for earlier in range(rows["table"][0].as_py()):
        counted &= codes[:, earlier, None] != codes[:, earlier]
    nodes = rows["node"].to_numpy()[some]
    return nodes, counted @ rows["copies"].to_numpy()[some], nodes[_labels(linked)]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = COSINE) -> DataFrame:
    """Links and groups of vectors with at least the given cosine.

    Returns ``vec_id, n_links, component_id, kept`` for every row: the number
    of other rows linked directly, the smallest id that links reach, and
    whether it is the row's own.  Vectors that are null, zero or hold null or
    non-finite components link with nothing, and neither do vectors of
    different length.  Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    rows = written(with_doubles(vectors, id_col, vector_col).withColumn(
        "node", F.when(F.col("comparable"), F.xxhash64("vector"))))
    nodes = written(rows.where("comparable").groupBy("node").agg(
        F.any_value("vector").alias("vector"), F.count("*").alias("copies")))
    n = nodes.count()
    tables, width = table_plan(n, cosine)

    @F.arrow_udf("array<long>")
    def bucket_of(batch: pa.Array) -> pa.Array:
        sizes = batch.value_lengths().to_numpy()
        out = np.zeros((len(batch), tables), np.uint64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            out[at] = buckets(unit(matrix(batch.take(pa.array(at)))), tables, width)
        return pa.FixedSizeListArray.from_arrays(
            pa.array(out.view(np.int64).ravel()), tables).cast(pa.list_(pa.int64()))

    placed = written(nodes.select("node", F.posexplode(bucket_of("vector")).alias("table", "bucket")))
    parts = F.ceil(F.count("*") / PART).cast("int")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n"), parts.alias("parts")).where("n > 1")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    groups = max(1, math.ceil(n * tables / 20_000))
    together = (
        placed.join(shared, "bucket")
        .withColumn("part", F.pmod(F.hash("node"), F.col("parts"))).withColumn("other", other)
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
        .withColumn("group", F.pmod(F.hash("bucket", "low", "high"), F.lit(groups)))
        .select("group", "bucket", "low", "high", "table", "part", "node").join(nodes, "node"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("bucket", "low", "high", "node")])
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "low", "high")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        found = [_compare(table.slice(a, b - a), cosine, tables, width)
                 for a, b in zip([0, *cuts], [*cuts, table.num_rows]) if b - a > 1]
        columns = [np.concatenate(c) for c in zip(*filter(None, found))] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("node", "links", "near"), columns)))

    links = written(together.groupBy("group").applyInArrow(compare, "node long, links long, near long"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(links.select("node", "near").distinct())
    named = (rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left")
             .join(counts, "node", "left").join(joined, "node", "left")
             .withColumn("group", F.coalesce("component", "node")))
    smallest = named.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("smallest"))
    component = F.when(F.col("group").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return named.join(smallest, "group", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
