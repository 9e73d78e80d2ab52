"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Under each random
permutation both the smallest and the largest shingle are kept, so half the
permutations give a signature of the usual length.  Documents that agree in a
band of the signature are candidates, and a link counts only after the full
sets have been compared.

Equal sets are one node from the start.  In a band that many documents share,
all are first compared with one centre.  Only those that this leaves outside
the largest component are then compared with every member of the band, many at
a time as a product of matrices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ebbtide.llm.blocks import pair_hash, window_hash, word_hashes
from ebbtide.llm.components import components
from ebbtide.llm.tables import unused, written
from ebbtide.plans.joins import broadcast_if_bounded
from ebbtide.session import ship_package

SHINGLE = 5
#: Least percentage of shared shingles of linked documents.
SIMILARITY = 75
#: A band holds the smallest and largest shingle of two permutations.  A pair
#: at the least similarity is missed by all bands 5 times in a million, if the
#: sets are large, and up to 100 times if they have a few shingles.
BANDS = 32

#: Most keys that are broadcast, about 16 bytes each.
BROADCAST_KEYS = 1_000_000

#: Shingles of a part of a band, and of the bands that a task compares.
ITEMS = 250_000
#: Numbers in a matrix of sets and shingles.
CELLS = 1_000_000

_FACTORS = np.random.default_rng(11).integers(0, 2**63, 2 * BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEEDS = np.random.default_rng(12).integers(0, 2**63, BANDS, np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct shingles of hashed words; fewer than five words are one."""
    return np.unique(window_hash(words, min(SHINGLE, len(words)))) if len(words) else words


def bands(items: np.ndarray) -> np.ndarray:
    """Hash of each band of the signature of a set that is not empty."""
    low = np.full(2 * BANDS, np.iinfo(np.uint64).max)
    high = np.zeros(2 * BANDS, np.uint64)
    for at in range(0, len(items), 8192):
        permuted = _FACTORS[:, None] * items[at:at + 8192]
        low = np.minimum(low, permuted.min(axis=1))
        high = np.maximum(high, permuted.max(axis=1))
    out = _BAND_SEEDS
    for part in (low[::2], high[::2], low[1::2], high[1::2]):
        out = pair_hash(out, part)
    return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield batch.slice(at, 256)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = [shingles(w) for w in word_hashes(pa.chunked_array([batch.column(2)]), lower=True)]
        keys = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
        yield pa.record_batch({
            "doc_id": batch.column(0), "text_key": batch.column(1),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array(np.array(keys, np.uint64).view(np.int64)),
            "bands": pa.array([bands(s).view(np.int64) if len(s) else None for s in sets],
                              pa.list_(pa.int64()))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = [shingles(w).view(np.int64)
                for w in word_hashes(pa.chunked_array([batch.column(1)]), lower=True)]
        yield pa.record_batch({"node": batch.column(0), "items": pa.array(sets, pa.list_(pa.int64()))})


def _shared(items: np.ndarray, owner: np.ndarray, n: int, asks: np.ndarray, told: np.ndarray) -> np.ndarray:
    """How many items each of the sets ``asks`` has in common with each of
    ``told``.  Both are numbers of sets, of which there are ``n``."""
    _, item, count = np.unique(items, return_inverse=True, return_counts=True)
    common = count > 1
    held = common[item]
    item, owner = (np.cumsum(common) - 1)[item[held]], owner[held]
    out = np.zeros((len(asks), len(told)), np.float32)
    total = int(common.sum())
    width = max(1, min(total, CELLS // n))
    for at in range(0, total, width):
        part = (item >= at) & (item < at + width)
        grid = np.zeros((n, width), np.float32)
        grid[owner[part], item[part] - at] = 1
        out += grid[asks] @ grid[told].T
    return out


def _joined_in_band(items: pa.ListArray, component: np.ndarray, asks: np.ndarray, told: np.ndarray) -> np.ndarray:
    """The component of each set once those of similar sets are joined."""
    sizes = np.diff(items.offsets.to_numpy())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = _shared(items.flatten().to_numpy(), owner, len(sizes), asks, told)
    similar = 100 * shared >= SIMILARITY * (sizes[asks][:, None] + sizes[told] - shared)
    out = component.copy()
    for row, near in zip(asks, similar):
        joined = np.unique(np.append(out[told[near]], out[row]))
        if len(joined) > 1:
            out[np.isin(out, joined)] = joined[0]
    return out


def _joined(table: pa.Table) -> pa.Table:
    """Pairs of components that similar sets join, from some parts of bands."""
    table = table.sort_by([("band", "ascending"), ("asker", "ascending"), ("listener", "ascending")])
    table = table.combine_chunks()
    keys = np.stack([table[c].to_numpy() for c in ("band", "asker", "listener")])
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    component, asks, told = (table[c].to_numpy() for c in ("component", "asks", "told"))
    items = table["items"].chunk(0)
    after = component.copy()
    for a, b in zip(starts, [*starts[1:], len(component)]):
        after[a:b] = _joined_in_band(
            items.slice(a, b - a), component[a:b], np.flatnonzero(asks[a:b]), np.flatnonzero(told[a:b]))
    new = after != component
    return pa.table({"a": component[new], "b": after[new]})


def _compare(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the members of each band that ask with all of its members.

    ``members`` holds ``band, node, size, component, asks``.  Returns pairs
    ``a, b`` of components to join.  Large bands are cut into parts: each part
    of those that ask meets each part of all members in some task, which gets
    about ``ITEMS`` shingles of each.
    """
    spark = members.sparkSession
    parts = members.groupBy("band").agg(
        F.ceil(F.sum("size") / ITEMS).cast("int").alias("listeners"),
        F.ceil(F.sum(F.when(F.col("asks"), F.col("size"))) / ITEMS).cast("int").alias("askers"))
    asker = F.pmod(F.xxhash64("node", F.lit("asks")), "askers").cast("int")
    listener = F.pmod(F.xxhash64("node"), "listeners").cast("int")

    def meeting(a, b):
        return F.struct(a.alias("asker"), b.alias("listener"))

    told = F.transform(F.sequence(F.lit(0), F.col("askers") - 1), lambda a: meeting(a, listener))
    asking = F.transform(F.sequence(F.lit(0), F.col("listeners") - 1), lambda b: meeting(asker, b))
    dealt = members.join(parts, "band").select(
        "band", "node", "size", "component", asker.alias("own_asker"), listener.alias("own_listener"), "asks",
        F.explode(F.when(F.col("asks"), F.array_union(told, asking)).otherwise(told)).alias("at"))
    dealt = written(dealt.select(
        "band", "node", "size", "component", "at.*",
        (F.col("asks") & (F.col("own_asker") == F.col("at.asker"))).alias("asks"),
        (F.col("own_listener") == F.col("at.listener")).alias("told")))
    tasks = max(math.ceil((dealt.agg(F.sum("size")).first()[0] or 0) / ITEMS),
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    task = F.pmod(F.xxhash64("band", "asker", "listener"), F.lit(tasks))
    return (dealt.join(sets, "node").drop("node", "size").withColumn("task", task)
            .groupBy("task").applyInArrow(_joined, "a long, b long").distinct())


def _groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` of the nodes that have links.

    ``members`` holds ``band, node, size``; a band is named by its smallest
    node, its centre.  First each node is compared with the smallest centre
    that it has, which joins most copies at a cost that grows with their
    number.  Then those outside the largest component of their band are
    compared with all of its members.
    """
    nearest = members.where("node > band").groupBy("node").agg(F.min("band").alias("nearest"))
    members = written(members.join(nearest, "node", "left").select(
        "band", "node", "size", F.col("node").alias("component"), (F.col("node") == F.col("band")).alias("asks"),
        (F.col("band") == F.col("nearest")).alias("met")))
    asking = members.where("asks").join(members.where("met").select("band").distinct(), "band", "left_semi")
    links = written(_compare(members.where("met").union(asking).drop("met"), sets))
    named = written(components(links))
    members = written(members.drop("component").join(named, "node", "left").select(
        "band", "node", "size", "asks", "met", F.coalesce("component", "node").alias("component")))
    parts = members.groupBy("band", "component").agg(
        F.count("*").alias("n"), F.count_if(~F.col("asks") & ~F.coalesce("met", F.lit(False))).alias("unmet"))
    largest = parts.groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"),
        F.sum("n").alias("n"), F.sum("unmet").alias("unmet")).where("parts > 1 and (n > 2 or unmet > 0)")
    rest = members.join(largest.select("band", "largest"), "band").select(
        "band", "node", "size", "component", (F.col("component") != F.col("largest")).alias("asks"))
    return components(links.union(_compare(rest, sets)))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_key, n_shingles, first`` of every row: ``first`` is the
    smallest ``doc_id`` and ``text_key`` of its group, ids before rows without
    one, and null for a text without words."""
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        text.alias("text"))
    rows = written(texts.mapInArrow(
        _signatures, "doc_id long, text_key long, n_shingles long, node long, bands array<long>"))
    nodes = rows.where("n_shingles > 0").dropDuplicates(["node"])
    banded = nodes.select(F.explode("bands").alias("band"), "node", "text_key", F.col("n_shingles").alias("size"))
    # Close copies share many bands; those with the same smallest node become one.
    shared = written(banded.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("centre"))
                     .where("n > 1").drop("n"))
    members = written(banded.join(_small(shared), "band").select(
        F.col("centre").alias("band"), "node", "text_key", "size").distinct())
    wanted = written(members.select("node", F.col("text_key").alias("key")).distinct())
    sets = written(texts.select("text_key", "text").join(_small(wanted), F.col("text_key") == F.col("key"))
                   .select("node", "text").dropDuplicates(["node"])
                   .mapInArrow(_sets, "node long, items array<long>"))
    groups = _groups(members.select("band", "node", "size"), sets)
    named = rows.drop("bands").join(groups, "node", "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    first = named.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"))
    return named.join(first, "group", "left").select("doc_id", "text_key", "n_shingles", "first")


def _small(keys: DataFrame) -> DataFrame:
    """A stored table of two numbers a row, for a broadcast if it is no larger
    than ``BROADCAST_KEYS``, so that the other side stays where it is."""
    return broadcast_if_bounded(keys, keys.count(), BROADCAST_KEYS)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that share at least 75% of their shingles.

    Returns ``doc_id, n_shingles, component_id, kept, text_key`` for every
    row.  The component is the smallest id that links reach, and its document
    is kept.  Words are runs without white space, with A to Z in lower case.
    ``text_key`` is a hash of the text.

    Texts without words link with nothing and are kept.  A row without id is
    kept only if no row of its group has one.  Rows with the same id and text
    get the same result.  Other columns are not read.
    """
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return _grouped(docs, id_col, text_col).select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all columns.

    It is the row with the smallest id, then text hash; of several such rows
    one stays.  Texts without words all stay, as do unrelated texts with the
    same id.
    """
    grouped = _grouped(docs, id_col, text_col).where("first is not null")
    leads = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    text, number = unused(docs, "text_key"), unused(docs, "copy")
    own, key = unused(docs, "own_id"), unused(docs, "own_key")
    # Most rows are the only one of their group: only the others are listed.
    listed = written(grouped.groupBy(F.col("doc_id").alias(own), F.col("text_key").alias(key))
                     .agg(F.min(leads).alias(number), F.count("*").alias("n"))
                     .where(~F.col(number) | (F.col("n") > 1)).drop("n"))
    listed = broadcast_if_bounded(listed, listed.count(), BROADCAST_KEYS)
    rows = docs.withColumn(text, F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    same = F.col(id_col).cast("long").eqNullSafe(F.col(own)) & (F.col(text) == F.col(key))
    one = Window.partitionBy(own, key).orderBy(F.lit(0))
    repeated = (rows.join(listed.where(number), same).withColumn(number, F.row_number().over(one))
                .where(F.col(number) == 1))
    return rows.join(listed, same, "left_anti").select(*docs.columns).union(repeated.select(*docs.columns))
