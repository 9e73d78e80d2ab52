"""Documents drawn so that they resemble a target collection.

Each word and word pair falls into one of a fixed number of buckets.  An array
holds, for every bucket, how much more frequent it is in the target than in the
documents; a document's weight is the mean over its features.  Random noise is
added to the weights, so that the highest sums are a weighted draw without
replacement.  The last key to be drawn is found by distributed quickselect;
only the drawn documents are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.tables import written
from ebbtide.operators.ordering import in_order, positions
from ebbtide.session import ship_package

#: Most consecutive words in a feature, and number of buckets.
RUN, BUCKETS = 2, 10_000
#: Keys that one pass of the quickselect counts against.
PIVOTS = 15

# Digits, letters and everything beyond ASCII, in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LAST_ID = 2**63 - 1


def features(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of words."""
    words = _WORD.findall(text.lower())
    runs = list(map(crc32, words))
    found = [runs]
    for size in range(1, RUN):
        # A checksum goes on from that of the run without its last word.
        runs = list(map(crc32, words[size:], map(crc32, repeat(b" "), runs)))
        found.append(runs)
    return len(words), np.concatenate([np.array(r, np.int64) for r in found]) % BUCKETS


def _texts(docs: DataFrame, text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Number of features in each bucket, over all texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                total += np.bincount(features(text.as_py())[1], minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    ship_package(docs.sparkSession)
    rows = (docs.select(_texts(docs, text_col).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(BUCKETS, np.int64)
    for row in rows:
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, seed: int = 7, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(rows, texts.cast(pa.large_binary())):
            n_words, found = features(text.as_py())
            row[:] = n_words, len(found), int(gains[found].sum()) // max(len(found), 1)
        return pa.StructArray.from_arrays(
            [pa.array(c) for c in rows.T.copy()], ["n_words", "n_features", "weight"])

    doc_id = F.col(id_col).cast("long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    noise = F.floor(-1000 * F.ln(-F.ln(chance)))
    return (docs.select(doc_id.alias("doc_id"), noise.alias("noise"), weigh(_texts(docs, text_col)).alias("found"))
            .select("doc_id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score")))


def kth_key(rows: DataFrame, keys: list[str], k: int) -> Column | None:
    """The ``k``-th smallest composite key, or nothing if there are fewer rows.

    Each pass takes random rows as pivots, counts the rows equal to each and
    between any two, and goes on with the part that holds the k-th.  The
    driver sees the pivots and their counts only.
    """
    key, step = F.struct(*keys), 0
    while k > 0:
        pivots = rows.select(*keys).orderBy(F.xxhash64(*keys, F.lit(step))).limit(PIVOTS).distinct().collect()
        if not pivots:
            return None
        pivots = [F.struct(*(F.lit(v).alias(c) for c, v in zip(keys, p))) for p in sorted(map(tuple, pivots))]
        # Even numbers lie between two pivots, odd ones stand for a pivot.
        part = reduce(add, [(key > p).cast("int") + (key >= p).cast("int") for p in pivots])
        for at, n in sorted(rows.groupBy(part.alias("part")).count().collect()):
            if k <= n:
                break
            k -= n
        else:
            return None
        if at % 2:
            return pivots[at // 2]
        rows, step = written(rows.select(*keys).where(part == at)), step + 1
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, those
    that resemble the texts of ``target`` with a higher chance.

    Returns for every row ``doc_id, n_features, weight, score, rank``; ``rank``
    counts the drawn documents by falling score, then rising id, and is null
    for all others.

    Null texts count as empty; texts without words weigh 0 and are never drawn.
    Rows without id come last among equal scores.  Rows with the same id and
    score are drawn one by one, in any order.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    rows = written(weighted(docs, gains, seed, id_col, text_col).select(
        "*", (-F.col("score")).alias("from_top"), F.coalesce("doc_id", F.lit(_LAST_ID)).alias("by_id"),
        F.monotonically_increasing_id().alias("row")))
    keys = ["from_top", "by_id", "row"]
    able = rows.where(F.col("n_words") >= least_words)
    last = kth_key(able, keys, able.count() * percent // 100)
    drawn = F.lit(False) if last is None else (F.col("n_words") >= least_words) & (F.struct(*keys) <= last)
    shown = "doc_id", "n_features", "weight", "score", "rank"
    ranked = positions(written(in_order(rows.where(drawn), *keys, place="rank")), "rank")
    return ranked.select(*shown).unionAll(
        rows.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*shown))
