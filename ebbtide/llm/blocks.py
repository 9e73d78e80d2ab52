"""Question-and-answer exchange between blocks of documents and key ranges.

Several jobs ask the whole corpus about many short keys: does this window
occur elsewhere, how often was this word pair seen?  One row per key would
cost far more than the keys themselves, and one frequent key would fill one
task.  Here documents are dealt into blocks of bounded size; a block asks
about each distinct key once, with the keys of one range packed into one
binary row, and the range answers each block with one packed row.  A key that
a third of all documents hold therefore costs one entry per block.

All steps of a job are parts of one plan, in which Spark shuffles the texts
once and reuses that exchange for every later step.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.session import ship_package

#: Bytes of text in a block; a block is held by one Python worker at a time.
BLOCK_BYTES = 24 << 20

#: A row without notes is no question but state that its block gets back.
QUESTIONS = "range int, block int, keys binary, notes binary"
ANSWERS = "block int, range int, bits binary"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Bytes of text whose words are hashed at a time.
PIECE = 1 << 17
_BASE = 0xD1342543DE82EF93
_BYTES = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def text_blocks(docs: DataFrame, id_col: str, text_col: str,
                range_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Deal documents into blocks; returns ``(block, doc_id, text)`` and the
    number of key ranges, one for each ``range_bytes`` of text.

    Null texts become empty ones.  There are at least as many blocks and ranges
    as the session has shuffle partitions.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(math.ceil(size / BLOCK_BYTES), least)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.pmod(F.xxhash64(F.col(id_col), text), F.lit(n)).cast("int").alias("block"),
        F.col(id_col).cast("long").alias("doc_id"),
        text.alias("text")), max(math.ceil(size / range_bytes), least)


def ordered(block: pa.Table) -> pa.Table:
    """The rows of a block by id, nulls last, then text: every step must see
    the same order, whatever order the shuffle delivers."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=2)
def _places(n: int) -> tuple[np.ndarray, np.ndarray]:
    """A factor for each place in a text, and its inverse."""
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def word_hashes(texts: pa.ChunkedArray, lower: bool = False) -> list[np.ndarray]:
    """Hashes of the white-space separated words of each text; ``lower``
    folds the letters A to Z.

    Sums over all bytes before each place give the sum over any word, which
    is then moved to place 0, so equal words get equal hashes.
    """
    values = _FOLDED if lower else _BYTES
    out: list[np.ndarray] = []
    held: list[bytes] = []
    size = 0
    for i, text in enumerate(texts.cast(pa.binary()), 1):
        held.append(text.as_py())
        size += len(held[-1]) + 1
        if size < PIECE and i < len(texts):
            continue
        data = np.frombuffer(b" ".join([b"", *held, b""]), np.uint8)
        up, down = _places(max(PIECE, 1 << (len(data) - 1).bit_length()))
        edges = np.flatnonzero(_SPACE[data[1:]] != _SPACE[data[:-1]]) + 1
        sums = np.cumsum(values[data] * up[:len(data)])
        words = (sums[edges[1::2] - 1] - sums[edges[::2] - 1]) * down[edges[::2]]
        words = pair_hash(words, words)
        ends = np.cumsum([len(t) + 1 for t in held])
        out += np.split(words, np.searchsorted(edges[::2], ends[:-1]))
        held, size = [], 0
    return out


def byte_window_hash(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` bytes, from sums as in ``word_hashes``."""
    up, down = _places(max(PIECE, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=sums[1:])
    out = sums[length:] - sums[:-length]
    out *= down[:len(out)]
    return pair_hash(out, out)


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes, order kept."""
    x = left * _MULTIPLIER
    x ^= x >> np.uint64(32)
    x += right
    x *= _MULTIPLIER
    x ^= x >> np.uint64(29)
    return x


def window_hash(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items, built by doubling."""
    n = max(0, len(items) - length + 1)
    done, size, unit, width = None, 0, items, 1
    while width <= length:
        if length & width:
            done = unit if done is None else pair_hash(done[:len(unit) - size], unit[size:]) \
                if len(unit) > size else unit[:0]
            size += width
        unit = pair_hash(unit[:-width], unit[width:]) if len(unit) > width else unit[:0]
        width *= 2
    return done[:n]


def range_cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins in ascending keys."""
    starts = [(i << 64) // ranges for i in range(ranges)]
    return np.append(np.searchsorted(keys, np.array(starts, np.uint64)), len(keys))


def ask(block: int, ranges: int, keys: np.ndarray, notes: np.ndarray,
        state: bytes | None = None) -> pa.Table:
    """Questions about ascending distinct keys, with one note for each key.

    ``state`` comes back with the answers, so that the next step need not
    work it out again.
    """
    cuts = range_cuts(keys, ranges)
    full = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
    rows = [(i, keys[cuts[i]:cuts[i + 1]].tobytes(), notes[cuts[i]:cuts[i + 1]].tobytes())
            for i in full]
    if state is not None:
        rows.append((block % ranges, state, None))
    return pa.table({
        "range": pa.array([r[0] for r in rows], pa.int32()),
        "block": pa.array([block] * len(rows), pa.int32()),
        "keys": pa.array([r[1] for r in rows], pa.binary()),
        "notes": pa.array([r[2] for r in rows], pa.binary()),
    })


def resolve(questions: DataFrame, ranges: int, answer_range: Callable[[pa.Table], list[np.ndarray]]) -> DataFrame:
    """Answer the questions of each range.

    ``answer_range`` gets the question rows of all blocks about one range and
    returns for each row the values for its keys, in order.
    """
    def run(table: pa.Table) -> pa.Table:
        state = table.filter(pc.is_null(table["notes"]))
        asked = table.filter(pc.is_valid(table["notes"]))
        values = answer_range(asked) if asked.num_rows else []
        packed = [np.packbits(v) if v.dtype == bool else v for v in values]
        return pa.table({
            "block": pa.chunked_array([*asked["block"].chunks, *state["block"].chunks], pa.int32()),
            "range": pa.array([*asked["range"].to_pylist(), *[-1] * state.num_rows], pa.int32()),
            "bits": pa.array([*(v.tobytes() for v in packed), *state["keys"].to_pylist()], pa.binary()),
        })

    # A number of partitions that is set here is not lowered for small rows,
    # which may stand for much work.
    dealt = questions.repartition(ranges, "range")
    return dealt.groupBy("range").applyInArrow(run, ANSWERS)


def asked(questions: pa.Table, note_type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and notes of all question rows, and where each row after the first
    begins."""
    keys = [np.frombuffer(x.as_py(), np.uint64) for x in questions["keys"]]
    notes = [np.frombuffer(x.as_py(), note_type) for x in questions["notes"]]
    return np.concatenate(keys), np.concatenate(notes), np.cumsum([len(k) for k in keys])[:-1]


def answers_for(answers: pa.Table, keys: np.ndarray, ranges: int, value_type=bool) -> np.ndarray:
    """The answers about ascending distinct keys, in the order of the keys."""
    cuts = range_cuts(keys, ranges)
    out = np.zeros(len(keys), value_type)
    for r, bits in zip(answers["range"].to_pylist(), answers["bits"]):
        if r >= 0:
            a, b = cuts[r], cuts[r + 1]
            if value_type is bool:
                out[a:b] = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=b - a)
            else:
                out[a:b] = np.frombuffer(bits.as_py(), value_type)
    return out


def state_of(answers: pa.Table) -> bytes:
    """The state that the block sent with its questions."""
    return next(b.as_py() for r, b in zip(answers["range"].to_pylist(), answers["bits"]) if r < 0)


def repeated(questions: pa.Table) -> list[np.ndarray]:
    """Answer for each key whether it occurs more than once in the corpus; the
    note says whether it does so in its own block."""
    keys, twice, cuts = asked(questions, np.bool_)
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    size = np.diff(np.append(first, len(keys)))
    out = np.empty(len(keys), bool)
    out[order] = np.repeat((size > 1) | np.logical_or.reduceat(twice[order], first), size)
    return np.split(out, cuts)


def sliding(values: np.ndarray, width: int, reduce) -> np.ndarray:
    """``reduce`` (a minimum or maximum) over every ``width`` neighbours."""
    out, have = values, 1
    while have < width:
        by = min(have, width - have)
        out = reduce(out[:-by], out[by:]) if len(out) > by else out[:0]
        have += by
    return out


def anchors(grams: np.ndarray, width: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Choose from each window of ``width`` grams the one with the smallest hash.

    Equal windows choose equal grams, so a window can only repeat if its
    anchor does, and far fewer grams than windows are anchors.  Returns a key
    for the anchor of each window, and the keys of all grams that are an anchor
    of a ``valid`` window.  Keys are hashed anew, as the smallest hashes would
    all fall into the first key ranges.
    """
    low = sliding(grams, width, np.minimum)
    shown = np.where(valid, low, np.uint64(0))
    pad = np.zeros(width - 1, np.uint64)
    high = sliding(np.concatenate([pad, shown, pad]), width, np.maximum)
    chosen = grams[high == grams]
    return pair_hash(low, low), pair_hash(chosen, chosen)
