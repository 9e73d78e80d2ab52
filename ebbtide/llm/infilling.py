"""Texts rearranged for training a model to fill in a missing middle.

A text is cut into prefix, middle and suffix between two of its lines.  Where
lines end is found by chunks: a rolling hash cuts the text wherever its last
few bytes say so, so texts that share a passage share its chunks.  A worker
remembers what each recent chunk holds, by the chunk's bytes themselves, and
adds up the counts of a text's chunks to find the places of its cuts.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import blocks
from ebbtide.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"

#: Bytes that decide on a cut, and the least, usual and greatest size of a chunk.
WINDOW, LEAST, USUAL, MOST = 32, 256, 1024, 8192
#: Chunks that a worker remembers.
REMEMBERED = 8192

_MARKERS = [m.encode() for m in MARKERS]
_EDGE = max(map(len, _MARKERS)) - 1


class Chunk(NamedTuple):
    """What a chunk adds to its text."""

    chars: int
    #: Code points up to and including each line end.
    ends: np.ndarray
    marked: bool


@lru_cache(maxsize=REMEMBERED)
def _read(chunk: bytes) -> Chunk:
    data = np.frombuffer(chunk, np.uint8)
    # Bytes 0x80 to 0xBF continue a character.
    chars = np.cumsum((data & 0xC0) != 0x80)
    return Chunk(int(chars[-1]), chars[data == 0x0A], any(m in chunk for m in _MARKERS))


def chunks(text: bytes) -> list[bytes]:
    """``text`` cut where the hash of the last ``WINDOW`` bytes says so."""
    if len(text) <= LEAST:
        return [text] if text else []
    data, found = np.frombuffer(text, np.uint8), []
    for start in range(0, len(data), blocks.PIECE):
        hashes = blocks.byte_window_hash(data[start:start + blocks.PIECE + WINDOW - 1], WINDOW)
        found += (np.flatnonzero(hashes % np.uint64(USUAL - LEAST) == 0) + start + WINDOW).tolist()
    cuts = [0]
    for cut in [*found, len(text)]:
        while cut - cuts[-1] > MOST:
            cuts.append(cuts[-1] + MOST)
        if cut - cuts[-1] >= LEAST or cut == len(text) > cuts[-1]:
            cuts.append(cut)
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def cut_lines(text: bytes, draws: tuple[int, int]) -> tuple[int, bool, int, int, int]:
    """Number of lines in ``text``, whether it holds a marker, and the code
    points in its prefix, middle and suffix, cut at two ``draws`` modulo one
    more than the number of lines."""
    pieces = chunks(text)
    read = [_read(p) for p in pieces]
    # A marker may lie across the edge of two chunks.
    marked = any(c.marked for c in read) or any(
        m in a[-_EDGE:] + b[:_EDGE] for a, b in zip(pieces, pieces[1:]) for m in _MARKERS)
    lines = np.cumsum([0, *(len(c.ends) for c in read)])
    chars = np.cumsum([0, *(c.chars for c in read)])
    n = int(lines[-1]) + (text[-1:] not in (b"", b"\n"))
    places = []
    for line in sorted(d % (n + 1) for d in draws):
        if line > lines[-1]:  # the last line, which has no end
            places.append(int(chars[-1]))
        else:
            at = int(np.searchsorted(lines, line)) - 1
            places.append(int(chars[at] + read[at].ends[line - lines[at] - 1]) if line else 0)
    first, second = places
    return n, marked, first, second - first, int(chars[-1]) - second


def restored(output: str | Column, form: str | Column) -> Column:
    """The original text of an ``output`` in ``form``."""
    part = F.split(output, "|".join(MARKERS))
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.col(output)))


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange ``percent`` of the texts, of which ``suffix_first`` percent
    begin with the suffix.

    Returns for every row ``doc_id, n, form, prefix_chars, middle_chars,
    output``: the number of lines, and ``form`` ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, the text as it is.
    All draws come from a hash of ``seed`` and the id, so reruns agree.

    Null texts count as empty.  Empty texts, and those that hold a marker,
    stay plain.  Rows without id all get the same draws, as do rows with the
    same id.  Other columns are not read.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n: long, marked: boolean, prefix: long, middle: long, suffix: long>")
    def cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = [cut_lines(t.as_py(), draws) for t, *draws in
                zip(text.cast(pa.large_binary()), first.to_pylist(), second.to_pylist())]
        kinds = pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["n", "marked", "prefix", "middle", "suffix"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    found = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text_col), F.lit("")).alias("text"), *draws)
             .withColumn("cut", cut("text", "draw0", "draw1")))
    prefix = F.substr("text", F.lit(1), F.col("cut.prefix"))
    middle = F.substr("text", F.col("cut.prefix") + 1, F.col("cut.middle"))
    suffix = F.substr("text", F.col("cut.prefix") + F.col("cut.middle") + 1, F.col("cut.suffix"))
    form = (F.when((F.col("text") == "") | F.col("cut.marked") | (F.col("draw2") % 100 >= percent), "plain")
            .when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm"))
    moved = F.col("form") != "plain"
    return found.withColumn("form", form).select(
        "doc_id", "cut.n", "form",
        F.when(moved, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))
