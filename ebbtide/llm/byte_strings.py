"""Removal of long byte strings that the corpus holds more than once.

A string of ``length`` bytes is a repeat if the same bytes also start earlier:
in a document with a smaller id, or earlier in the same document.  Every byte
that a repeat covers is removed.

Equal strings choose the same anchor, a short piece with the smallest hash.
Stretches around anchors that occur more than once go to the key range of
their anchor, each distinct stretch once.  Where an anchor has more text than a
range should hold, as a line that many documents share does, hashes of its
windows are sent instead, each to the range of that hash: equal windows still
meet, and the others spread.  In a range of anchors, suffixes are sorted
just deep enough for a Burrows-Wheeler transform, and intervals of it are
extended backwards, breadth first.  This finds the common prefixes of
neighbouring suffixes by increasing length and stops at ``length``: suffixes
that no shorter value parts begin with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ebbtide.llm import blocks

LENGTH = 100
#: Texts are hashed in pieces of at least so many bytes, which fit in a cache.
PIECE = 1 << 17
#: Bytes of text for each key range.  A range sorts up to as many bytes itself,
#: and takes some 80 bytes of memory for each.
RANGE_BYTES = 4 << 20

#: Unit in which the text of an anchor is counted.
TEXT_UNIT = 256

_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
_REPEATED, _LARGE = 1, 2  # kinds of anchors
_LAST_ID = np.iinfo(np.int64).max
#: Where a distinct stretch first occurs: its document, its start there, its size.
_ORIGIN = np.dtype([("doc_id", np.int64), ("start", np.int64), ("size", np.int32)])
#: A stretch in the block's text: its start, its windows, its distinct content
#: and the key range of that.
_STRETCH = np.dtype([("start", np.int64), ("windows", np.int32), ("content", np.int32), ("range", np.int32)])

_WINDOW = np.dtype([("key", np.uint64), ("check", np.uint64)])


def common_prefixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in order, and for each whether it shares fewer than
    ``depth`` bytes with the one before.

    ``text`` must not hold the byte 255.  ``depth`` is above 8.
    """
    # One is added to each byte, so that 0 can end the text.
    text = np.append(text + np.uint8(1), np.uint8(0))
    n = len(text)
    head = np.append(text, np.zeros(7, np.uint8)).astype(np.uint64)
    for width in (1, 2, 4):
        head = head[:-width] << np.uint64(8 * width) | head[width:]
    order = np.argsort(head)
    head = head[order]
    starts = np.append(True, head[1:] != head[:-1])
    # The first eight lengths can be read from the heads.
    found = np.zeros(n, np.int32)  # common length + 1, or 0 where still unknown
    found[0] = 1
    for shared in range(8):
        shift = np.uint64(56 - 8 * shared)
        found[1:][(found[1:] == 0) & (head[1:] >> shift != head[:-1] >> shift)] = shared + 1
    bounds = np.append(np.flatnonzero(starts), n)
    _sort_deeper(order, starts, depth)

    before = text[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    by_symbol = by_symbol.astype(np.int32)
    extended = np.empty(n, np.int32)  # row of the suffix that is one byte longer
    extended[by_symbol] = np.arange(n, dtype=np.int32)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    previous, following = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]

    low, high = bounds[:-1], bounds[1:]
    new = high < n
    new[new] = found[high[new]] == 8
    low, high = low[new], high[new]
    for shared in range(8, depth):
        if not len(low):
            break
        single = high - low == 1
        low, high, one = low[~single], high[~single], extended[low[single]]
        size = high - low
        rows = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        first = np.sort(extended[rows[previous[rows] < np.repeat(low, size)]])
        last = np.sort(extended[rows[following[rows] >= np.repeat(high, size)]])
        low, high = np.append(one, first), np.append(one, last) + 1
        new = high < n
        new[new] = found[high[new]] == 0
        low, high = low[new], high[new]
        found[high] = shared + 1
    return order, found > 0


def _sort_deeper(order: np.ndarray, starts: np.ndarray, depth: int) -> None:
    """Sort suffixes, in order by their first 8 bytes, by ``depth`` bytes at
    least; ``starts`` marks where a group of equal beginnings starts."""
    n, width = len(order), 8
    rank = np.zeros(n + depth * 2, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    while width < depth:
        ends = np.append(starts[1:], True)
        open_rows = np.flatnonzero(~(starts & ends))
        if not len(open_rows):
            break
        suffix = order[open_rows]
        key = rank[suffix] << 32 | rank[suffix + width]
        by_key = np.argsort(key)
        order[open_rows], key = suffix[by_key], key[by_key]
        starts[open_rows[1:]] |= key[1:] != key[:-1]
        rank[order[open_rows]] = np.maximum.accumulate(np.where(starts[open_rows], open_rows, 0))
        width *= 2


def _pieces(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts of a block in pieces of whole documents: where the piece starts in
    the block, its bytes, and the end of the document around each byte."""
    at, held, texts = 0, 0, []
    for i, text in enumerate(table["text"].cast(pa.binary())):
        texts.append(text.as_py())
        held += len(texts[-1])
        if held >= PIECE or i == table.num_rows - 1:
            sizes = np.array([len(t) for t in texts])
            yield at, np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.cumsum(sizes), sizes)
            at, held, texts = at + held, 0, []


def _anchored(data: np.ndarray, ends: np.ndarray, length: int):
    """Key of the anchor of each window of ``length`` bytes, which windows lie
    in one document, and the keys of their anchors."""
    gram = max(4, length // 5)
    grams = blocks.byte_window_hash(data, gram)
    starts = np.arange(max(0, len(data) - length + 1))
    valid = starts + length <= ends[:len(starts)]
    if not valid.any():
        return grams[:0], valid[:0], grams[:0]
    of_window, chosen = blocks.anchors(grams, length - gram + 1, valid)
    return of_window, valid, chosen


def _edges(of_window: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and end of each stretch of ``hit`` windows with one anchor."""
    edge = np.flatnonzero(np.append(True, (of_window[1:] != of_window[:-1]) | (hit[1:] != hit[:-1])))
    until = np.append(edge[1:], len(hit))
    return edge[hit[edge]], until[hit[edge]]


def _seeds(table: pa.Table, length: int, ranges: int) -> pa.Table:
    """Ask which anchors occur more than once, and which have much text."""
    chosen = [np.zeros(0, np.uint64)]
    stretches = [np.zeros((3, 0), np.uint64)]  # anchor, hash and size
    for _, data, ends in _pieces(table):
        of_window, valid, anchors = _anchored(data, ends, length)
        chosen.append(anchors)
        if len(anchors):
            edge, until = _edges(of_window, valid)
            window = blocks.byte_window_hash(data, length)
            stretches.append(np.stack([of_window[edge], blocks.pair_hash(window[edge], window[until - 1]),
                                       (until - edge + length - 1).astype(np.uint64)]))
    keys, n = np.unique(np.concatenate(chosen), return_counts=True)
    anchor, content, size = np.concatenate(stretches, axis=1)
    first = np.unique(content, return_index=True)[1]
    text = np.bincount(np.searchsorted(keys, anchor[first]), size[first].astype(float), len(keys))
    notes = np.minimum(np.ceil(text / TEXT_UNIT), (1 << 15) - 1).astype(np.uint16) << 1 | (n > 1)
    return blocks.ask(table["block"][0].as_py(), ranges, keys, notes.astype(np.uint16), keys.tobytes())


def _sorted_out(questions: pa.Table, most: int) -> list[np.ndarray]:
    """Answer for each anchor whether it occurs once, more often, or so often
    that its distinct stretches have more than ``most`` bytes."""
    keys, notes, cuts = blocks.asked(questions, np.uint16)
    distinct, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = (n > 1) | (np.bincount(which, notes & 1, len(distinct)) > 0)
    large = np.bincount(which, notes >> 1, len(distinct)) * TEXT_UNIT > most
    return np.split(np.where(repeated, np.where(large, _LARGE, _REPEATED), 0).astype(np.uint8)[which], cuts)


def _among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each value is one of the ascending ``keys``."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def _window_keys(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Two hashes of each window, as one is not enough to tell all apart."""
    half = (length + 1) // 2
    halves = blocks.byte_window_hash(data, half)
    out = np.empty(len(starts), _WINDOW)
    out["key"] = blocks.byte_window_hash(data, length)[starts]
    out["check"] = blocks.pair_hash(halves[starts], halves[starts + length - half])
    return out


def _earlier_windows(questions: pa.Table) -> list[np.ndarray]:
    """Answer for each window whether an earlier document holds it too."""
    windows = [np.frombuffer(x.as_py(), _WINDOW) for x in questions["keys"]]
    block = np.repeat(questions["block"].to_numpy(), [len(w) for w in windows])
    ids = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in questions["notes"]])
    every = np.concatenate(windows)
    order = np.lexsort((block, ids, every["check"], every["key"]))
    ranked = every[order]
    later = np.empty(len(every), bool)
    later[order] = np.append(False, ranked[1:] == ranked[:-1])
    return np.split(later.view(np.uint8), np.cumsum([len(w) for w in windows])[:-1])


def _stretches(table: pa.Table, answers: pa.Table, length: int, ranges: int) -> pa.Table:
    """Send each distinct stretch of windows with the same repeated anchor, and
    each distinct window of anchors with much text."""
    keys = np.frombuffer(blocks.state_of(answers), np.uint64)
    kinds = blocks.answers_for(answers, keys, ranges, np.uint8)
    keys, large = keys[kinds == _REPEATED], keys[kinds == _LARGE]
    windows, window_starts = [np.zeros(0, _WINDOW)], [np.zeros(0, np.int64)]
    sizes = pc.binary_length(table["text"]).to_numpy().astype(np.int64)
    doc_ends = np.cumsum(sizes)
    ids = table["doc_id"].fill_null(_LAST_ID).to_numpy()
    contents: dict[bytes, int] = {}
    anchor_of, origins, found = [], [], []
    for at, data, ends in _pieces(table):
        of_window, valid, _ = _anchored(data, ends, length)
        if not valid.any():
            continue
        starts = np.flatnonzero(valid & _among(of_window, large))
        if len(starts):
            windows.append(_window_keys(data, starts, length))
            window_starts.append(starts + at)
        edge, until = _edges(of_window, valid & _among(of_window, keys))
        text = data.tobytes()
        docs = np.searchsorted(doc_ends, edge + at, side="right")
        for a, b, doc, anchor in zip(edge.tolist(), until.tolist(), docs.tolist(), of_window[edge].tolist()):
            content = text[a:b + length - 1]
            number = contents.setdefault(content, len(contents))
            if number == len(anchor_of):
                anchor_of.append(anchor)
                origins.append((ids[doc], a + at - (doc_ends[doc] - sizes[doc]), len(content)))
            found.append((a + at, b - a, number, 0))
    order = np.argsort(np.array(anchor_of, np.uint64), kind="stable")
    cuts = blocks.range_cuts(np.array(anchor_of, np.uint64)[order], ranges)
    new_number = np.empty(len(order), np.int32)
    new_number[order] = np.arange(len(order))
    stretches, origin = np.array(found, _STRETCH), np.array(origins, _ORIGIN)[order]
    stretches["content"] = new_number[stretches["content"]]
    stretches["range"] = np.searchsorted(cuts, stretches["content"], side="right") - 1
    # The first of equal windows is asked about; the others are repeats.
    window, starts = np.concatenate(windows), np.concatenate(window_starts)
    by_key = np.lexsort((starts, window["check"], window["key"]))
    window, starts = window[by_key], starts[by_key]
    new = np.append(True, window[1:] != window[:-1])[:len(window)]
    state = b"".join([np.array([new.sum(), len(new)]).tobytes(), starts[new].tobytes(), starts[~new].tobytes(),
                      stretches.tobytes()])
    window = window[new]
    window_ids = ids[np.searchsorted(doc_ends, starts[new], side="right")]
    window_cuts = blocks.range_cuts(window["key"], ranges)
    asked = [i for i in range(ranges) if window_cuts[i] < window_cuts[i + 1]]
    distinct = list(contents)
    full = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
    block = table["block"][0].as_py()
    return pa.table({
        "range": pa.array([*full, *(ranges + i for i in asked), block % ranges], pa.int32()),
        "block": pa.array([block] * (len(full) + len(asked) + 1), pa.int32()),
        "keys": pa.array([*(b"".join([distinct[j] for j in order[cuts[i]:cuts[i + 1]]]) for i in full),
                          *(window[window_cuts[i]:window_cuts[i + 1]].tobytes() for i in asked),
                          state], pa.binary()),
        "notes": pa.array([*(origin[cuts[i]:cuts[i + 1]].tobytes() for i in full),
                           *(window_ids[window_cuts[i]:window_cuts[i + 1]].tobytes() for i in asked),
                           None], pa.binary())})


def _repeats(questions: pa.Table, length: int) -> list[np.ndarray]:
    """Answer for each window of each stretch whether it also starts earlier."""
    origins = [np.frombuffer(x.as_py(), _ORIGIN) for x in questions["notes"]]
    block = np.repeat(questions["block"].to_numpy(), [len(o) for o in origins])
    origin = np.concatenate(origins)
    ends = [np.cumsum(o["size"]) for o in origins]
    texts = [data[e - s:e] for data, end, o in zip(questions["keys"].to_pylist(), ends, origins)
             for e, s in zip(end.tolist(), o["size"].tolist())]
    # Of equal stretches of several blocks, all but the earliest are repeats.
    earliest: dict[bytes, int] = {}
    by_age = np.lexsort((origin["start"], block, origin["doc_id"]))
    for i in by_age.tolist():
        earliest.setdefault(texts[i], i)
    kept = np.fromiter(earliest.values(), np.int64, len(earliest))

    windows = origin["size"] - length + 1
    first_answer = np.cumsum(windows) - windows
    out = np.ones(windows.sum(), bool)
    size = origin["size"][kept].astype(np.int64)
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    order, parted = common_prefixes(np.frombuffer(b"".join(earliest), np.uint8), length)
    # Each window's place among all starts, by document and then position.
    age = np.empty(len(by_age), np.int64)
    ids = np.stack([origin["doc_id"][by_age], block[by_age]])
    age[by_age] = np.cumsum(np.append(False, (ids[:, 1:] != ids[:, :-1]).any(axis=0)))
    place = np.repeat((age << 40 | origin["start"])[kept], size) + offset
    place[offset >= np.repeat(windows[kept], size)] = _LAST_ID  # too near the end
    place = np.append(place, _LAST_ID)[order]
    groups = np.flatnonzero(parted)
    earliest_place = np.repeat(np.minimum.reduceat(place, groups), np.diff(np.append(groups, len(place))))
    later = np.empty(len(place), bool)
    later[order] = place != earliest_place
    answers = np.split(later[:-1], np.cumsum(size)[:-1])
    for i, answer in zip(kept.tolist(), answers):
        out[first_answer[i]:first_answer[i] + windows[i]] = answer[:windows[i]]
    return np.split(out, np.cumsum([(o["size"] - length + 1).sum() for o in origins])[:-1])


def _kept(table: pa.Table, answers: pa.Table, length: int, ranges: int) -> pa.Table:
    state = blocks.state_of(answers)
    n_asked, n_windows = np.frombuffer(state, np.int64, 2).tolist()
    window_starts = np.frombuffer(state, np.int64, n_windows, 16)
    stretches = np.frombuffer(state[16 + 8 * n_windows:], _STRETCH)
    _, first = np.unique(stretches["content"], return_index=True)
    windows = stretches["windows"]
    per_range: dict[int, int] = {}
    for r, w in zip(stretches["range"][first].tolist(), windows[first].tolist()):
        per_range[r] = per_range.get(r, 0) + w
    bits = {r: b.as_py() for r, b in zip(answers["range"].to_pylist(), answers["bits"])}
    flat = np.concatenate([np.zeros(0, np.uint8), *(
        np.unpackbits(np.frombuffer(bits[r], np.uint8), count=per_range[r]) for r in sorted(per_range))])
    size = pc.sum(pc.binary_length(table["text"])).as_py()
    change = np.zeros(size + 1, np.int32)
    # Stretches met before in the block are repeats from end to end.
    again = np.ones(len(stretches), bool)
    again[first] = False
    np.add.at(change, stretches["start"][again], 1)
    np.add.at(change, (stretches["start"] + windows)[again] + length - 1, -1)
    w = windows[first].astype(np.int64)
    starts = np.arange(w.sum()) + np.repeat(stretches["start"][first] - np.cumsum(w) + w, w)
    starts = starts[flat.astype(bool)]
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    if n_windows:
        again = np.ones(n_windows, bool)
        again[:n_asked] = np.frombuffer(b"".join(bits[r] for r in sorted(bits) if r >= ranges), np.uint8)
        np.add.at(change, window_starts[again], 1)
        np.add.at(change, window_starts[again] + length, -1)
    gone = np.cumsum(change)[:-1] > 0
    columns: list[list] = [[], [], [], []]
    at = 0
    for text in table["text"].cast(pa.binary()):
        data = np.frombuffer(text.as_py(), np.uint8)
        mask = gone[at:at + len(data)]
        removed = int(mask.sum())
        spans = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + mask[:1].sum()) if removed else 0
        for column, value in zip(columns, (len(data), removed, spans, data[~mask].tobytes())):
            column.append(value)
        at += len(data)
    return pa.table({
        "doc_id": table["doc_id"], "n_bytes": pa.array(columns[0], pa.int64()),
        "n_removed": pa.array(columns[1], pa.int64()), "n_spans": pa.array(columns[2], pa.int64()),
        "kept": pa.array(columns[3], pa.binary())})


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = LENGTH) -> DataFrame:
    """UTF-8 texts without the bytes of repeated strings.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for every row:
    ``n_spans`` counts the gaps, and ``kept`` holds the remaining bytes, which
    may begin or end inside a character.

    Null and empty texts have no bytes.  Texts shorter than ``length`` lose
    nothing.  Rows without id count as the last documents.  Of rows with the
    same id, one counts as the earlier.  Other columns are not read.
    """
    texts, ranges = blocks.text_blocks(docs, id_col, text_col, RANGE_BYTES)
    by_block = texts.groupBy("block")
    questions = by_block.applyInArrow(lambda t: _seeds(blocks.ordered(t), length, ranges), blocks.QUESTIONS)
    most = RANGE_BYTES
    answers = blocks.resolve(questions, ranges, lambda q: _sorted_out(q, most))
    questions = by_block.cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, a: _stretches(blocks.ordered(t), a, length, ranges), blocks.QUESTIONS)
    answers = blocks.resolve(questions, ranges, lambda q: (
        _repeats(q, length) if q["range"][0].as_py() < ranges else _earlier_windows(q)))
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, a: _kept(blocks.ordered(t), a, length, ranges), _KEPT)
