"""Removal of passages that the corpus holds more than once, by words.

A window of ``window`` consecutive words is a repeat if the same words also
start earlier: in a document with a smaller id, or earlier in the same
document.  Every word that a repeat covers is removed.

The search works level by level.  Short windows come first; only where all
the short pieces of a window are repeated are its pieces of twice the length
looked up, until the full length is reached or no candidate survives.  On the
first level only one piece of each window, its anchor, has to be looked up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbtide.llm import blocks

WINDOW = 20
#: No level uses windows shorter than this.
SHORTEST = 4

_KEPT = "doc_id long, n_words long, n_removed long, kept string"
_LAST_ID = np.iinfo(np.int64).max


def levels(window: int) -> list[int]:
    """Window lengths that double up to ``window``."""
    out = [window]
    while out[0] % 2 == 0 and out[0] // 2 >= SHORTEST:
        out.insert(0, out[0] // 2)
    return out


class _Block:
    """The words of a block and the windows that may still be repeats."""

    def __init__(self, table: pa.Table, window: int):
        self.table = blocks.ordered(table)
        self.number = table["block"][0].as_py()
        self.window = window
        docs = blocks.word_hashes(self.table["text"])
        self.sizes = np.array([len(d) for d in docs])
        self.words = np.concatenate(docs)
        ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        starts = np.arange(max(0, len(self.words) - window + 1))
        self.valid = starts + window <= ends[:len(starts)]

    def seeds(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors of the first level, whether each occurs twice in
        the block, and the anchor of each window."""
        grams = blocks.window_hash(self.words, length)
        if not self.valid.any():
            return grams[:0], np.zeros(0, bool), grams[:0]
        of_window, chosen = blocks.anchors(grams, self.window - length + 1, self.valid)
        keys, n = np.unique(chosen, return_counts=True)
        return keys, n > 1, of_window

    def pieces(self, length: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pieces of the candidate windows, whether each occurs twice
        in the block, and the hash of the piece at each word."""
        grams = blocks.window_hash(self.words, length)
        asked = np.zeros(len(grams), bool)
        starts = np.flatnonzero(candidates)
        for offset in range(0, self.window, length):
            asked[starts + offset] = True
        keys, n = np.unique(grams[asked], return_counts=True)
        return keys, n > 1, grams

    def surviving(self, answers: pa.Table, step: int, ranges: int) -> np.ndarray:
        """Windows all of whose pieces on level ``step`` are repeated."""
        length = levels(self.window)[step]
        alive = np.zeros(len(self.valid), bool)
        if step == 0:
            keys, _, of_window = self.seeds(length)
            hit = blocks.answers_for(answers, keys, ranges)
            starts = np.flatnonzero(self.valid)
            alive[starts] = hit[np.searchsorted(keys, of_window[starts])]
            return alive
        before = np.frombuffer(blocks.state_of(answers), np.uint8)
        before = np.unpackbits(before, count=len(alive)).astype(bool)
        keys, _, grams = self.pieces(length, before)
        hit = blocks.answers_for(answers, keys, ranges)
        starts = np.flatnonzero(before)
        for offset in range(0, self.window, length):
            starts = starts[hit[np.searchsorted(keys, grams[starts + offset])]]
        alive[starts] = True
        return alive

    def full_windows(self, candidates: np.ndarray):
        """Candidate starts, their distinct hashes with the first start of
        each, and which hash each candidate has."""
        starts = np.flatnonzero(candidates)
        grams = blocks.window_hash(self.words, self.window)[starts]
        keys, first, which = np.unique(grams, return_index=True, return_inverse=True)
        return starts, keys, first, which

    def first_ids(self, starts: np.ndarray) -> np.ndarray:
        """Ids of the documents that hold these words; null counts as last."""
        ids = self.table["doc_id"].fill_null(_LAST_ID).to_numpy()
        return ids[np.searchsorted(np.cumsum(self.sizes), starts, side="right")]


def _earlier_elsewhere(questions: pa.Table) -> list[np.ndarray]:
    """Answer for each window whether another block holds its first start."""
    keys, ids, cuts = blocks.asked(questions, np.int64)
    sizes = np.diff(np.concatenate([[0], cuts, [len(keys)]]))
    block = np.repeat(questions["block"].to_numpy(), sizes)
    order = np.lexsort((block, ids, keys))
    ranked = keys[order]
    out = np.empty(len(keys), bool)
    out[order] = np.append(False, ranked[1:] == ranked[:-1])
    return np.split(out, cuts)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Texts without the words of repeated windows.

    Returns ``doc_id, n_words, n_removed, kept`` for every input row; ``kept``
    joins the remaining words by one space.  Words are runs of characters
    other than space and the control characters 9 to 13, compared unchanged.

    Null and empty texts have no words.  Texts shorter than ``window`` lose
    nothing.  Rows without id count as the last documents.  Of rows with the
    same id, one counts as the earlier.  Other columns are not read.  An empty
    table gives an empty result.
    """
    texts, ranges = blocks.text_blocks(docs, id_col, text_col)
    lengths = levels(window)

    def first_questions(table: pa.Table) -> pa.Table:
        block = _Block(table, window)
        keys, twice, _ = block.seeds(lengths[0])
        return blocks.ask(block.number, ranges, keys, twice)

    def questions_at(step: int):
        def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
            block = _Block(table, window)
            alive = block.surviving(answers, step - 1, ranges)
            if step < len(lengths):
                keys, notes, _ = block.pieces(lengths[step], alive)
            else:
                starts, keys, first, _ = block.full_windows(alive)
                notes = block.first_ids(starts[first])
            return blocks.ask(block.number, ranges, keys, notes, np.packbits(alive).tobytes())
        return ask

    def kept(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _kept(_Block(table, window), answers, ranges)

    by_block = texts.groupBy("block")
    questions = by_block.applyInArrow(first_questions, blocks.QUESTIONS)
    for step in range(1, len(lengths) + 1):
        answers = blocks.resolve(questions, ranges, blocks.repeated)
        questions = by_block.cogroup(answers.groupBy("block")).applyInArrow(
            questions_at(step), blocks.QUESTIONS)
    answers = blocks.resolve(questions, ranges, _earlier_elsewhere)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(kept, _KEPT)


def _kept(block: _Block, answers: pa.Table, ranges: int) -> pa.Table:
    window = block.window
    alive = np.frombuffer(blocks.state_of(answers), np.uint8)
    starts, keys, first, which = block.full_windows(np.unpackbits(alive, count=len(block.valid)))
    repeat = blocks.answers_for(answers, keys, ranges)[which]
    repeat |= first[which] != np.arange(len(which))
    change = np.zeros(len(block.words) + 1, np.int32)
    np.add.at(change, starts[repeat], 1)
    np.add.at(change, starts[repeat] + window, -1)
    stays = np.cumsum(change)[:-1] == 0
    texts, n_removed, at = [], [], 0
    for text, size in zip(block.table["text"].cast(pa.binary()), block.sizes):
        mask = stays[at:at + size]
        words = text.as_py().split()
        if not mask.all():
            words = [words[i] for i in np.flatnonzero(mask)]
        texts.append(b" ".join(words))
        n_removed.append(size - len(words))
        at += size
    return pa.table({
        "doc_id": block.table["doc_id"], "n_words": pa.array(block.sizes, pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()),
        "kept": pa.array(texts, pa.binary()).cast(pa.string())})
