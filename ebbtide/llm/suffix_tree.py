"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts of preceding words: of 1 to 8 words, then of
lengths that grow by half, without end.  A context is a state only if it
diverges from the next shorter one, which must also occur after other words,
and predicts its next words better than the next shorter state does: each
training word is predicted from all others, and the gains in log likelihood are
summed over all occurrences of the context.  A word is scored
in the state of the longest suffix that the tree holds; its distribution mixes
the counts seen there with that of the next shorter state.

The counts stay spread over key ranges.  Blocks of documents ask about the
words and contexts that they hold (see ``blocks``).  Each exchange tests the
contexts of one length and counts those of the next.  A context
that is no state is still lengthened while its occurrences leave room for a
gain that a state needs, so the search ends only when no longer context can
be one.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ebbtide.llm import blocks
from ebbtide.llm.tables import discard, written

FOLDS, HELD_OUT = 5, 1
#: Least gain of a state in log likelihood, over all its occurrences.
GAIN = 4.0
#: Weight of the shorter state: this much, and this share of the occurrences.
SHORTER, SHORTER_SHARE = 1.0, 0.5

#: Contexts of every length up to this are tested, then fewer, as a passage that
#: two texts share would need one exchange for each of its words.
EVERY_LENGTH = 8

_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
           "base_score double, score double, n_states_used long")
_END = np.uint64(0xE0D)
_STEPS = 1_000_000  # gains are summed in millionths
# Families of keys, each with key ranges of its own: words, contexts, contexts
# with their next word, and tests of contexts.
_WORDS, _CONTEXTS, _GRAMS, _TESTS = range(4)
# Outcome of a test: the context is a state; longer contexts may be states.
_STATE, _OPEN = 1, 2
#: Sums over the tokens of a document that no longer context can change.
_DOC = np.dtype([("base", np.float64), ("score", np.float64), ("known", np.int64), ("used", np.int64)])


def _packed(keys: np.ndarray) -> bytes:
    """The low six bytes of each key.  The range stands for the high bits, so
    two of the keys in a range are the same once in 10^14 pairs."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _ask(block: int, ranges: int, family: int, keys: np.ndarray, notes: np.ndarray) -> pa.Table:
    """Questions about ascending keys.  All ranges of words are asked, as each
    adds its share to the totals."""
    cuts = blocks.range_cuts(keys, ranges)
    parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b or family == _WORDS]
    pack = np.ndarray.tobytes if family == _WORDS else _packed
    return pa.table({
        "range": pa.array([family * ranges + i for i, _, _ in parts], pa.int32()),
        "block": pa.array([block] * len(parts), pa.int32()),
        "keys": pa.array([pack(keys[a:b]) for _, a, b in parts], pa.binary()),
        "notes": pa.array([notes[a:b].tobytes() for _, a, b in parts], pa.binary())})


def _sums(questions: pa.Table, ranges: int) -> list[np.ndarray]:
    """Sum of the notes on each key, or for tests their outcome; before them,
    for words, how many distinct ones and how many in all the range has seen in
    training."""
    family = questions["range"][0].as_py() // ranges
    read = (lambda b: np.frombuffer(b, np.uint64)) if family == _WORDS else _unpacked
    keys = [read(x.as_py()) for x in questions["keys"]]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    if family == _TESTS:
        notes = np.concatenate([np.frombuffer(x.as_py(), np.int64).reshape(-1, 2) for x in questions["notes"]])
        gain, room = (np.bincount(which, n, len(distinct)) >= GAIN * _STEPS for n in notes.T)
        return np.split((gain * _STATE + (gain | room) * _OPEN).astype(np.uint8)[which], cuts)
    notes = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in questions["notes"]])
    total = np.bincount(which, notes, len(distinct)).astype(np.int64)
    head = np.array([np.count_nonzero(total), total.sum()]) if family == _WORDS else np.zeros(0, np.int64)
    return [np.frombuffer(head.tobytes() + _small(part), np.uint8) for part in np.split(total[which], cuts)]


def _answers(answers: pa.Table, ranges: int, family: int) -> list[bytes]:
    """Answers of one family's ranges, in order."""
    found = {r: b for r, b in zip(answers["range"].to_pylist(), answers["bits"]) if r // ranges == family}
    return [found[r].as_py() for r in sorted(found)]


def _small(counts: np.ndarray) -> bytes:
    """Whole numbers, most of which fit in one byte."""
    large = (counts < 0) | (counts >= 255)
    return (np.int64(large.sum()).tobytes() + counts[large].tobytes()
            + np.where(large, 255, counts).astype(np.uint8).tobytes())


def _joined(answers: list[bytes]) -> np.ndarray:
    """The numbers in several answers."""
    counts = [np.zeros(0, np.int64)]
    for data in answers:
        n = len(data) - 8 - 8 * int(np.frombuffer(data, np.int64, 1)[0])
        counts.append(_read_small(data, n)[0])
    return np.concatenate(counts)


def _read_small(state: bytes, n: int) -> tuple[np.ndarray, bytes]:
    at = 8 + 8 * int(np.frombuffer(state, np.int64, 1)[0])
    counts = np.frombuffer(state, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(state[8:at], np.int64)
    return counts, state[at + n:]


class _Block:
    """The tokens of a block."""

    def __init__(self, table: pa.Table, ranges: int):
        self.table, self.ranges = blocks.ordered(table), ranges
        self.number = table["block"][0].as_py()
        docs = blocks.word_hashes(self.table["text"], lower=True)
        self.sizes = np.array([len(d) for d in docs]) + 1
        self.tokens = np.concatenate([x for d in docs for x in (d, [_END])]).astype(np.uint64)
        self.train = np.repeat(~_held_out(self.table), self.sizes)
        self.doc = np.repeat(np.arange(len(docs)), self.sizes)
        self.place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)

    def contexts(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` words before each of the tokens ``at``."""
        return blocks.window_hash(self.tokens, length)[at - length]

    def ask_counts(self, at: np.ndarray, length: int) -> list[pa.Table]:
        """Ask how often the context of each token was seen in training, and
        how often with the token after it."""
        contexts = self.contexts(at, length)
        return [self.ask_count(_CONTEXTS, contexts, at),
                self.ask_count(_GRAMS, blocks.pair_hash(contexts, self.tokens[at]), at)]

    def ask_count(self, family: int, keys: np.ndarray, at: np.ndarray) -> pa.Table:
        keys, which = np.unique(keys, return_inverse=True)
        seen = np.bincount(which, self.train[at], len(keys)).astype(np.int32)
        return _ask(self.number, self.ranges, family, keys, seen)

    def counts(self, at: np.ndarray, length: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The answers to ``ask_counts`` for each token."""
        contexts = self.contexts(at, length)
        total, count = (
            _joined(_answers(answers, self.ranges, family))[np.unique(keys, return_inverse=True)[1]]
            for family, keys in ((_CONTEXTS, contexts),
                                 (_GRAMS, blocks.pair_hash(contexts, self.tokens[at]))))
        return total, count


def next_length(length: int) -> int:
    """The length of the contexts that are tested after those of ``length``."""
    return length + 1 if length < EVERY_LENGTH else length + length // 2


def _held_out(table: pa.Table) -> np.ndarray:
    return np.array([i is not None and zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT
                     for i in table["doc_id"].to_pylist()], bool)


def _mixed(count: np.ndarray, total: np.ndarray, shorter: np.ndarray, left_out: int = 0) -> np.ndarray:
    """Probability in a state, given that in the next shorter one."""
    total = np.maximum(total - left_out, 0)
    weight = SHORTER + SHORTER_SHARE * total
    return (np.maximum(count - left_out, 0) + weight * shorter) / (total + weight)


class _Tokens:
    """Tokens that a longer context may still predict better: where they are,
    their probability, the same with this occurrence left out of training, and
    whether a context predicts them; then the counts for the context in test."""

    TYPES = (np.int32, np.float32, np.float32, np.bool_)

    def __init__(self, *columns: np.ndarray):
        self.columns = [c.astype(t, copy=False) for c, t in zip(columns, self.TYPES)]
        self.at, self.chance, self.left_out, self.used = self.columns

    def where(self, chosen: np.ndarray) -> _Tokens:
        return _Tokens(*(c[chosen] for c in self.columns))

    def close(self, docs: np.ndarray, doc: np.ndarray) -> None:
        """Add the tokens to the sums of their documents."""
        docs["score"] += np.bincount(doc[self.at], np.log10(self.chance.astype(float)), len(docs))
        docs["used"] += np.bincount(doc[self.at], self.used, len(docs)).astype(np.int64)


def _count_words(ranges: int, table: pa.Table) -> pa.Table:
    block = _Block(table, ranges)
    return pa.concat_tables([
        block.ask_count(_WORDS, block.tokens, np.arange(len(block.tokens))),
        *block.ask_counts(np.flatnonzero(block.place >= 1), 1)])


def _without_context(block: _Block, answers: pa.Table) -> tuple[int, np.ndarray, _Tokens]:
    """Words in training, sums of each document, and all tokens."""
    found = _answers(answers, block.ranges, _WORDS)
    distinct, total = np.sum([np.frombuffer(f, np.int64, 2) for f in found], axis=0)
    count = _joined([f[16:] for f in found])[np.unique(block.tokens, return_inverse=True)[1]]
    chance, left_out = (
        (np.maximum(count - less, 0) + 0.5) / (total - less + 0.5 * (distinct + 1)) for less in (0, 1))
    docs = np.zeros(len(block.sizes), _DOC)
    docs["base"] = np.bincount(block.doc, np.log10(chance), len(docs))
    docs["known"] = np.bincount(block.doc, count > 0, len(docs))
    return total, docs, _Tokens(np.arange(len(count)), chance, left_out, np.zeros(len(count)))


def _tested(block: _Block, length: int, state: bytes, answers: pa.Table
            ) -> tuple[_Tokens, np.ndarray, np.ndarray]:
    """Tokens with the outcome for their contexts of this length, which of them
    longer contexts may still predict better, and how often each context occurs."""
    n = int(np.frombuffer(state, np.int64, 1)[0])
    state, columns = state[8:], []
    for kind in _Tokens.TYPES:
        columns.append(np.frombuffer(state, kind, n))
        state = state[columns[-1].nbytes:]
    tokens = _Tokens(*columns)
    count, state = _read_small(state, n)
    keys, which = np.unique(block.contexts(tokens.at, length), return_inverse=True)
    total = _read_small(state, len(keys))[0][which]
    outcome = np.frombuffer(b"".join(_answers(answers, block.ranges, _TESTS)), np.uint8)[which]
    in_state = outcome & _STATE > 0
    return _Tokens(
        tokens.at, np.where(in_state, _mixed(count, total, tokens.chance), tokens.chance),
        np.where(in_state, _mixed(count, total, tokens.left_out, 1), tokens.left_out),
        tokens.used | in_state), outcome & _OPEN > 0, total


def _lengthen(ranges: int, shorter_length: int, length: int, table: pa.Table, answers: pa.Table) -> pa.Table:
    """Test the contexts of this length, and count those of the next."""
    if shorter_length:
        state = blocks.state_of(answers)
        head = 16 + table.num_rows * _DOC.itemsize
        if len(state) == head:
            return _state(table["block"][0].as_py(), ranges, state)
    block = _Block(table, ranges)
    if not shorter_length:
        train_tokens, docs, tokens = _without_context(block, answers)
        is_open = np.ones(len(tokens.at), bool)
        before = np.full(len(tokens.at), -1)
        asked = block.place >= 1
    else:
        train_tokens = np.frombuffer(state, np.int64, 1)[0]
        docs = np.frombuffer(state[16:head], _DOC).copy()
        tokens, is_open, before = _tested(block, shorter_length, state[head:], answers)
        asked = block.place[tokens.at] >= length
    total, count = np.zeros((2, len(tokens.at)), np.int64)
    total[asked], count[asked] = block.counts(tokens.at[asked], length, answers)
    is_open &= total > 1  # with one occurrence left out, some must remain
    tokens.where(~is_open).close(docs, block.doc)
    tokens, total, count, before = tokens.where(is_open), total[is_open], count[is_open], before[is_open]
    head = np.array([train_tokens, 0]).tobytes() + docs.tobytes()
    if not len(tokens.at):
        return _state(block.number, ranges, head)

    # No longer context can do better than one that only this word follows.
    shorter = tokens.left_out.astype(float)
    keys, first, which = np.unique(block.contexts(tokens.at, length), return_index=True, return_inverse=True)
    # One that occurs as often as the shorter context has nothing new to say.
    notes = [np.bincount(which, np.where(block.train[tokens.at] & counts, np.log(longer / shorter), 0), len(keys))
             for longer, counts in ((_mixed(count, total, shorter, 1), total != before),
                                    (_mixed(count, count, shorter, 1), True))]
    state = b"".join([head, np.int64(len(tokens.at)).tobytes(), *(c.tobytes() for c in tokens.columns),
                      _small(count), _small(total[first])])
    return pa.concat_tables([
        _ask(block.number, ranges, _TESTS, keys, np.rint(np.stack(notes, 1) * _STEPS).astype(np.int64)),
        *block.ask_counts(tokens.at[block.place[tokens.at] >= next_length(length)], next_length(length)),
        _state(block.number, ranges, state)])


def _state(block: int, ranges: int, state: bytes) -> pa.Table:
    return pa.table({
        "range": pa.array([block % ranges], pa.int32()), "block": pa.array([block], pa.int32()),
        "keys": pa.array([state], pa.binary()), "notes": pa.array([None], pa.binary())})


def _score(table: pa.Table, answers: pa.Table) -> pa.Table:
    table, state = blocks.ordered(table), blocks.state_of(answers)
    docs = np.frombuffer(state[16:], _DOC)
    sizes = [len(d) + 1 for d in blocks.word_hashes(table["text"])]
    return pa.table({
        "doc_id": table["doc_id"], "held_out": pa.array(_held_out(table)),
        "n_tokens": pa.array(sizes, pa.int64()), "n_known": pa.array(docs["known"]),
        "train_tokens": pa.array(np.repeat(np.frombuffer(state, np.int64, 1), len(docs))),
        "base_score": pa.array(docs["base"]), "score": pa.array(docs["score"]),
        "n_states_used": pa.array(docs["used"])})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each text under a suffix tree of the corpus.

    The tree learns from all documents but those that ``held_out`` marks: the
    CRC-32 of the id, as text, leaves remainder 1 by 5.  A text is its words,
    with A to Z in lower case, and one end, which counts as a token.  Returns
    for every row ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score, n_states_used``: ``base_score`` is the score without
    contexts, and the last column counts the tokens that a context predicted.

    Null and empty texts are an end alone.  Rows without id are learnt from.
    Repeated rows count each.  Other columns are not read.
    """
    texts, ranges = blocks.text_blocks(docs, id_col, text_col)
    texts = texts.repartition(ranges, "block").persist(StorageLevel.DISK_ONLY)
    by_block = texts.groupBy("block")
    questions = by_block.applyInArrow(lambda t: _count_words(ranges, t), blocks.QUESTIONS)
    shorter, length = 0, 1
    answers, old = None, None
    try:
        while True:
            answers, old = written(blocks.resolve(questions, ranges, lambda q: _sums(q, ranges))), answers
            if old:
                discard(old)
            if answers.where("range >= 0").isEmpty():
                break
            questions = by_block.cogroup(answers.groupBy("block")).applyInArrow(
                partial(_lengthen, ranges, shorter, length), blocks.QUESTIONS)
            shorter, length = length, next_length(length)
        return written(by_block.cogroup(answers.groupBy("block")).applyInArrow(_score, _SCORES))
    finally:
        texts.unpersist()
