"""Suffix-tree scores against a plain version with dictionaries."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ebbtide.llm import suffix_tree as tree


def plain_scores(rows):
    """``base_score, score`` of each row, with all counts in dictionaries."""
    docs = []
    for doc_id, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        docs.append((doc_id, [*re.findall(r"[^\x20\x09-\x0D]+", text), None],
                     doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1))
    words = Counter(w for _, t, train in docs if train for w in t)
    total, distinct = sum(words.values()), len(words)
    # Each token's document and place, whether it trains, and its probability:
    # as it is, and with itself left out of training.
    tokens = [[d, k, train, *((max(words[w] - less, 0) + 0.5) / (total - less + 0.5 * (distinct + 1))
                              for less in (0, 1))]
              for d, (_, t, train) in enumerate(docs) for k, w in enumerate(t)]
    base = [0.0] * len(docs)
    for d, _, _, chance, _ in tokens:
        base[d] += math.log10(chance)

    # Contexts that occur more than once are tested at each length of the tree.
    size, left, before = 1, tokens, {}
    while left:
        found = defaultdict(list)
        for token in left:
            if token[1] >= size:
                found[tuple(docs[token[0]][1][token[1] - size:token[1]])].append(token)
        left = []
        for same in found.values():
            n = sum(t[2] for t in same)
            if n < 2:
                continue
            left += same
            new = before.get(id(same[0])) != n
            before.update({id(t): n for t in same})
            after = Counter(docs[d][1][k] for d, k, train, _, _ in same if train)
            longer = [[(max(after[docs[t[0]][1][t[1]]] - less, 0) + weight * t[3 + less]) / (n - less + weight)
                       for less in (0, 1) for weight in [tree.SHORTER + tree.SHORTER_SHARE * (n - less)]]
                      for t in same]
            if new and sum(math.log(chances[1] / t[4]) for t, chances in zip(same, longer) if t[2]) >= tree.GAIN:
                for t, chances in zip(same, longer):
                    t[3:] = chances
        size = tree.next_length(size)
    score = [0.0] * len(docs)
    for d, _, _, chance, _ in tokens:
        score[d] += math.log10(chance)
    return [(i, len(t), b, s) for (i, t, _), b, s in zip(docs, base, score)]


def compare(frame):
    want = plain_scores([(r.doc_id, r.text) for r in frame.select("doc_id", "text").collect()])
    got = tree.score_texts(frame).collect()

    def key(r):
        return r[0] is None, r[0] or 0, r[1], round(r[2], 3)

    got = sorted(((r.doc_id, r.n_tokens, r.base_score, r.score) for r in got), key=key)
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want, key=key)):
        assert a[:2] == b[:2]
        assert a[2] == pytest.approx(b[2], rel=1e-9)
        assert a[3] == pytest.approx(b[3], rel=1e-3)


def test_same_as_plain_version(documents):
    compare(documents)


def test_contexts_help_on_held_out_documents(documents):
    rows = [r for r in tree.score_texts(documents).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert sum(r.n_states_used for r in rows) > 0


def test_words_that_depend_on_distant_ones(spark):
    """Made-up texts whose last word follows from the word five places before."""
    rows = [(i, f"{'left' if i % 2 else 'right'} a b c d {'west' if i % 2 else 'east'}") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    compare(frame)
    by_id = {r.doc_id: r.score for r in tree.score_texts(frame).collect()}
    swapped = spark.createDataFrame([*rows, (60, "left a b c d east")], frame.schema)
    wrong = tree.score_texts(swapped).where("doc_id = 60").first().score
    assert wrong < min(by_id.values()) - 0.5


def test_passage_that_two_training_documents_share(spark):
    """Made-up texts of words that occur nowhere else, but for one passage,
    which a held-out document copies."""
    passage = " ".join(f"rare{i}" for i in range(20))
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(50))) for i in range(40)]
    rows += [(40, f"{passage} one"), (42, f"{passage} two"), (41, passage)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    compare(frame)
    copy = tree.score_texts(frame).where("doc_id = 41").first()
    assert copy.held_out and copy.n_states_used >= 19
    assert copy.score > copy.base_score / 2


def test_odd_rows(odd_documents):
    compare(odd_documents)
    assert tree.score_texts(odd_documents.limit(0)).count() == 0
