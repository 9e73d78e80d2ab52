"""Highest inner products against brute force."""

import math

import numpy as np
import pytest

from ebbtide.llm import queries, top_scores


def plain(rows, asked, k=5):
    """``query_id, rank, vec_id, score`` from the scores of all pairs."""
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole = [math.floor(256 * x) for x in v]
            vectors[i] = min(vectors.get(i, whole), whole)
    out = []
    for q in sorted(vectors):
        if asked(q):
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                            if i != q and len(v) == len(vectors[q]))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def found(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.mark.parametrize("slices", [1, 2, 3])
def test_same_as_brute_force(spark, sf01, slices, monkeypatch):
    monkeypatch.setattr(top_scores, "SLICES", slices)
    monkeypatch.setattr(top_scores, "BLOCK", 6000)
    monkeypatch.setattr(top_scores, "HELD", 500)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()]
    assert found(queries.vector_scores(spark, sf01)) == plain(rows, lambda i: i % 50 == 0)


def test_many_equal_vectors(spark):
    """Made-up vectors, most of them the same or with equal scores."""
    rng = np.random.default_rng(5)
    rows = [(i, [0.5, 0.5, -0.25] if i % 3 else rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(300)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(top_scores.top_scores(frame.where("vec_id % 10 = 0"), frame))
    assert got == plain(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [math.nan, 1.0]),
            (5, [math.inf, 0.0]), (6, [0.0, 0.0]), (7, [1.0]), (8, [-3.0]), (9, []), (10, []),
            (None, [1.0, 2.0]), (11, [-1.0, -1.0]), (11, [5.0, -1.0]), (-12, [4e6, 3e6]), (13, [1e4, -2e4])]
    frame = spark.createDataFrame([(*r, r[0]) for r in rows], "vec_id long, embedding array<double>, score long")
    assert found(top_scores.top_scores(frame, frame, k=2)) == sorted(plain(rows, lambda i: True, 2))
    assert top_scores.top_scores(frame.limit(0), frame).count() == 0
    assert top_scores.top_scores(frame, frame.limit(0)).count() == 0
