"""Nearest neighbours against brute force."""

import numpy as np

from ebbtide.llm import nearest, vectors
from tests.llm.test_near_vectors import odd


def test_recall_and_order(spark, sf01, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES", 200)
    monkeypatch.setattr(nearest, "QUERIES", 20)
    frame = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = frame.collect()
    ids = np.array([r.vec_id for r in rows])
    x = vectors.unit(np.array([r.embedding for r in rows], np.float64))
    got = {}
    for r in nearest.nearest(frame.where("vec_id % 10 = 0"), frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == (ids % 10 == 0).sum() and all(len(v) == 5 for v in got.values())
    hits = 0
    for query, found in got.items():
        score = x @ x[ids == query][0]
        best = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != query][:5]
        hits += len({i for i, _ in found} & set(ids[best]))
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        for i, s in found:
            assert abs(s - score[ids == i][0]) < 1e-12
    assert hits / (5 * len(got)) > 0.98


def test_error_bound_holds():
    rng = np.random.default_rng(3)
    x, q = (vectors.unit(rng.normal(size=(n, 48))) for n in (500, 40))
    guess, error = nearest.estimate(*nearest.encode(x), q)
    assert (np.abs(guess - q @ x.T) <= error).mean() > 0.99


def test_odd_rows(spark):
    frame = odd(spark)
    rows = nearest.nearest(frame, frame, k=2).orderBy("query_id", "rank").collect()
    got = [(r.query_id, r.rank, r.vec_id) for r in rows]
    assert got == [(10, 1, 11), (10, 2, 12), (11, 1, 10), (11, 2, 12), (12, 1, 10), (12, 2, 11),
                   (14, 1, 10), (14, 2, 11)]
    assert nearest.nearest(frame.limit(0), frame).count() == 0
    assert nearest.nearest(frame, frame.limit(0)).count() == 0
