"""Links between vectors against all pairs."""

import numpy as np
import pytest

from ebbtide.llm import near_vectors, vectors
from tests.llm.test_minhash import connected

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def embeddings(spark, sf01):
    return spark.read.parquet(f"{sf01}/embeddings.parquet")


def check(frame):
    rows = frame.select("vec_id", "embedding").collect()
    ids = [r.vec_id for r in rows]
    x = vectors.unit(np.array([r.embedding for r in rows], np.float64))
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    groups = connected(ids, [(ids[i], ids[j]) for i, j in np.argwhere(near)])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(frame).collect()}
    assert got == {i: (n, groups[i], groups[i] == i) for i, n in zip(ids, near.sum(axis=1))}


def test_embeddings(embeddings):
    check(embeddings)


def test_large_group(spark, monkeypatch):
    """Made-up vectors around few centres, so that buckets are cut into parts."""
    monkeypatch.setattr(near_vectors, "PART", 50)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 16))
    x = centres[rng.integers(0, 3, 600)] + rng.normal(size=(600, 16)) * rng.choice([0.0, 0.2, 0.4], (600, 1))
    check(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))


def odd(spark):
    """Made-up vectors that have no direction, copies, and odd ids."""
    nan, inf = float("nan"), float("inf")
    return spark.createDataFrame([
        (1, None, 0), (2, [0.0, 0.0], 0), (3, [1.0, nan], 0), (4, [inf, 1.0], 0), (5, [], 0),
        (6, [1.0, None], 0), (10, [1.0, 0.0], 1), (11, [2.0, 0.0], 1), (12, [1.0, 0.0], None),
        (12, [1.0, 0.0], None), (None, [0.0, 1.0], 1), (13, [1.0, 0.0, 0.0], 1), (14, [1e-30, 0.0], 1)],
        VECTORS)


def test_odd_rows(spark):
    frame = odd(spark).withColumnRenamed("label", "node")
    got = sorted(map(tuple, near_vectors.near_vectors(frame).collect()), key=repr)
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 13)] + [(None, 0, None, True)]
    group = [(10, 4, 10, True)] + [(i, 4, 10, False) for i in (11, 12, 12, 14)]
    assert got == sorted(alone + group, key=repr)
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0
