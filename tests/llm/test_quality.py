"""Quality scores: held-out accuracy, and the score against the double sum."""

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import quality


@pytest.fixture(scope="module")
def labels(spark, sf01):
    return spark.read.parquet(f"{sf01}/labels.parquet")


def test_held_out_documents(documents, labels):
    machine = quality.fit_quality(documents, labels)
    scored = quality.score_quality(documents, machine).join(labels, "doc_id")
    rows = scored.where(quality.held_out("doc_id")).select("score", "quality").collect()
    right = [(r.score >= quality.THRESHOLD) == bool(r.quality) for r in rows]
    assert len(rows) > 50
    assert np.mean(right) > 0.95


def test_linear_time_score_is_the_double_sum():
    rng = np.random.default_rng(1)
    x, w, v = rng.normal(size=(5, 6)), rng.normal(size=6), rng.normal(size=(6, 3))
    machine = quality.Machine(0.3, w, v)
    for row, got in zip(x, machine.score(x)):
        pairs = sum(v[i] @ v[j] * row[i] * row[j] for i in range(6) for j in range(i + 1, 6))
        assert got == pytest.approx(1 / (1 + np.exp(-(0.3 + row @ w + pairs))))


def test_odd_rows(odd_documents, labels, spark):
    machine = quality.fit_quality(odd_documents, labels.limit(0))
    rows = quality.score_quality(odd_documents, machine).collect()
    assert {r.score for r in rows} == {0.5}
    mixed = spark.createDataFrame(
        [(1, 1), (2, 0), (2, 1), (3, None), (None, 0), (8, 1), (9, 0)], "doc_id long, quality int")
    machine = quality.fit_quality(odd_documents, mixed)
    rows = quality.score_quality(odd_documents, machine).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.features(pa.array([None, "", " "], pa.string())).shape == (3, quality.WIDTH)
    assert quality.score_quality(odd_documents.limit(0), machine).count() == 0
