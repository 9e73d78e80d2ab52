"""The distributed random forest against laws that any forest obeys."""

import numpy as np
import pytest

from ebbtide.plans import forest

WEIGHTS = {0: 0.7, 1: 1.6}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label follows from two of six features, with noise."""
    return spark.range(3000).selectExpr(
        "CONCAT('c', id % 30) AS community", "DATE_ADD(DATE'2020-01-06', CAST(id DIV 30 AS INT) * 7) AS year_week",
        "TRANSFORM(SEQUENCE(1, 6), i -> PMOD(XXHASH64(id, i), 1000) / 1000D) AS features").selectExpr(
        "*", "CAST(features[0] + features[1] * features[1] + PMOD(XXHASH64(year_week, community), 100) / 500D > 1.2 "
        "AS INT) AS label")


def fitted(train, cuts=None):
    cuts = cuts or [np.array(r.cuts) for r in forest.feature_cuts(train).orderBy("feature").collect()]
    tops = forest.grow_tops(train, cuts, WEIGHTS).persist()
    return cuts, tops, forest.grow_branches(train, cuts, tops, WEIGHTS).persist()


def test_more_rows_do_not_add_counts_to_shuffle(spark, rows, monkeypatch):
    monkeypatch.setattr(forest, "BRANCH_ROWS", 1000)
    monkeypatch.setattr(forest, "TASK_ROWS", 50)
    read, split = [], forest._best_splits
    monkeypatch.setattr(forest, "_best_splits", lambda dealt, *rest: read.append(
        (dealt.rdd.getNumPartitions(), dealt.is_cached)) or split(dealt, *rest))
    forest.grow_tops(rows, [np.linspace(0, 1, 9)[1:-1]] * 6, WEIGHTS)
    assert len(read) > 1 and set(read) == {(spark.sparkContext.defaultParallelism, True)}


def test_branch_ends_in_pure_leaves():
    rng = np.random.default_rng(1)
    x = np.unique(rng.integers(0, forest.BINS, (500, 7), np.uint8), axis=0)
    label, times = rng.integers(0, 2, len(x)), rng.integers(1, 4, len(x))
    branch, gained = forest.grown(x, label, times, forest._ids(5), np.array([1.0, 2.0]))
    assert (branch.share[branch.leaves(x, 0)] == label).all()
    # All impurity of the root is gone in the end.
    w = np.bincount(label, times) * [1.0, 2.0]
    assert gained.sum() == pytest.approx(w.sum() - (w * w).sum() / w.sum())


def test_best_split_is_found():
    rng = np.random.default_rng(2)
    x, label = rng.integers(0, 9, (60, 1), np.uint8), rng.integers(0, 2, 60)
    branch, _ = forest.grown(x, label, np.ones(60, int), forest._ids(0), np.array([1.0, 1.0]))

    def impurity(y):
        return len(y) - sum((y == c).sum() ** 2 for c in (0, 1)) / len(y)

    cost = {cut: impurity(label[x[:, 0] <= cut]) + impurity(label[x[:, 0] > cut]) for cut in range(x.min(), x.max())}
    assert cost[branch.cut[0]] == pytest.approx(min(cost.values()))
