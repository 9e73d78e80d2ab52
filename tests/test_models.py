"""Metrics, baseline, models and explanations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.jobs import models as mj
from ebbtide.plans import baseline, explain
from tests.compare import assert_matches
from tests.conftest import data_root


def scored_fixture(spark):
    rows = [(0, 0.1), (0, 0.2), (0, 0.4), (0, 0.6), (0, 0.8), (1, 0.4), (1, 0.7), (1, 0.9)]
    return spark.createDataFrame(
        [(f"c{i}", y, int(p > 0.5), p) for i, (y, p) in enumerate(rows)],
        "community string, label int, prediction int, probability double")


CASES = [
    ("persistence_baseline_scores", mj.persistence_baseline_scores,
     baseline.PERSISTENCE_BASELINE_SCORES_SQL),
    ("baseline_confusion_matrix", mj.baseline_confusion_matrix,
     baseline.BASELINE_CONFUSION_MATRIX_SQL),
    ("baseline_classification_report", mj.baseline_classification_report,
     baseline.BASELINE_CLASSIFICATION_REPORT_SQL),
    ("baseline_roc_curve", mj.baseline_roc_curve, baseline.BASELINE_ROC_CURVE_SQL),
    ("baseline_roc_auc", mj.baseline_roc_auc, baseline.BASELINE_ROC_AUC_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_matches(job(spark, root), sql, root)


# ---------------------------------------------------------------- tree SHAP

def and_tree():
    # x0 <= 0.5 ? 0 : (x1 <= 0.5 ? 0 : 1), four equally frequent inputs.
    return explain.Tree(left=[1, -1, 3, -1, -1], right=[2, -1, 4, -1, -1],
                        feature=[0, 0, 1, 0, 0], threshold=[0.5, 0, 0.5, 0, 0],
                        value=[0.25, 0, 0.5, 0, 1], cover=[4, 2, 2, 1, 1])


def test_tree_shap_golden():
    t = and_tree()
    assert math.isclose(t.expected_value(), 0.25)
    phi = np.zeros(2)
    explain.tree_shap(t, [1, 1], phi)
    assert np.allclose(phi, [0.375, 0.375])
    phi = np.zeros(2)
    explain.tree_shap(t, [1, 0], phi)
    assert np.allclose(phi, [0.125, -0.375])


def cond_expectation(t, x, subset, j=0):
    if t.left[j] < 0:
        return t.value[j]
    f = t.feature[j]
    if f in subset:
        nxt = t.left[j] if x[f] <= t.threshold[j] else t.right[j]
        return cond_expectation(t, x, subset, nxt)
    lc, rc = t.left[j], t.right[j]
    return (t.cover[lc] * cond_expectation(t, x, subset, lc)
            + t.cover[rc] * cond_expectation(t, x, subset, rc)) / t.cover[j]


def brute_shapley(t, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [k for k in range(m) if k != i]
        for r in range(m):
            for s in itertools.combinations(others, r):
                w = math.factorial(r) * math.factorial(m - r - 1) / math.factorial(m)
                phi[i] += w * (cond_expectation(t, x, set(s) | {i})
                               - cond_expectation(t, x, set(s)))
    return phi


def random_tree(rng, m, depth):
    left, right, feat, thr, val, cov = [], [], [], [], [], []

    def grow(d, n):
        j = len(left)
        left.append(-1); right.append(-1); feat.append(0); thr.append(0.0)
        val.append(rng.uniform(-1, 1)); cov.append(float(n))
        if d < depth and n >= 2:
            feat[j] = rng.randrange(m)
            thr[j] = rng.uniform(0, 1)
            nl = rng.randint(1, n - 1)
            left[j] = grow(d + 1, nl)
            right[j] = grow(d + 1, n - nl)
        return j

    grow(0, 64)
    return explain.Tree(left, right, feat, thr, val, cov)


@pytest.mark.parametrize("seed", range(6))
def test_tree_shap_equals_brute_force(seed):
    rng = random.Random(seed)
    m = 4
    t = random_tree(rng, m, depth=4)
    for _ in range(3):
        x = [rng.uniform(0, 1) for _ in range(m)]
        phi = np.zeros(m)
        explain.tree_shap(t, x, phi)
        assert np.allclose(phi, brute_shapley(t, x, m), atol=1e-9)
        assert math.isclose(t.expected_value() + phi.sum(), t.predict(x), abs_tol=1e-9)


# ---------------------------------------------------------------- fitted models


def test_logistic_is_at_the_minimum(spark, sf01):
    s = mj.snap(spark, sf01)
    coefs = {r.feature: r.coefficient for r in mj.fit_logistic_risk(spark, sf01).collect()}
    train = mj._train(s).select("features", "label").collect()
    weights = mj._weights(s)
    x = np.array([r.features for r in train])
    z = np.array([1.0 if r.label == 1 else -1.0 for r in train])
    sw = np.array([weights[r.label] for r in train])
    from ebbtide.schema import FEATURES_28
    w = np.array([coefs[f] for f in FEATURES_28])
    b = coefs["(intercept)"]
    margin = z * (x @ w + b)
    g = -sw * z / (1 + np.exp(margin))
    grad_w = w + x.T @ g
    grad_b = g.sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_importances_sum_to_one(spark, sf01):
    vals = [r.importance for r in mj.feature_importance(spark, sf01).collect()]
    assert len(vals) == 28 and min(vals) >= 0 and math.isclose(sum(vals), 1.0, abs_tol=1e-9)
    top = mj.top_features(spark, sf01).collect()
    assert [r.rank for r in top] == list(range(1, 11))


def test_risk_timeline_covers_every_model_week(spark, sf01):
    timeline = mj.collapse_risk_timeline(spark, sf01)
    from ebbtide.jobs import panel as pj
    model = pj.model_table(spark, sf01).select("community", "year_week", "is_collapsed")
    keys = ["community", "year_week"]
    assert timeline.count() == model.count()
    joined = timeline.join(model.withColumnRenamed("is_collapsed", "flag"), keys)
    assert joined.count() == model.count()
    assert joined.filter((F.col("flag") != F.col("is_collapsed"))
                         | (F.col("warning") != (F.col("probability") > 0.5))
                         | (F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    test_scores = mj.fit_boosted_risk(spark, sf01).select(*keys, F.col("probability").alias("p"))
    same = timeline.filter(F.col("split") == "test").join(test_scores, keys)
    assert same.count() == test_scores.count()
    assert same.filter(F.abs(F.col("p") - F.col("probability")) > 1e-12).count() == 0
    spans = {r.community: (r.first_flagged, r.last_flagged)
             for r in pj.collapse_spans(spark, sf01).collect()}
    for r in timeline.select("community", "first_flagged", "last_flagged").distinct().collect():
        assert spans.get(r.community, (None, None)) == (r.first_flagged, r.last_flagged)
