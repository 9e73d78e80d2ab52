"""Sampled text features, the enriched panel and the text-aware model table,
checked against brute-force pandas versions and the laws they must keep."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbtide.jobs import panel as pj
from ebbtide.jobs import text as tj
from ebbtide.jobs.panel import snap
from ebbtide.operators import panels, text
from ebbtide.schema import KEYS, LAG_BASE, LAGS, TEXT_COLUMNS
from tests.compare import assert_matches, spark_rows
from tests.conftest import data_root


def brute_text_features(sampled: pd.DataFrame, tox: pd.DataFrame, vecs: pd.DataFrame
                        ) -> pd.DataFrame:
    """Mean toxicity and drift per community-week by plain loops."""
    tox_by_id = dict(zip(tox["id"], tox["toxicity"]))
    vec_by_id = {i: np.asarray(v, dtype=np.float64) for i, v in zip(vecs["id"], vecs["embedding"])}
    out = []
    for community, rows in sampled.groupby("community"):
        prev = None
        for week, g in rows.sort_values("year_week").groupby("year_week", sort=True):
            ids = list(g["id"])
            avg_tox = float(np.mean([tox_by_id.get(i, 0.0) if i is not None else 0.0
                                     for i in ids]))
            vs = [vec_by_id[i] for i in ids if i is not None and i in vec_by_id]
            centroid = np.mean(vs, axis=0) if vs else None
            if centroid is None or prev is None:
                drift = 0.0
            else:
                drift = 1.0 - float(centroid @ prev) / (
                    np.linalg.norm(centroid) * np.linalg.norm(prev) + 1e-10)
            if centroid is not None:
                prev = centroid
            out.append((community, week, avg_tox, drift))
    return pd.DataFrame(out, columns=["community", "year_week", "avg_toxicity", "topic_drift"])


def as_dict(df: pd.DataFrame, cols):
    return {(r.community, r.year_week): tuple(getattr(r, c) for c in cols)
            for r in df.itertuples(index=False)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_small_sample_features_match_brute_force(spark, sf):
    s = snap(spark, data_root(sf))
    sampled = text.sample_per_week(tj.eligible_of(s), n=3, seed=7)
    got = spark_rows(text.weekly_text_features(sampled, tj.toxicity_of(s), tj.vectors_of(s)))
    want = brute_text_features(spark_rows(sampled), spark_rows(tj.toxicity_of(s)),
                               spark_rows(tj.vectors_of(s)))
    a = as_dict(got, ["avg_toxicity", "topic_drift"])
    b = as_dict(want, ["avg_toxicity", "topic_drift"])
    assert a.keys() == b.keys()
    for k in a:
        assert all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip(a[k], b[k])), k


def test_features_keep_their_laws(spark, sf01):
    s = snap(spark, sf01)
    eligible = tj.eligible_of(s)
    sampled = text.sample_per_week(eligible, n=2, seed=42)
    feats = text.weekly_text_features(sampled, tj.toxicity_of(s), tj.vectors_of(s))
    scored = text.lookup_by_id(eligible.select("id", *KEYS), tj.toxicity_of(s)) \
        .withColumn("t", F.coalesce("toxicity", F.lit(0.0)))
    bounds = scored.groupBy(*KEYS).agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    df = feats.join(bounds, KEYS)
    assert df.count() == feats.count() == bounds.count()
    bad = df.filter((F.col("avg_toxicity") < F.col("lo") - 1e-12)
                    | (F.col("avg_toxicity") > F.col("hi") + 1e-12)
                    | (F.col("topic_drift") < -1e-12) | (F.col("topic_drift") > 2 + 1e-12))
    assert bad.count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_unsampled_weeks_equal_full_signals(spark, sf):
    """Where no week so far has more than 100 texts, the sample is every text,
    so the stored features equal toxicity and drift over all texts."""
    root = data_root(sf)
    feats = spark_rows(tj.weekly_text_features(spark, root))
    full_tox = spark_rows(tj.weekly_toxicity(spark, root))
    full_drift = spark_rows(tj.topic_drift(spark, root))
    full = full_tox.merge(full_drift, on=KEYS)
    full = full.sort_values(KEYS)
    full["crowded"] = full.groupby("community")["text_count"].transform(
        lambda c: (c > tj.SAMPLE_SIZE).cummax())
    merged = feats.merge(full, on=KEYS, suffixes=("", "_full"))
    assert len(merged) == len(feats) == len(full)
    plain = merged[~merged["crowded"]]
    assert np.allclose(plain["avg_toxicity"], plain["avg_toxicity_full"], atol=1e-9)
    assert np.allclose(plain["topic_drift"], plain["topic_drift_full"], atol=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_enriched_panel_is_panel_plus_features(spark, sf):
    root = data_root(sf)
    enriched = tj.weekly_enriched_panel(spark, root)
    assert dict(enriched.dtypes)["year_week"] == "date"
    panel_cols = [c for c in enriched.columns if c not in TEXT_COLUMNS]
    assert_matches(enriched.select(*panel_cols), panels.WEEKLY_PANEL_SQL, root)
    got = spark_rows(enriched)
    feats = as_dict(spark_rows(tj.weekly_text_features(spark, root)), TEXT_COLUMNS)
    for r in got.itertuples(index=False):
        want = feats.get((r.community, r.year_week), (0.0, 0.0))
        assert (r.avg_toxicity, r.topic_drift) == pytest.approx(want, abs=1e-12)


def test_text_model_table_lags_enriched_panel(spark, sf01):
    model = spark_rows(pj.model_table(spark, sf01))
    with_text = spark_rows(tj.model_table_with_text(spark, sf01))
    assert len(with_text) == len(model)
    behaviour = ["is_collapsed", "engagement"] + [f"{b}_lag{k}" for b in LAG_BASE for k in LAGS]
    a = with_text.sort_values(KEYS).reset_index(drop=True)
    b = model.sort_values(KEYS).reset_index(drop=True)
    assert (a[KEYS].values == b[KEYS].values).all()
    for c in behaviour:
        assert np.allclose(a[c].astype(float), b[c].astype(float), equal_nan=True), c
    enriched = spark_rows(tj.weekly_enriched_panel(spark, sf01)).sort_values(KEYS)
    for c in TEXT_COLUMNS:
        for k in LAGS:
            enriched[f"{c}_lag{k}"] = enriched.groupby("community")[c].shift(k)
    lagged = a.merge(enriched, on=KEYS, suffixes=("", "_e"))
    assert len(lagged) == len(a)
    for c in TEXT_COLUMNS:
        for k in LAGS:
            assert np.allclose(lagged[f"{c}_lag{k}"], lagged[f"{c}_lag{k}_e"], atol=1e-12)


def test_model_table_rows_have_no_text_gaps(spark, sf01):
    df = tj.model_table_with_text(spark, sf01)
    lag_cols = [f"{c}_lag{k}" for c in TEXT_COLUMNS for k in LAGS]
    assert df.filter(F.greatest(*[F.col(c).isNull() for c in lag_cols])).count() == 0
