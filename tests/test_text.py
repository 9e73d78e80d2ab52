"""Text-signal jobs against DuckDB SQL, and sampling laws."""

import pytest
from pyspark.sql import functions as F

from ebbtide.jobs import text as tj
from ebbtide.operators import text
from tests.compare import assert_matches
from tests.conftest import data_root

CASES = [
    ("eligible_texts", tj.eligible_texts, text.ELIGIBLE_TEXTS_SQL),
    ("truncated_texts", tj.truncated_texts, text.TRUNCATED_TEXTS_SQL),
    ("post_toxicity", tj.post_toxicity, text.POST_TOXICITY_SQL),
    ("post_toxicity_sentiment", tj.post_toxicity_sentiment, text.POST_TOXICITY_SENTIMENT_SQL),
    ("weekly_toxicity", tj.weekly_toxicity, text.WEEKLY_TOXICITY_SQL),
    ("weekly_centroids", tj.weekly_centroids, text.WEEKLY_CENTROIDS_SQL),
    ("topic_drift", tj.topic_drift, text.TOPIC_DRIFT_SQL),
    ("state_text_profile", tj.state_text_profile, text.STATE_TEXT_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, sf, name, job, sql):
    root = data_root(sf)
    assert_matches(job(spark, root), sql, root)


def test_sample_sizes_and_membership(spark, sf01):
    eligible = tj.eligible_texts(spark, sf01)
    small = text.sample_per_week(eligible, n=3)
    m = eligible.groupBy("community", "year_week").count()
    got = small.groupBy("community", "year_week").agg(F.count("*").alias("k"))
    bad = m.join(got, ["community", "year_week"], "left").filter(
        F.coalesce("k", F.lit(0)) != F.least("count", F.lit(3)))
    assert bad.count() == 0
    assert small.select("id", "text").subtract(eligible.select("id", "text")).count() == 0


def test_sample_ignores_partitioning(spark, sf01):
    eligible = tj.eligible_texts(spark, sf01)
    a = text.sample_per_week(eligible, n=3)
    b = text.sample_per_week(eligible.repartition(7, "id"), n=3)
    cols = ["community", "year_week", "id", "text", "source_file"]
    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(a.select(cols).collect(), key=key) == sorted(b.select(cols).collect(), key=key)
