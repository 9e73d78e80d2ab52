"""Early signs of decline against DuckDB SQL, small examples and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ebbtide.jobs import early_signs as jobs
from ebbtide.jobs import panel
from ebbtide.operators import early_signs
from ebbtide.plans import components
from tests.compare import assert_matches
from tests.conftest import data_root

CASES = [
    (jobs.drift_words, early_signs.DRIFT_WORDS_SQL),
    (jobs.toxicity_tipping_points, early_signs.TIPPING_POINTS_SQL),
    (jobs.collapse_onset_profile, early_signs.COLLAPSE_ONSET_PROFILE_SQL),
]


def week(n: int) -> dt.date:
    return dt.date(2020, 1, 6) + dt.timedelta(weeks=n)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder, job, sql):
    root = data_root(folder)
    assert_matches(job(spark, root), sql, root)


def test_word_score(spark):
    texts = spark.createDataFrame(
        [("c", week(0), "x " * 5 + "y " * 85), ("c", week(1), "X x x x x y y y y y")],
        "community string, year_week date, text string")
    row, = early_signs.drift_words(texts).collect()
    assert (row["word"], row["rank"], row["week_count"], row["earlier_count"]) == ("x", 1, 5, 5)
    assert row["score"] == pytest.approx(10.216512, abs=1e-6)


def test_tipping_week(spark):
    levels = {"rises": [0.1] * 4 + [0.5, 0.7, 0.5, 0.7], "falls": [0.5] * 4 + [0.1] * 4, "short": [0.1, 0.9]}
    rows = [(name, week(i), x) for name, values in levels.items() for i, x in enumerate(values)]
    found = {r["community"]: r for r in early_signs.tipping_points(
        spark.createDataFrame(rows, "community string, year_week date, avg_toxicity double")).collect()}
    assert found["rises"]["tipping_week"] == week(4)
    assert found["rises"][2:] == pytest.approx((0.1, 0.6, 0.0, 0.1))
    assert found["falls"][1:] == found["short"][1:] == (None,) * 5


def test_chambers_split_and_merge(spark):
    rows = [(week(i), c, chamber[0], len(chamber))
            for i, chambers in enumerate((["abc", "d"], ["a", "bcd"])) for chamber in chambers for c in chamber]
    flows = components.chamber_flows(spark.createDataFrame(
        rows, "year_week date, community string, chamber string, chamber_size long"))
    assert sorted(tuple(r) for r in flows.drop("year_week").collect()) == [
        ("a", "a", 1, 3, 1, True, False), ("a", "b", 2, 3, 3, True, True), ("d", "b", 1, 1, 3, False, True)]


def test_scorecard_and_coming_week(spark, sf001):
    card = jobs.community_health_scorecard(spark, sf001)
    assert_matches(card.drop("risk"), early_signs.SCORECARD_SQL, sf001)
    risk = jobs.next_week_risk(spark, sf001)
    assert risk.where(~F.col("probability").between(0, 1) | (F.size("features") != 28)).isEmpty()


def test_coming_week_has_the_features_of_the_row_that_follows(spark, sf001):
    weeks, flags = panel.weekly_panel(spark, sf001), panel.weekly_collapse_flags(spark, sf001)
    model = panel.model_table(spark, sf001)
    last = model.groupBy("community").agg(F.max("year_week").alias("end"))
    # What was known before the last row of each community in the model table.
    known = weeks.join(last, "community").where("year_week < end").drop("end")
    coming = early_signs.coming_weeks(known, flags)
    lags = [c for c in coming.columns if "_lag" in c]
    rows = model.join(last, "community").where("year_week = end").select("community", *lags)
    assert rows.count() == coming.count() > 0
    assert rows.exceptAll(coming.select("community", *lags)).isEmpty()
