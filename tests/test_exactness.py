"""Results that must not depend on rounding, the session or earlier calls."""

import datetime as dt
import shutil

import pandas as pd

from ebbtide.jobs import panel, store
from tests.compare import TABLES


def test_weeks_and_months_are_utc_in_any_session(spark, sf001):
    for job in (panel.weekly_panel, panel.monthly_panel):
        want = sorted(map(repr, job(spark, sf001).collect()))
        other = spark.newSession()
        other.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(map(repr, _rebuilt(job, other, sf001).collect())) == want


def _rebuilt(job, session, root):
    """The job's result, worked out anew instead of read from the store."""
    kept = dict(store._written)
    store._written.clear()
    try:
        return job(session, root)
    finally:
        store._written.update(kept)


def test_new_files_are_seen_in_the_same_session(spark, sf001, tmp_path):
    for table in TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path / f"{table}.parquet" / "first.parquet")
    root = str(tmp_path)
    before = panel.ingest_posts(spark, root).count()
    shutil.copy(f"{sf001}/posts.parquet", tmp_path / "posts.parquet" / "second.parquet")
    assert panel.ingest_posts(spark, root).count() == 2 * before
