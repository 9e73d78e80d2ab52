"""Panel merges, late-data impact and the panel and ingest streams."""

import datetime as dt
import glob
import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.jobs import incremental
from ebbtide.operators import collapse, panels
from ebbtide.schema import POST_SCHEMA, SOURCE_FILE_SCHEMA
from ebbtide.sources import crawl
from ebbtide.streaming.ingest import COPY, PostTable, start_incremental_ingest
from ebbtide.streaming.panel_store import PanelStore, collapse_onsets
from ebbtide.streaming.panel_stream import start_panel_stream
from tests.compare import assert_matches

HEADER = ["id", "created_utc", "community", "is_bot", "title", "body", "num_comments",
          "score", "upvote_ratio", "is_nsfw", "num_awards", "num_crossposts",
          "subscribers", "retrieved_utc"]


def ts(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def post(pid, day, community, comments, path, is_bot=False, retrieved=40):
    return (pid, ts(day), community, is_bot, "t", "b", comments, 1, 0.5, False, 0, 0, 10,
            ts(retrieved), path)


def small_crawl(spark):
    """Four crawl files; the last one re-crawls an old week, one row is a bot,
    one file has no community column and one repeats a row."""
    files = [
        ("crawl/b1/alpha.csv", HEADER, 10, ts(1)),
        ("crawl/b2/beta.csv", HEADER, 10, ts(2)),
        ("crawl/b3/gamma.csv", [c for c in HEADER if c != "community"], 10, ts(3)),
        ("crawl/b4/alpha.csv", HEADER, 10, ts(60)),
        ("crawl/b4/tracked_communities_list.csv", ["community"], 10, ts(60)),
    ]
    rows = []
    for w in range(8):
        rows.append(post(f"a{w}", 7 * w, "alpha", 10, "crawl/b1/alpha.csv"))
        rows.append(post(f"b{w}", 7 * w + 1, "beta", 20 - 2 * w, "crawl/b2/beta.csv"))
    rows.append(post("bot", 3, "alpha", 99, "crawl/b1/alpha.csv", is_bot=True))
    rows.append(post("g1", 5, None, 3, "crawl/b3/gamma.csv"))
    rows.append(post("g1", 5, None, 3, "crawl/b3/gamma.csv"))
    for w in range(3):
        rows.append(post(f"late{w}", 7 * w, "alpha", 1, "crawl/b4/alpha.csv", retrieved=70))
    return (spark.createDataFrame(rows, POST_SCHEMA),
            spark.createDataFrame(files, SOURCE_FILE_SCHEMA))


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_equals_batch_and_is_idempotent(spark):
    posts, files = small_crawl(spark)
    store = tempfile.mkdtemp(prefix="ebbtide-store-")
    want = rows_of(panels.weekly_panel(posts, files))
    got = incremental.upsert_weekly_panel(spark, posts, files, store, ts(10))
    assert rows_of(got) == want
    again = incremental.upsert_weekly_panel(spark, posts, files, store, ts(10))
    assert rows_of(again) == want


def test_merge_rewrites_only_touched_buckets(spark):
    posts, files = small_crawl(spark)
    path = tempfile.mkdtemp(prefix="ebbtide-store-")
    store = PanelStore(spark, path)
    store.merge(posts, files.filter(F.col("modified_utc") <= ts(10)), merge_id=0)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/state/*/*/*.parquet")}
    touched = store.merge(posts, files, merge_id=1)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/state/*/*/*.parquet")}
    alpha = store.state().filter(F.col("community") == "alpha").select("bucket").first()[0]
    assert touched == [alpha]
    assert before and all(after.get(p) == before[p] for p in before)
    assert all(f"bucket={alpha}/" in p for p in after if p not in before)
    # A finished merge id runs again as a no-op, and files merged again add nothing.
    assert store.merge(posts, files, merge_id=1) == []
    assert store.merge(posts, files, merge_id=2) == []
    assert rows_of(store.panel()) == rows_of(panels.weekly_panel(posts, files))


def test_replayed_merge_counts_files_once(spark):
    posts, files = small_crawl(spark)
    path = tempfile.mkdtemp(prefix="ebbtide-store-")
    store = PanelStore(spark, path)
    store.merge(posts, files.filter(F.col("modified_utc") <= ts(10)), merge_id=0)
    before = rows_of(store.panel())
    store.merge(posts, files, merge_id=1)
    # A merge that wrote everything but its commit: nothing of it shows, and
    # the same id runs again.
    [commit] = glob.glob(f"{path}/commits/1-*")
    os.remove(commit)
    assert rows_of(store.panel()) == before
    store.merge(posts, files, merge_id=1)
    assert rows_of(store.panel()) == rows_of(panels.weekly_panel(posts, files))


def test_late_impact_lists_changed_weeks(spark):
    posts, files = small_crawl(spark)
    got = incremental.late_impact(posts, files, ts(50))
    changed = {(r.community, r.year_week) for r in got.collect()}
    assert changed >= {("alpha", ts(0).date()), ("alpha", ts(7).date()),
                       ("alpha", ts(14).date())}
    assert all(c == "alpha" for c, _ in changed)
    row = got.filter(F.col("year_week") == ts(0).date()).first()
    assert (row.post_count_before, row.post_count_after) == (1, 2)


def _land(spark, posts, files, landing, start_index):
    """One landed Parquet file per crawl file, written in crawl order."""
    paths = [r.file_path for r in files.orderBy("modified_utc").collect()]
    for i, path in enumerate(paths):
        out = f"{landing}/f{start_index + i:04d}"
        posts.filter(F.col("source_file") == path).coalesce(1).write.parquet(out)
        for part in glob.glob(f"{out}/*.parquet"):
            os.replace(part, f"{landing}/f{start_index + i:04d}.parquet")


def test_panel_stream_survives_restart_and_repeats(spark):
    posts, files = small_crawl(spark)
    run = tempfile.mkdtemp(prefix="ebbtide-stream-")
    landing = f"{run}/landing"
    os.makedirs(landing)
    early = files.filter(F.col("modified_utc") <= ts(10))
    _land(spark, posts, early, landing, 0)
    start_panel_stream(spark, landing, files, f"{run}/panel", f"{run}/ckpt",
                       with_alerts=True, files_per_batch=1).awaitTermination()
    # Second run: the late crawl file lands, and an early file lands again.
    _land(spark, posts, files.filter(F.col("modified_utc") > ts(10)), landing, 10)
    _land(spark, posts, files.filter(F.col("file_path") == "crawl/b1/alpha.csv"),
          landing, 20)
    start_panel_stream(spark, landing, files, f"{run}/panel", f"{run}/ckpt",
                       with_alerts=True, files_per_batch=1).awaitTermination()
    store = PanelStore(spark, f"{run}/panel")
    batch = panels.weekly_panel(posts, files)
    assert rows_of(store.panel()) == rows_of(batch)
    assert rows_of(store.alerts()) == rows_of(collapse_onsets(collapse.collapse_labels(batch)))


def test_ingest_stream_adds_each_file_once(spark):
    posts, files = small_crawl(spark)
    run = tempfile.mkdtemp(prefix="ebbtide-ingest-")
    landing = f"{run}/landing"
    os.makedirs(landing)
    _land(spark, posts, files, landing, 0)
    _land(spark, posts, files.filter(F.col("file_path") == "crawl/b2/beta.csv"), landing, 10)
    for _ in range(2):
        start_incremental_ingest(spark, landing, f"{run}/posts", f"{run}/ckpt",
                                 files_per_batch=2).awaitTermination()
    got = PostTable(spark, f"{run}/posts").rows(files)
    assert rows_of(got) == rows_of(crawl.conformed_posts(posts, files))


def hard_deliveries(spark):
    """Batches of (rows, landed copy): a path twice in one batch, a file in two
    parts whose first names no community, and a repeat after both."""
    posts, files = small_crawl(spark)
    beta, alpha = "crawl/b2/beta.csv", "crawl/b1/alpha.csv"
    unnamed = [post(f"u{i}", 7 * i, None, 5, "crawl/b5/delta.csv") for i in range(3)]
    named = [post("n0", 1, "delta", 7, "crawl/b5/delta.csv"),
             post("n1", 8, "other", 7, "crawl/b5/delta.csv")]
    delta = spark.createDataFrame(unnamed + named, POST_SCHEMA)
    files = files.union(spark.createDataFrame(
        [("crawl/b5/delta.csv", HEADER, 10, ts(61)),
         ("crawl/b6/bad.csv", ["id"], 10, ts(62))], SOURCE_FILE_SCHEMA))
    bad = spark.createDataFrame([post("x", 1, "bad", 1, "crawl/b6/bad.csv")], POST_SCHEMA)
    of = lambda path: posts.where(F.col("source_file") == path)
    first_half = F.col("id").isin("a0", "a1", "a2")
    batches = [
        [(of(beta), "one"), (of(beta), "two"), (of(alpha).where(first_half), "one"),
         (delta.where("community IS NULL"), "one")],
        [(of(alpha).where(~first_half), "one"), (of(alpha), "two"), (bad, "two")],
        [(posts.where(~F.col("source_file").isin(alpha, beta)), "three"),
         (delta.where("community IS NOT NULL"), "one"), (delta, "three")],
    ]
    return posts.union(delta).union(bad), files, [
        reduce(DataFrame.union, [rows.withColumn(COPY, F.lit(copy)) for rows, copy in batch])
        for batch in batches]


def test_parts_and_repeats_in_any_batch_equal_the_whole_ingest(spark):
    posts, files, batches = hard_deliveries(spark)
    table = PostTable(spark, tempfile.mkdtemp(prefix="ebbtide-ingest-"))
    for i, batch in enumerate(batches):
        table.append_batch(batch, i)
        table.append_batch(batch, i)
    assert rows_of(table.rows(files)) == rows_of(crawl.conformed_posts(posts, files))
    assert [r.file_path for r in table.rejected(files).collect()] == ["crawl/b6/bad.csv"]


@pytest.mark.parametrize("headers_last", [False, True])
def test_parts_repeats_and_late_headers_equal_the_whole_panel(spark, headers_last):
    posts, files, batches = hard_deliveries(spark)
    store = PanelStore(spark, tempfile.mkdtemp(prefix="ebbtide-store-"))
    early = files.where(F.col("modified_utc") < ts(2)) if headers_last else files
    for i, batch in enumerate(batches):
        store.merge(batch, early, i, with_alerts=True)
    store.merge(batches[0].limit(0), files, len(batches), with_alerts=True)
    batch = panels.weekly_panel(posts, files)
    assert rows_of(store.panel()) == rows_of(batch)
    assert rows_of(store.alerts()) == rows_of(collapse_onsets(collapse.collapse_labels(batch)))


def test_files_of_a_landed_folder_are_one_copy(spark):
    posts, files = small_crawl(spark)
    run = tempfile.mkdtemp(prefix="ebbtide-ingest-")
    posts.repartition(5).write.parquet(f"{run}/landing/first")
    posts.repartition(3).write.parquet(f"{run}/landing/second")
    start_incremental_ingest(spark, f"file:{run}/landing/", f"{run}/posts", f"{run}/ckpt",
                             files_per_batch=2).awaitTermination()
    got = PostTable(spark, f"{run}/posts").rows(files)
    assert rows_of(got) == rows_of(crawl.conformed_posts(posts, files))


@pytest.mark.parametrize("name,job,sql", [
    ("weekly_panel_upsert", incremental.weekly_panel_upsert, panels.WEEKLY_PANEL_SQL),
    ("late_data_impact", incremental.late_data_impact, incremental.LATE_DATA_IMPACT_SQL),
])
def test_matches_sql(spark, sf01, name, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


def test_late_impact_matches_sql_odd(spark):
    from tests.conftest import data_root
    root = data_root("odd")
    assert_matches(incremental.late_data_impact(spark, root), incremental.LATE_DATA_IMPACT_SQL,
                   root)
