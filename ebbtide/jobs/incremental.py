"""Batch jobs for data that arrives late: panel merges and late-crawl impact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.jobs.panel import snap
from ebbtide.operators import collapse, panels
from ebbtide.plans.joins import broadcast_if_bounded
from ebbtide.schema import KEYS
from ebbtide.streaming.panel_store import PanelStore

# Default cutoffs sit this far before the latest time in the data, so the
# "new" side holds the most recent year of crawl files or crawls.
CUTOFF_LAG = dt.timedelta(days=365)


def latest_minus(df: DataFrame, column: str, lag: dt.timedelta = CUTOFF_LAG) -> dt.datetime:
    """A cutoff ``lag`` before the latest value of ``column`` (one aggregate)."""
    latest = df.agg(F.max(column)).first()[0]
    return latest - lag


def upsert_weekly_panel(spark: SparkSession, posts: DataFrame, source_files: DataFrame,
                        store_path: str, cutoff: dt.datetime) -> DataFrame:
    """Store the panel of files modified up to ``cutoff``, then merge the rest.

    Each merge takes only the posts of its own files, and the second one works
    out anew only the community buckets that they touch.  Both are recorded in
    the store's ledger, so running the job again over the same store changes
    nothing.
    """
    store = PanelStore(spark, store_path)
    is_old = F.coalesce(F.col("modified_utc") <= F.lit(cutoff), F.lit(False))
    for merge_id, part in enumerate([is_old, ~is_old]):
        files = source_files.where(part)
        paths = files.select(F.col("file_path").alias("source_file"))
        store.merge(posts.join(broadcast_if_bounded(paths, files.count()), "source_file",
                               "left_semi"), files, merge_id)
    return store.panel()


def weekly_panel_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Weekly panel built by merging the latest year of crawl files into a
    stored panel of the older ones."""
    s = snap(spark, root)
    t = s.tables
    cutoff = latest_minus(t.source_files, "modified_utc")
    store_path = s.path(f"weekly_panel_store/cutoff={cutoff:%Y%m%dT%H%M%S%f}")
    return upsert_weekly_panel(spark, t.posts, t.source_files, store_path, cutoff)


def late_impact(posts: DataFrame, source_files: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Community-weeks whose post count, comments or flag change when rows
    crawled after ``cutoff`` are added (or that exist on one side only)."""
    early = posts.filter(F.col("retrieved_utc").isNull()
                         | (F.col("retrieved_utc") <= F.lit(cutoff)))

    def side(p, tag):
        panel = panels.weekly_panel(p, source_files)
        flags = collapse.collapse_labels(panel)
        return panel.select(*KEYS, "post_count", "total_comments").join(
            flags.select(*KEYS, "is_collapsed"), KEYS).select(
            *KEYS, F.col("post_count").alias(f"post_count_{tag}"),
            F.col("total_comments").alias(f"total_comments_{tag}"),
            F.col("is_collapsed").alias(f"flag_{tag}"))

    both = side(early, "before").join(side(posts, "after"), KEYS, "full_outer")
    changed = (F.col("post_count_before").isNull() | F.col("post_count_after").isNull()
               | (F.col("post_count_before") != F.col("post_count_after"))
               | (F.col("total_comments_before") != F.col("total_comments_after"))
               | (F.col("flag_before") != F.col("flag_after")))
    return both.filter(changed).select(
        *KEYS, "post_count_before", "post_count_after", "total_comments_before",
        "total_comments_after", "flag_before", "flag_after")


def late_data_impact(spark: SparkSession, root: str) -> DataFrame:
    """Effect of the last year of crawls on the panel and collapse flags."""
    t = snap(spark, root).tables
    return late_impact(t.posts, t.source_files, latest_minus(t.posts, "retrieved_utc"))


def _late_sql() -> str:
    from ebbtide.operators.collapse import FLAGS_CTES
    before = FLAGS_CTES.replace(
        "FROM posts p JOIN files f", "FROM early_posts p JOIN files f")
    before = before.replace("files AS (", "early_posts AS (\n    SELECT * FROM posts\n"
                            "    WHERE retrieved_utc IS NULL OR retrieved_utc <= "
                            "(SELECT max(retrieved_utc) FROM posts) - INTERVAL 365 DAY\n),\n"
                            "files AS (", 1)
    rename = {n: f"{n}_b" for n in ("files", "kept", "named", "resolved", "panel", "eng",
                                     "flagged", "flags", "early_posts")}
    for a, b in rename.items():
        before = before.replace(f"{a} AS (", f"{b} AS (").replace(f"FROM {a} ", f"FROM {b} ") \
            .replace(f"FROM {a}\n", f"FROM {b}\n").replace(f"JOIN {a} ", f"JOIN {b} ")
    return before + "," + FLAGS_CTES.lstrip()


LATE_DATA_IMPACT_SQL = f"""WITH {_late_sql()}
SELECT coalesce(b.community, a.community) AS community,
       coalesce(b.year_week, a.year_week) AS year_week,
       b.post_count AS post_count_before, a.post_count AS post_count_after,
       b.total_comments AS total_comments_before, a.total_comments AS total_comments_after,
       b.is_collapsed AS flag_before, a.is_collapsed AS flag_after
FROM flags_b b FULL OUTER JOIN flags a
  ON b.community = a.community AND b.year_week = a.year_week
WHERE b.community IS NULL OR a.community IS NULL OR b.post_count <> a.post_count
   OR b.total_comments <> a.total_comments OR b.is_collapsed <> a.is_collapsed"""
