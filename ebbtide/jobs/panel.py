"""Jobs from raw posts to the labelled panel, the model table and its layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.jobs.store import Snapshot
from ebbtide.operators import collapse, panels, reshape, scaling, splits
from ebbtide.sources import crawl, csv_files


def snap(spark: SparkSession, root: str) -> Snapshot:
    return Snapshot(spark, root)


# ---------------------------------------------------------------- ingest

def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Conformed posts of accepted files, community resolved; stored table."""
    s = snap(spark, root)
    t = s.tables
    return s.stored("posts_conformed", lambda: crawl.conformed_posts(t.posts, t.source_files))


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per post file: row count, missing required columns and usability."""
    t = snap(spark, root).tables
    return crawl.ingest_report(t.posts, t.source_files)


def _csv_tables(s: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Posts and files of a folder of crawl CSV files, which are read once."""
    rows = s.stored("csv_rows", lambda: csv_files.csv_rows(s.spark, s.root))
    files = s.stored("csv_files", lambda: csv_files.csv_headers(rows))
    return csv_files.csv_posts(rows, files), files


def ingest_crawl_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed posts of all usable CSV files below ``folder``; stored table."""
    s = snap(spark, folder)
    return s.stored("posts_conformed", lambda: crawl.conformed_posts(*_csv_tables(s)))


def crawl_csv_report(spark: SparkSession, folder: str) -> DataFrame:
    """``ingest_report`` on the CSV files below ``folder``."""
    return crawl.ingest_report(*_csv_tables(snap(spark, folder)))


def import_crawl_csv(spark: SparkSession, folder: str, root: str) -> None:
    """Turn the CSV files below ``folder`` into the tables ``posts`` and
    ``source_files`` of a new snapshot folder ``root``, for all other jobs."""
    posts, files = _csv_tables(snap(spark, folder))
    posts.write.parquet(f"{root.rstrip('/')}/posts.parquet")
    files.drop("first").write.parquet(f"{root.rstrip('/')}/source_files.parquet")


# ---------------------------------------------------------------- panels

def weekly_panel_table(s: Snapshot) -> DataFrame:
    t = s.tables
    return s.stored("weekly_panel", lambda: panels.weekly_panel(t.posts, t.source_files))


def weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Ten engagement metrics per community and week; stored table."""
    return weekly_panel_table(snap(spark, root))


def monthly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Seven engagement metrics per community and month; stored table."""
    s = snap(spark, root)
    t = s.tables
    return s.stored("monthly_panel", lambda: panels.monthly_panel(t.posts, t.source_files))


def flags_table(s: Snapshot) -> DataFrame:
    return s.stored("weekly_collapse_flags",
                    lambda: collapse.collapse_labels(weekly_panel_table(s)))


def weekly_collapse_flags(spark: SparkSession, root: str) -> DataFrame:
    """Collapse label per community-week."""
    return flags_table(snap(spark, root))


def model_table_of(s: Snapshot) -> DataFrame:
    return s.stored("model_table", lambda: collapse.model_table(weekly_panel_table(s)))


def model_table(spark: SparkSession, root: str) -> DataFrame:
    """Label plus 28 lag predictors, complete rows only; stored table."""
    return model_table_of(snap(spark, root))


def row_split_of(s: Snapshot) -> DataFrame:
    return s.stored("split_by_rows", lambda: splits.split_by_rows(model_table_of(s)))


def week_split_of(s: Snapshot) -> DataFrame:
    return s.stored("split_by_weeks", lambda: splits.split_by_weeks(model_table_of(s)))


def split_by_rows(spark: SparkSession, root: str) -> DataFrame:
    """Earliest 80% of model rows train."""
    return row_split_of(snap(spark, root))


def split_by_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Earliest 80% of distinct model weeks train."""
    return week_split_of(snap(spark, root))


def panel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row, week and community counts of the panel, model table and split sides."""
    s = snap(spark, root)
    model = model_table_of(s)
    sided = splits.with_split(model, row_split_of(s))
    return splits.dataset_summary({
        "weekly_panel": weekly_panel_table(s),
        "model_table": model,
        "train": sided.filter(F.col("split") == "train"),
        "test": sided.filter(F.col("split") == "test"),
    })


# ---------------------------------------------------------------- reports on labels

def collapse_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Engagement, timeline and label peaks and the flag over model weeks."""
    s = snap(spark, root)
    return collapse.collapse_timeline(model_table_of(s), flags_table(s))


def collapse_spans_of(s: Snapshot) -> DataFrame:
    return collapse.collapse_spans(model_table_of(s))


def collapse_spans(spark: SparkSession, root: str) -> DataFrame:
    """First and last flagged model week per community."""
    return collapse_spans_of(snap(spark, root))


def collapse_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive flagged weeks per community."""
    return collapse.collapse_episodes(flags_table(snap(spark, root)))


def first_collapsed_community(spark: SparkSession, root: str) -> DataFrame:
    """Community flagged earliest in the model table."""
    return collapse.first_collapsed(model_table_of(snap(spark, root)))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled weeks per collapse state."""
    return collapse.class_balance(flags_table(snap(spark, root)))


def state_profile(spark: SparkSession, root: str) -> DataFrame:
    """Healthy against collapsed weeks on awards, crossposts and score."""
    s = snap(spark, root)
    return collapse.state_profile(weekly_panel_table(s), flags_table(s))


def tracked_community_status(spark: SparkSession, root: str) -> DataFrame:
    """Span, flagged weeks and current state of every tracked name."""
    s = snap(spark, root)
    return collapse.tracked_status(s.tables.community_list, flags_table(s))


def engagement_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Weekly engagement of every tracked name, zero when silent."""
    s = snap(spark, root)
    return reshape.engagement_pivot(model_table_of(s), s.tables.community_list)


# ---------------------------------------------------------------- model inputs

def standardized_of(s: Snapshot) -> DataFrame:
    return s.stored("standardized_features", lambda: scaling.standardized_features(
        model_table_of(s), row_split_of(s)))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """28 lag predictors z-scored with training-row statistics."""
    return standardized_of(snap(spark, root))


def class_weights_of(s: Snapshot) -> DataFrame:
    train = standardized_of(s).filter(F.col("split") == "train")
    return scaling.class_weights(train)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return class_weights_of(snap(spark, root))


def node_index(spark: SparkSession, root: str) -> DataFrame:
    """0-based ids of model communities and weeks."""
    return reshape.node_index(model_table_of(snap(spark, root)))


def grid_of(s: Snapshot) -> DataFrame:
    return s.stored("dense_engagement_grid", lambda: reshape.dense_grid(model_table_of(s)))


def dense_engagement_grid(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled week-by-community engagement of the model table."""
    return grid_of(snap(spark, root))


def snapshots_of(s: Snapshot) -> DataFrame:
    return s.stored("node_snapshots", lambda: reshape.node_snapshots(model_table_of(s)))


def node_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per week and community: scaled features, label and presence."""
    return snapshots_of(snap(spark, root))
