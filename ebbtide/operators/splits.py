"""Chronological train/test splits of the model table.

Both splits are computed from per-week row counts: the weeks table has one
row per calendar week of the data (bounded by the time span, not the post
volume), so its running sums and ranks are cheap and it is broadcast back.
Only the week that the row cut falls into needs an order inside the week,
which is a window partitioned by week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.collapse import MODEL_CTES
from ebbtide.plans.joins import join_weeks


def _week_offsets(model: DataFrame) -> DataFrame:
    weeks = model.groupBy("year_week").agg(F.count(F.lit(1)).alias("_n"))
    # Global windows over the weeks table only: one row per distinct week.
    ordered = Window.orderBy("year_week")
    return weeks.select(
        "year_week", "_n",
        (F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
        F.row_number().over(ordered).alias("_week_rank"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_weeks"))


def split_by_rows(model: DataFrame, frac: float = 0.8) -> DataFrame:
    """The first ``floor(frac * n)`` rows by (year_week, community) train."""
    offsets = F.broadcast(_week_offsets(model))
    df = model.select("community", "year_week").join(offsets, "year_week")
    within = F.row_number().over(Window.partitionBy("year_week").orderBy("community"))
    rank = F.coalesce(F.col("_before"), F.lit(0)) + within
    cut = F.floor(F.col("_total") * F.lit(frac))
    return df.select(
        "community", "year_week",
        F.when(rank <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def split_by_weeks(model: DataFrame, frac: float = 0.8) -> DataFrame:
    """The ``floor(frac * W)`` earliest distinct weeks train."""
    offsets = F.broadcast(_week_offsets(model).select("year_week", "_week_rank", "_weeks"))
    df = model.select("community", "year_week").join(offsets, "year_week")
    return df.select(
        "community", "year_week",
        F.when(F.col("_week_rank") <= F.floor(F.col("_weeks") * F.lit(frac)), F.lit("train"))
        .otherwise(F.lit("test")).alias("split"))


def with_split(model: DataFrame, split: DataFrame) -> DataFrame:
    return join_weeks(model, split)


SPLIT_CTES = MODEL_CTES + """,
row_split AS (
    SELECT community, year_week,
           CASE WHEN row_number() OVER (ORDER BY year_week, community)
                     <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
    FROM model
),
week_split AS (
    SELECT m.community, m.year_week,
           CASE WHEN w.r <= floor(0.8 * w.n) THEN 'train' ELSE 'test' END AS split
    FROM model m JOIN (
        SELECT year_week, row_number() OVER (ORDER BY year_week) AS r, count(*) OVER () AS n
        FROM (SELECT DISTINCT year_week FROM model)) w
    ON m.year_week = w.year_week
)"""

SPLIT_BY_ROWS_SQL = f"WITH {SPLIT_CTES}\nSELECT * FROM row_split"
SPLIT_BY_WEEKS_SQL = f"WITH {SPLIT_CTES}\nSELECT * FROM week_split"

PANEL_SUMMARY_SQL = f"""WITH {SPLIT_CTES},
sides AS (SELECT 'train' AS dataset UNION ALL SELECT 'test'),
side_rows AS (
    SELECT s.dataset, m.community, m.year_week
    FROM sides s LEFT JOIN (
        SELECT r.split, m.community, m.year_week
        FROM model m JOIN row_split r
          ON m.community = r.community AND m.year_week = r.year_week) m
      ON m.split = s.dataset
)
SELECT 'weekly_panel' AS dataset, count(*) AS row_count, count(DISTINCT year_week) AS week_count,
       count(DISTINCT community) AS community_count FROM panel
UNION ALL
SELECT 'model_table', count(*), count(DISTINCT year_week), count(DISTINCT community) FROM model
UNION ALL
SELECT dataset, count(community), count(DISTINCT year_week), count(DISTINCT community)
FROM side_rows GROUP BY dataset"""


def dataset_summary(named: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct weeks and distinct communities for each named table.

    Each table is reduced by one aggregate; a table without rows still gives
    a row of zeros.
    """
    parts = []
    for name, df in named.items():
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("year_week").alias("week_count"),
            F.count_distinct("community").alias("community_count"),
        ).select(F.lit(name).alias("dataset"), "row_count", "week_count", "community_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
