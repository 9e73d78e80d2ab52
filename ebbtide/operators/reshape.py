"""Dense week-by-community layouts: node ids, the zero-filled grid, pivots and
graph node snapshots.

The time axis is the set of weeks seen in any community.  It is bounded by the
calendar span of the data (52 a year), so it is collected once and used as a
literal array; each community's rows are gathered (at most one per week) and
expanded over that axis with ``explode``, which builds the grid with one
shuffle by community and no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.scaling import fit_scaler, scaled_array, z_scores_sql
from ebbtide.operators.splits import SPLIT_CTES
from ebbtide.schema import FEATURES_28


def grid_weeks(model: DataFrame) -> list[dt.date]:
    """Sorted distinct weeks of a table (bounded by its calendar span)."""
    return [r[0] for r in model.select("year_week").distinct().orderBy("year_week").collect()]


def weeks_literal(weeks: list[dt.date]):
    return F.array(*[F.lit(w) for w in weeks]).cast("array<date>") if weeks else \
        F.array().cast("array<date>")


def densify(df: DataFrame, weeks: list[dt.date], values: dict[str, object]) -> DataFrame:
    """Expand each community over every week of ``weeks``.

    ``values`` maps a column of ``df`` to its default (a Column) for weeks
    without a row.  Adds ``observed``: whether the community has a row there.
    """
    names = list(values)
    per = df.groupBy("community").agg(
        F.map_from_entries(F.collect_list(F.struct("year_week", F.struct(*names)))).alias("_m"))
    per = per.select("community", "_m", F.explode(weeks_literal(weeks)).alias("year_week"))
    hit = F.element_at(F.col("_m"), F.col("year_week"))
    cols = [F.coalesce(hit[n], values[n]).alias(n) for n in names]
    return per.select("year_week", "community", *cols, hit.isNotNull().alias("observed"))


def dense_grid(model: DataFrame, weeks: list[dt.date] | None = None) -> DataFrame:
    """Engagement for every (model week, model community) pair, 0 where absent."""
    weeks = grid_weeks(model) if weeks is None else weeks
    return densify(model.select("community", "year_week", "engagement"), weeks,
                   {"engagement": F.lit(0).cast("bigint")})


def node_index(model: DataFrame) -> DataFrame:
    """0-based ids for sorted distinct communities and weeks.

    The numbered sets are the distinct communities and weeks, not panel rows;
    both are small next to the panel, so a global ordering window is used.
    """
    comms = model.select(F.col("community").alias("name")).distinct()
    weeks = model.select(F.date_format("year_week", "yyyy-MM-dd").alias("name")).distinct()
    w = Window.orderBy("name")
    return (comms.select(F.lit("community").alias("kind"), "name",
                         (F.row_number().over(w) - 1).cast("bigint").alias("idx"))
            .unionByName(weeks.select(F.lit("week").alias("kind"), "name",
                                      (F.row_number().over(w) - 1).cast("bigint").alias("idx"))))


def engagement_pivot(model: DataFrame, names: DataFrame) -> DataFrame:
    """One row per model week mapping every tracked name to its engagement.

    The tracked list is a fixed short list, so it is collected and used as a
    literal; communities outside it are dropped before the shuffle.
    """
    listed = sorted({r[0] for r in names.select("community").distinct().collect()})
    lit_names = F.array(*[F.lit(n) for n in listed]).cast("array<string>")
    kept = model.filter(F.col("community").isin(listed)) if listed else model.limit(0)
    per_week = model.select("year_week").distinct().join(
        kept.groupBy("year_week").agg(
            F.map_from_entries(F.collect_list(F.struct("community", "engagement"))).alias("_m")),
        "year_week", "left")
    values = F.transform(lit_names, lambda n: F.coalesce(F.element_at(F.col("_m"), n),
                                                         F.lit(0).cast("bigint")))
    return per_week.select("year_week", F.map_from_arrays(lit_names, values).alias("engagement"))


def node_snapshots(model: DataFrame, cols: list[str] = FEATURES_28,
                   weeks: list[dt.date] | None = None) -> DataFrame:
    """Per grid pair: scaled features (fitted on all rows), label and presence.

    Absent nodes get zero features, so after scaling they look average.
    """
    weeks = grid_weeks(model) if weeks is None else weeks
    params = fit_scaler(model, cols)
    scaled = model.select("community", "year_week",
                          scaled_array(cols, params).alias("features"),
                          F.col("is_collapsed").alias("label"))
    zeros = F.array_repeat(F.lit(0.0), len(cols))
    return densify(scaled, weeks, {"features": zeros, "label": F.lit(0)}).select(
        "year_week", "community", "features", "label", "observed")


NODE_INDEX_SQL = f"""WITH {SPLIT_CTES}
SELECT 'community' AS kind, community AS name,
       row_number() OVER (ORDER BY community) - 1 AS idx
FROM (SELECT DISTINCT community FROM model)
UNION ALL
SELECT 'week', strftime(year_week, '%Y-%m-%d'), row_number() OVER (ORDER BY year_week) - 1
FROM (SELECT DISTINCT year_week FROM model)"""

GRID_CTES = SPLIT_CTES + """,
grid AS (
    SELECT w.year_week, c.community,
           CAST(coalesce(m.engagement, 0) AS BIGINT) AS engagement,
           m.engagement IS NOT NULL AS observed
    FROM (SELECT DISTINCT year_week FROM model) w
    CROSS JOIN (SELECT DISTINCT community FROM model) c
    LEFT JOIN model m ON m.year_week = w.year_week AND m.community = c.community
)"""

DENSE_ENGAGEMENT_GRID_SQL = f"WITH {GRID_CTES}\nSELECT * FROM grid"

ENGAGEMENT_PIVOT_SQL = f"""WITH {SPLIT_CTES},
names AS (SELECT DISTINCT community AS name FROM community_list),
weeks AS (SELECT DISTINCT year_week FROM model)
SELECT w.year_week,
       map_from_entries(list(struct_pack(k := n.name,
                                         v := CAST(coalesce(m.engagement, 0) AS BIGINT))
                             ORDER BY n.name)) AS engagement
FROM weeks w CROSS JOIN names n
LEFT JOIN model m ON m.year_week = w.year_week AND m.community = n.name
GROUP BY w.year_week"""

NODE_SNAPSHOTS_SQL = f"""WITH {GRID_CTES},
scaled AS (
    SELECT community, year_week, is_collapsed, [{z_scores_sql("TRUE")}] AS features
    FROM model
)
SELECT g.year_week, g.community,
       coalesce(s.features, list_transform(range({len(FEATURES_28)}), lambda i: 0.0))
           AS features,
       CAST(coalesce(s.is_collapsed, 0) AS INTEGER) AS label, g.observed
FROM grid g LEFT JOIN scaled s ON g.year_week = s.year_week AND g.community = s.community"""
