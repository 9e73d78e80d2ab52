"""Collapse labels, lagged features and the reports built on them.

All windows are partitioned by community and ordered by week, so one shuffle
and sort of the panel serves the running peak, the rolling mean and every lag.
A community has at most one row per week, so no window partition grows with
the post volume.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.panels import WEEKLY_PANEL_CTES
from ebbtide.plans.joins import join_weeks
from ebbtide.schema import KEYS, LAG_BASE, LAGS, TEXT_COLUMNS, WEEKLY_PANEL_COLUMNS

def by_community():
    """Rows of one community in week order."""
    return Window.partitionBy("community").orderBy("year_week")


def engagement(panel: DataFrame) -> DataFrame:
    """Adds ``engagement = total_comments + post_count``."""
    return panel.withColumn("engagement", F.col("total_comments") + F.col("post_count"))


def collapse_labels(panel: DataFrame, ratio: float = 0.30, min_peak: int = 50,
                    rows: int = 4, keep_columns: bool = False) -> DataFrame:
    """Label each community-week as collapsed.

    ``historical_peak`` is the largest engagement of this and all earlier rows,
    ``rolling_avg`` the mean of this and up to ``rows - 1`` earlier rows (rows,
    not calendar weeks).  ``is_collapsed`` is 1 when
    ``rolling_avg < ratio * historical_peak`` and ``historical_peak > min_peak``.
    The comparison is done on integers (``den * sum < num * peak * n`` for
    ``ratio = num / den``), so a mean of exactly 30% of the peak is not flagged
    whatever floating-point rounding would say.
    """
    frac = Fraction(str(ratio)).limit_denominator(10**6)
    df = engagement(panel)
    running = by_community().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    recent = by_community().rowsBetween(-(rows - 1), Window.currentRow)
    df = df.withColumns({
        "historical_peak": F.max("engagement").over(running),
        "_rsum": F.sum("engagement").over(recent),
        "_rcnt": F.count("engagement").over(recent),
    })
    collapsed = ((F.lit(frac.denominator) * F.col("_rsum")
                  < F.lit(frac.numerator) * F.col("historical_peak") * F.col("_rcnt"))
                 & (F.col("historical_peak") > F.lit(min_peak)))
    df = df.withColumns({
        "rolling_avg": F.col("_rsum") / F.col("_rcnt"),
        "is_collapsed": collapsed.cast("int"),
    }).drop("_rsum", "_rcnt")
    if keep_columns:
        return df
    return df.select("community", "year_week", "engagement", "historical_peak",
                     "rolling_avg", "is_collapsed")


def lag_features(df: DataFrame, bases=LAG_BASE, lags=LAGS) -> DataFrame:
    """Adds ``<col>_lag<k>``: the value ``k`` rows earlier in the community."""
    return df.withColumns({f"{c}_lag{k}": F.lag(c, k).over(by_community())
                           for c in bases for k in lags})


def model_table(panel: DataFrame, with_text: bool = False) -> DataFrame:
    """Forecasting table: panel, engagement, label and lags; complete rows only.

    Labels and lags are computed on every panel row before rows with any null
    are dropped, which removes each community's first four rows.
    """
    bases = LAG_BASE + (TEXT_COLUMNS if with_text else [])
    base_cols = WEEKLY_PANEL_COLUMNS + (TEXT_COLUMNS if with_text else [])
    labelled = collapse_labels(panel.select(*base_cols), keep_columns=True)
    lagged = lag_features(labelled, bases)
    cols = base_cols + ["engagement", "is_collapsed"] + [
        f"{c}_lag{k}" for c in bases for k in LAGS]
    return lagged.select(*cols).na.drop("any")


def collapse_timeline(model: DataFrame, flags: DataFrame, community: str | None = None
                      ) -> DataFrame:
    """Engagement, both peaks and the flag over the model-table weeks.

    ``timeline_peak`` is recomputed over the rows kept in the model table, so it
    can be below ``label_peak``, the peak behind the label.
    """
    if community is not None:
        model = model.filter(F.col("community") == community)
        flags = flags.filter(F.col("community") == community)
    running = by_community().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = model.select("community", "year_week", "engagement", "is_collapsed") \
        .withColumn("timeline_peak", F.max("engagement").over(running))
    f = flags.select(*KEYS, F.col("historical_peak").alias("label_peak"))
    return join_weeks(m, f, "left").select(
        "community", "year_week", "engagement", "timeline_peak", "label_peak",
        "is_collapsed")


def collapse_spans(model: DataFrame) -> DataFrame:
    """First and last flagged week per community: one span across recoveries."""
    return (model.filter(F.col("is_collapsed") == 1)
            .groupBy("community")
            .agg(F.min("year_week").alias("first_flagged"),
                 F.max("year_week").alias("last_flagged"),
                 F.count(F.lit(1)).alias("flagged_rows")))


def collapse_episodes(flags: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged rows per community.

    A run id is the row number minus the number of flagged rows so far
    (gaps-and-islands), computed in the same community window.
    """
    w_all = by_community()
    df = flags.withColumns({
        "_rn": F.row_number().over(w_all),
        "_last": F.max("year_week").over(Window.partitionBy("community")),
    })
    flagged = df.filter(F.col("is_collapsed") == 1)
    flagged = flagged.withColumn(
        "_run", F.col("_rn") - F.row_number().over(by_community()))
    return (flagged.groupBy("community", "_run")
            .agg(F.min("year_week").alias("start_week"),
                 F.max("year_week").alias("end_week"),
                 F.count(F.lit(1)).alias("flagged_rows"),
                 F.min("engagement").alias("low_engagement"),
                 F.max(F.col("year_week") == F.col("_last")).alias("ongoing"))
            .drop("_run"))


def first_collapsed(model: DataFrame) -> DataFrame:
    """The earliest flagged row (ties by community), else the earliest row."""
    return (model.select("community", "year_week", "is_collapsed")
            .orderBy(F.desc("is_collapsed"), "year_week", "community")
            .limit(1)
            .select("community", "year_week"))


def class_balance(flags: DataFrame) -> DataFrame:
    """Rows and share of each label over all labelled rows."""
    counts = flags.groupBy("is_collapsed").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    # At most two rows, so the global window is trivially small.
    return counts.withColumn("share", F.col("row_count") / total)


_PROFILE_VARS = ["total_awards", "total_crossposts", "avg_score"]


def state_name(label):
    return F.when(label == 0, F.lit("Healthy")).when(label == 1, F.lit("Collapsed"))


def state_profile(panel: DataFrame, flags: DataFrame) -> DataFrame:
    """Mean awards, crossposts and score per state, raw and min-max scaled
    across the three metrics within each state."""
    df = join_weeks(panel.select(*KEYS, *_PROFILE_VARS), flags.select(*KEYS, "is_collapsed"))
    means = df.groupBy("is_collapsed").agg(
        *[F.avg(F.col(v).cast("double")).alias(v) for v in _PROFILE_VARS])
    lo = F.least(*[F.col(v) for v in _PROFILE_VARS])
    hi = F.greatest(*[F.col(v) for v in _PROFILE_VARS])
    means = means.withColumns({"_lo": lo, "_hi": hi})
    long = means.select(
        state_name(F.col("is_collapsed")).alias("state"), "_lo", "_hi",
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("raw_mean"))
                            for v in _PROFILE_VARS])).alias("v"))
    span = F.col("_hi") - F.col("_lo")
    return long.select(
        "state", "v.variable", "v.raw_mean",
        F.when(span == 0, F.lit(0.0))
        .otherwise((F.col("v.raw_mean") - F.col("_lo")) / span).alias("scaled_value"))


def tracked_status(names: DataFrame, flags: DataFrame) -> DataFrame:
    """Activity span, flagged weeks and current state of every tracked name."""
    per = flags.groupBy("community").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.min("year_week").alias("first_week"),
        F.max("year_week").alias("last_week"),
        F.sum("is_collapsed").alias("flagged_weeks"),
        (F.max_by("is_collapsed", "year_week") == 1).alias("collapsed_now"))
    listed = names.select("community").distinct()
    return (listed.join(per, "community", "left")
            .select("community", F.col("weeks").isNotNull().alias("matched"),
                    F.coalesce("weeks", F.lit(0)).cast("bigint").alias("weeks"),
                    "first_week", "last_week",
                    F.coalesce("flagged_weeks", F.lit(0)).cast("bigint").alias("flagged_weeks"),
                    "collapsed_now"))


# DuckDB reference SQL, built on the weekly panel CTEs.
FLAGS_CTES = WEEKLY_PANEL_CTES + """,
eng AS (
    SELECT *, total_comments + post_count AS engagement FROM panel
),
flagged AS (
    SELECT *,
           max(engagement) OVER (PARTITION BY community ORDER BY year_week
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS historical_peak,
           sum(engagement) OVER (PARTITION BY community ORDER BY year_week
               ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rsum,
           count(engagement) OVER (PARTITION BY community ORDER BY year_week
               ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rcnt
    FROM eng
),
flags AS (
    SELECT *, rsum / rcnt AS rolling_avg,
           CASE WHEN 10 * rsum < 3 * historical_peak * rcnt AND historical_peak > 50
                THEN 1 ELSE 0 END AS is_collapsed
    FROM flagged
)"""

WEEKLY_COLLAPSE_FLAGS_SQL = f"""WITH {FLAGS_CTES}
SELECT community, year_week, engagement, historical_peak, rolling_avg, is_collapsed
FROM flags"""


def _lag_sql(bases):
    return ",\n           ".join(
        f"lag({c}, {k}) OVER (PARTITION BY community ORDER BY year_week) AS {c}_lag{k}"
        for c in bases for k in LAGS)


MODEL_CTES = FLAGS_CTES + f""",
lagged AS (
    SELECT {', '.join(WEEKLY_PANEL_COLUMNS)}, engagement, is_collapsed,
           {_lag_sql(LAG_BASE)}
    FROM flags
),
model AS (
    SELECT * FROM lagged WHERE {' AND '.join(
        f'{c} IS NOT NULL' for c in WEEKLY_PANEL_COLUMNS + ['engagement', 'is_collapsed']
        + [f'{b}_lag{k}' for b in LAG_BASE for k in LAGS])}
)"""

MODEL_TABLE_SQL = f"WITH {MODEL_CTES}\nSELECT * FROM model"

COLLAPSE_TIMELINE_SQL = f"""WITH {MODEL_CTES}
SELECT m.community, m.year_week, m.engagement,
       max(m.engagement) OVER (PARTITION BY m.community ORDER BY m.year_week
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS timeline_peak,
       f.historical_peak AS label_peak, m.is_collapsed
FROM model m JOIN flags f ON m.community = f.community AND m.year_week = f.year_week"""

COLLAPSE_SPANS_SQL = f"""WITH {MODEL_CTES}
SELECT community, min(year_week) AS first_flagged, max(year_week) AS last_flagged,
       count(*) AS flagged_rows
FROM model WHERE is_collapsed = 1 GROUP BY community"""

COLLAPSE_EPISODES_SQL = f"""WITH {FLAGS_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY community ORDER BY year_week) AS rn,
           max(year_week) OVER (PARTITION BY community) AS last_week
    FROM flags
),
runs AS (
    SELECT *, rn - row_number() OVER (PARTITION BY community ORDER BY year_week) AS run
    FROM numbered WHERE is_collapsed = 1
)
SELECT community, min(year_week) AS start_week, max(year_week) AS end_week,
       count(*) AS flagged_rows, min(engagement) AS low_engagement,
       bool_or(year_week = last_week) AS ongoing
FROM runs GROUP BY community, run"""

FIRST_COLLAPSED_COMMUNITY_SQL = f"""WITH {MODEL_CTES}
SELECT community, year_week FROM model
ORDER BY is_collapsed DESC, year_week, community LIMIT 1"""

CLASS_BALANCE_SQL = f"""WITH {FLAGS_CTES}
SELECT is_collapsed, count(*) AS row_count,
       count(*) / sum(count(*)) OVER () AS share
FROM flags GROUP BY is_collapsed"""

STATE_PROFILE_SQL = f"""WITH {FLAGS_CTES},
means AS (
    SELECT is_collapsed,
           avg(total_awards) AS total_awards, avg(total_crossposts) AS total_crossposts,
           avg(avg_score) AS avg_score
    FROM flags GROUP BY is_collapsed
),
long AS (
    SELECT CASE WHEN is_collapsed = 0 THEN 'Healthy' ELSE 'Collapsed' END AS state,
           v.variable, v.raw_mean,
           least(total_awards, total_crossposts, avg_score) AS lo,
           greatest(total_awards, total_crossposts, avg_score) AS hi
    FROM means,
         LATERAL (VALUES ('total_awards', total_awards),
                         ('total_crossposts', total_crossposts),
                         ('avg_score', avg_score)) v(variable, raw_mean)
)
SELECT state, variable, raw_mean,
       CASE WHEN hi = lo THEN 0.0 ELSE (raw_mean - lo) / (hi - lo) END AS scaled_value
FROM long"""

TRACKED_COMMUNITY_STATUS_SQL = f"""WITH {FLAGS_CTES},
per AS (
    SELECT community, count(*) AS weeks, min(year_week) AS first_week,
           max(year_week) AS last_week, sum(is_collapsed) AS flagged_weeks,
           arg_max(is_collapsed, year_week) = 1 AS collapsed_now
    FROM flags GROUP BY community
),
listed AS (SELECT DISTINCT community FROM community_list)
SELECT l.community, p.weeks IS NOT NULL AS matched,
       CAST(coalesce(p.weeks, 0) AS BIGINT) AS weeks, p.first_week, p.last_week,
       CAST(coalesce(p.flagged_weeks, 0) AS BIGINT) AS flagged_weeks, p.collapsed_now
FROM listed l LEFT JOIN per p ON l.community = p.community"""
