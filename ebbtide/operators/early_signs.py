"""Early signs of decline: what fades before a collapse, where toxicity settles
at a higher level, and which words a community drifts towards.

All but the words work on tables with one row per community-week, so a window
over one community stays small.  Words are counted before any window, and a
community-week sends on only its best ones from each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.text import WORD_PATTERN, words
from ebbtide.operators.collapse import FLAGS_CTES, by_community, engagement
from ebbtide.operators.text import ELIGIBLE_CTES
from ebbtide.plans.joins import join_weeks
from ebbtide.schema import KEYS, LAG_BASE, LAGS, TEXT_COLUMNS, WEEKLY_PANEL_COLUMNS

ONSET_VARIABLES = ["engagement", "total_awards", "total_crossposts", "avg_score", *TEXT_COLUMNS]


def drift_words(eligible: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each community-week that stand out most against all
    earlier weeks of the community.

    A word stands out if its share of the week's words is larger than its share
    of the earlier ones; the score is the log-likelihood ratio of the two
    shares.  Words are in lower case and keep their punctuation.  A community's
    first week with words has no rows.
    """
    counts = (eligible.select(*KEYS, F.explode(words(F.lower("text"))).alias("word"))
              .groupBy(*KEYS, "word").agg(F.count("*").alias("week_count")))
    before = Window.unboundedPreceding, -1
    sizes = (counts.groupBy(*KEYS).agg(F.sum("week_count").alias("n"))
             .withColumn("m", F.sum("n").over(by_community().rowsBetween(*before))).where("m > 0"))
    earlier = F.sum("week_count").over(
        Window.partitionBy("community", "word").orderBy("year_week").rowsBetween(*before))
    a, b, n_words, m_words = map(F.col, ("week_count", "earlier_count", "n", "m"))
    both = (a + b) / (n_words + m_words)
    score = 2 * (a * F.log(a / (n_words * both))
                 + F.when(b > 0, b * F.log(b / (m_words * both))).otherwise(0.0))
    exact = "decimal(18,0)"  # the products can exceed 64 bits
    found = (counts.withColumn("earlier_count", F.coalesce(earlier, F.lit(0))).join(sizes, KEYS)
             .where(a.cast(exact) * m_words.cast(exact) > b.cast(exact) * n_words.cast(exact))
             .withColumn("score", score))
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.desc("score"), "word"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= n)
            .select(*KEYS, "rank", "word", "week_count", "earlier_count", "score"))


def tipping_points(toxicity: DataFrame, least: int = 4, margin: float = 1e-9) -> DataFrame:
    """The week from which each community's toxicity settles at a higher level.

    Of all splits of its weeks into two parts of at least ``least`` rows, the
    later with the higher mean, this is the one with the least variation within
    the parts; differences up to ``margin`` don't count, and of equal splits the
    earliest is taken.  Without such a split all columns but ``community`` are
    null.
    """
    back = Window.partitionBy("community").orderBy(F.desc("year_week"))
    parts = {}
    for name, rows in (("before", by_community().rowsBetween(Window.unboundedPreceding, -1)),
                       ("after", back.rowsBetween(Window.unboundedPreceding, Window.currentRow))):
        parts |= {f"rows_{name}": F.count("avg_toxicity").over(rows),
                  f"mean_{name}": F.avg("avg_toxicity").over(rows),
                  f"volatility_{name}": F.stddev_pop("avg_toxicity").over(rows)}
    higher = ((F.least("rows_before", "rows_after") >= least)
              & (F.col("mean_after") - F.col("mean_before") > margin))
    variation = sum(F.col(f"rows_{p}") * F.pow(f"volatility_{p}", F.lit(2)) for p in ("before", "after"))
    splits = toxicity.withColumns(parts).withColumn("variation", F.when(higher, variation))
    smallest = F.min("variation").over(Window.partitionBy("community"))
    chosen = F.when(F.col("variation") <= F.col("smallest") + margin, F.col("year_week"))
    columns = ["mean_before", "mean_after", "volatility_before", "volatility_after"]
    return (splits.withColumn("smallest", smallest).groupBy("community")
            .agg(F.min(chosen).alias("tipping_week"), F.min_by(F.struct(*columns), chosen).alias("split"))
            .select("community", "tipping_week", *[F.col(f"split.{c}").alias(c) for c in columns]))


def with_signals(panel: DataFrame, flags: DataFrame, toxicity: DataFrame, drift: DataFrame) -> DataFrame:
    """The panel with the collapse flag and both text signals of each week,
    which are 0 for weeks without texts."""
    weeks = join_weeks(panel, flags.select(*KEYS, "is_collapsed"))
    weeks = join_weeks(weeks, toxicity.select(*KEYS, "avg_toxicity"), "left")
    return join_weeks(weeks, drift.select(*KEYS, "topic_drift"), "left").fillna(0.0, subset=TEXT_COLUMNS)


def onset_profile(weeks: DataFrame, rows_before: int = 4) -> DataFrame:
    """Mean of each variable in the rows up to ``rows_before`` before a collapse
    begins, beside its mean over all healthy rows.

    ``weeks`` comes from ``with_signals``.  A collapse begins at a flagged row
    after one that is not; a row near two such onsets counts for each.
    """
    begins = (F.col("is_collapsed") == 1) & (F.lag("is_collapsed").over(by_community()) == 0)
    rows = engagement(weeks).withColumn("begins", begins)
    near = [F.when(F.lead("begins", k).over(by_community()), k) for k in range(1, rows_before + 1)]
    healthy = -1
    groups = F.array_compact(F.array(
        F.when(F.col("begins"), 0), *near, F.when(F.col("is_collapsed") == 0, healthy)))
    variables = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                          for v in ONSET_VARIABLES])
    means = (rows.withColumn("groups", groups).withColumn("weeks_before", F.explode("groups"))
             .select("weeks_before", F.explode(variables).alias("v")))
    means = means.groupBy("weeks_before", "v.variable").agg(
        F.avg("v.value").alias("mean_value"), F.count("*").alias("row_count"))
    usual = means.where(F.col("weeks_before") == healthy).select(
        "variable", F.col("mean_value").alias("healthy_mean"))
    return (means.where(F.col("weeks_before") != healthy).join(usual, "variable", "left")
            .select("weeks_before", "variable", "mean_value", "healthy_mean", "row_count"))


def coming_weeks(panel: DataFrame, flags: DataFrame) -> DataFrame:
    """The lagged predictors that each community's next row will have.

    Lag ``k`` is the value in its ``k``-th last row.  Communities with fewer rows
    than lags, or with a null among the values, are left out.  ``last_week`` and
    ``is_collapsed`` are those of the last row.
    """
    place = F.row_number().over(Window.partitionBy("community").orderBy(F.desc("year_week")))
    last = (join_weeks(panel, flags.select(*KEYS, "is_collapsed"))
            .withColumn("place", place).where(F.col("place") <= max(LAGS)))
    return last.groupBy("community").agg(
        F.max("year_week").alias("last_week"),
        F.max(F.when(F.col("place") == 1, F.col("is_collapsed"))).alias("is_collapsed"),
        *[F.max(F.when(F.col("place") == k, F.col(c))).alias(f"{c}_lag{k}") for c in LAG_BASE for k in LAGS],
    ).na.drop("any")


def scorecard(tracked: DataFrame, weeks: DataFrame, risk: DataFrame) -> DataFrame:
    """One row per tracked name, exactly as written, with its latest week.

    ``weeks`` comes from ``with_signals``; ``risk`` has a ``probability`` for
    some weeks, and no earlier week stands in for a missing one.  Names without
    weeks have nulls.
    """
    columns = [*WEEKLY_PANEL_COLUMNS[1:], "is_collapsed", *TEXT_COLUMNS]
    names = tracked.select("community").distinct()
    latest = (weeks.join(names, "community", "left_semi").groupBy("community")
              .agg(F.max_by(F.struct(*columns), "year_week").alias("latest"))
              .select("community", "latest.*"))
    return (names.join(latest, "community", "left")
            .join(risk.select(*KEYS, F.col("probability").alias("risk")), KEYS, "left")
            .select("community", *columns, "risk"))


DRIFT_WORDS_SQL = f"""WITH {ELIGIBLE_CTES},
word_rows AS (
    SELECT community, year_week, unnest(regexp_extract_all(lower(text), '{WORD_PATTERN}')) AS word
    FROM eligible
),
counts AS (SELECT community, year_week, word, count(*) AS a FROM word_rows GROUP BY ALL),
sizes AS (
    SELECT community, year_week, sum(a) AS n,
           sum(sum(a)) OVER (PARTITION BY community ORDER BY year_week
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM counts GROUP BY community, year_week
),
compared AS (
    SELECT *, coalesce(sum(a) OVER (PARTITION BY community, word ORDER BY year_week
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
    FROM counts JOIN sizes USING (community, year_week)
),
scored AS (
    SELECT *, 2 * (a * ln(a / (n * ((a + b) / (n + m))))
                   + CASE WHEN b > 0 THEN b * ln(b / (m * ((a + b) / (n + m)))) ELSE 0 END) AS score
    FROM compared WHERE m > 0 AND a * m > b * n
)
SELECT community, year_week, CAST(row_number() OVER w AS INTEGER) AS rank, word,
       a AS week_count, CAST(b AS BIGINT) AS earlier_count, score
FROM scored
WINDOW w AS (PARTITION BY community, year_week ORDER BY score DESC, word)
QUALIFY row_number() OVER w <= 10"""

TIPPING_POINTS_SQL = f"""WITH {ELIGIBLE_CTES},
splits AS (
    SELECT t.community, t.year_week,
           avg(o.avg_toxicity) FILTER (o.year_week < t.year_week) AS mean_before,
           avg(o.avg_toxicity) FILTER (o.year_week >= t.year_week) AS mean_after,
           stddev_pop(o.avg_toxicity) FILTER (o.year_week < t.year_week) AS volatility_before,
           stddev_pop(o.avg_toxicity) FILTER (o.year_week >= t.year_week) AS volatility_after,
           count(*) FILTER (o.year_week < t.year_week) AS n_before,
           count(*) FILTER (o.year_week >= t.year_week) AS n_after
    FROM weekly_tox t JOIN weekly_tox o ON t.community = o.community
    GROUP BY t.community, t.year_week
),
qualified AS (
    SELECT *, n_before * volatility_before ** 2 + n_after * volatility_after ** 2 AS variation
    FROM splits WHERE n_before >= 4 AND n_after >= 4 AND mean_after - mean_before > 1e-9
),
smallest AS (
    SELECT * FROM qualified
    QUALIFY variation <= min(variation) OVER (PARTITION BY community) + 1e-9
),
chosen AS (
    SELECT * FROM smallest
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY year_week) = 1
)
SELECT a.community, c.year_week AS tipping_week, mean_before, mean_after,
       volatility_before, volatility_after
FROM (SELECT DISTINCT community FROM weekly_tox) a LEFT JOIN chosen c ON a.community = c.community"""

_SIGNALS_CTES = f"""{FLAGS_CTES}, {ELIGIBLE_CTES},
signals AS (
    SELECT f.*, coalesce(t.avg_toxicity, 0) AS avg_toxicity, coalesce(d.topic_drift, 0) AS topic_drift,
           row_number() OVER (PARTITION BY f.community ORDER BY f.year_week) AS place
    FROM flags f LEFT JOIN weekly_tox t ON f.community = t.community AND f.year_week = t.year_week
    LEFT JOIN drift d ON f.community = d.community AND f.year_week = d.year_week
)"""

COLLAPSE_ONSET_PROFILE_SQL = f"""WITH {_SIGNALS_CTES},
onsets AS (
    SELECT b.community, b.place FROM signals a JOIN signals b
      ON a.community = b.community AND a.place + 1 = b.place
    WHERE a.is_collapsed = 0 AND b.is_collapsed = 1
),
covered AS (
    SELECT CAST(o.place - s.place AS INTEGER) AS weeks_before, s.*
    FROM onsets o JOIN signals s ON o.community = s.community AND s.place BETWEEN o.place - 4 AND o.place
)
""" + "\nUNION ALL\n".join(f"""SELECT weeks_before, '{v}' AS variable, avg({v}) AS mean_value,
       (SELECT avg({v}) FROM signals WHERE is_collapsed = 0) AS healthy_mean, count(*) AS row_count
FROM covered GROUP BY weeks_before""" for v in ONSET_VARIABLES)

#: All columns but ``risk``, which depends on the fitted model.
SCORECARD_SQL = f"""WITH {_SIGNALS_CTES},
latest AS (
    SELECT * FROM signals QUALIFY row_number() OVER (PARTITION BY community ORDER BY year_week DESC) = 1
)
SELECT n.community, {', '.join([*WEEKLY_PANEL_COLUMNS[1:], 'is_collapsed', *TEXT_COLUMNS])}
FROM (SELECT DISTINCT community FROM community_list) n LEFT JOIN latest l ON n.community = l.community"""
