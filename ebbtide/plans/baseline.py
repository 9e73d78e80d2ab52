"""Persistence baseline: score a week from the state of the week before.

It needs no training, so metric jobs can be checked exactly against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.collapse import by_community
from ebbtide.operators.splits import SPLIT_CTES
from ebbtide.plans.joins import join_weeks


def persistence_scores(flags: DataFrame, split: DataFrame) -> DataFrame:
    """For each test row: probability ``1 - rolling_avg / historical_peak`` of
    the previous labelled row of its community (0 when that peak is 0) and
    that row's flag as the prediction."""
    w = by_community()
    prev = flags.select(
        "community", "year_week", "is_collapsed",
        F.lag("rolling_avg").over(w).alias("_ra"),
        F.lag("historical_peak").over(w).alias("_pk"),
        F.lag("is_collapsed").over(w).alias("_flag"))
    test = split.filter(F.col("split") == "test").select("community", "year_week")
    df = join_weeks(test, prev)
    prob = F.when(F.col("_pk") == 0, F.lit(0.0)).otherwise(F.lit(1.0) - F.col("_ra") / F.col("_pk"))
    return df.select("community", "year_week", F.col("is_collapsed").alias("label"),
                     F.col("_flag").cast("int").alias("prediction"),
                     prob.alias("probability"))


# DuckDB reference SQL: the baseline scores and the metrics computed on them.
SCORED_CTES = SPLIT_CTES + """,
prev AS (
    SELECT community, year_week, is_collapsed,
           lag(rolling_avg) OVER (PARTITION BY community ORDER BY year_week) AS ra,
           lag(historical_peak) OVER (PARTITION BY community ORDER BY year_week) AS pk,
           lag(is_collapsed) OVER (PARTITION BY community ORDER BY year_week) AS flag
    FROM flags
),
scored AS (
    SELECT p.community, p.year_week, p.is_collapsed AS label,
           CAST(p.flag AS INTEGER) AS prediction,
           CASE WHEN p.pk = 0 THEN 0.0 ELSE 1 - p.ra / p.pk END AS probability
    FROM prev p JOIN row_split r ON p.community = r.community AND p.year_week = r.year_week
    WHERE r.split = 'test'
)"""

PERSISTENCE_BASELINE_SCORES_SQL = f"WITH {SCORED_CTES}\nSELECT * FROM scored"

BASELINE_CONFUSION_MATRIX_SQL = f"""WITH {SCORED_CTES}
SELECT l.label, p.prediction,
       (SELECT count(*) FROM scored s WHERE s.label = l.label AND s.prediction = p.prediction)
           AS row_count
FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction)"""

BASELINE_CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_CTES},
c AS (
    SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn,
           count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn
    FROM scored
),
k AS (
    SELECT '0' AS class, tn AS t, fn AS f_p, fp AS f_n, tn + fp AS support FROM c
    UNION ALL SELECT '1', tp, fp, fn, tp + fn FROM c
),
m AS (
    SELECT class, support,
           coalesce(t / nullif(t + f_p, 0), 0) AS precision,
           coalesce(t / nullif(t + f_n, 0), 0) AS recall
    FROM k
),
f AS (
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m
),
n AS (SELECT tp + fp + fn + tn AS n, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS acc
      FROM c)
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT CAST(n AS BIGINT) FROM n)
FROM f
UNION ALL SELECT 'weighted avg',
       coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f1 * support) / nullif(sum(support), 0), 0),
       (SELECT CAST(n AS BIGINT) FROM n)
FROM f"""

_ROC_CTES = SCORED_CTES + """,
per AS (
    SELECT probability AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label = 0) AS neg
    FROM scored GROUP BY probability
),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per),
cum AS (
    SELECT threshold, pos, neg,
           row_number() OVER (ORDER BY threshold DESC) AS point,
           sum(pos) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS cpos,
           sum(neg) OVER (ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS cneg
    FROM per
)"""

BASELINE_ROC_CURVE_SQL = f"""WITH {_ROC_CTES}
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(point AS INTEGER), threshold,
       coalesce(cneg / nullif((SELECT N FROM tot), 0), 0),
       coalesce(cpos / nullif((SELECT P FROM tot), 0), 0)
FROM cum"""

BASELINE_ROC_AUC_SQL = f"""WITH {_ROC_CTES}
SELECT CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0
            THEN sum(neg * (2 * cpos - pos)) / (2.0 * (SELECT P FROM tot) * (SELECT N FROM tot))
       END AS auc
FROM cum"""
