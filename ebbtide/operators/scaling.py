"""Feature scaling and class weights.

A scaler is fitted by one global aggregate (mean and population deviation per
predictor); the fitted values are model parameters of fixed size and are
applied as literals, so scaling never joins or shuffles the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.splits import SPLIT_CTES
from ebbtide.plans.joins import join_weeks
from ebbtide.schema import FEATURES_28


class OneClassError(ValueError):
    """Training rows hold a single class, so balanced weights are undefined."""


def fit_scaler(df: DataFrame, cols: list[str]) -> list[tuple[float, float]]:
    """Mean and population deviation per column; a deviation of 0 becomes 1."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = []
    for c in cols:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        sd = row[f"s_{c}"]
        out.append((float(mean), 1.0 if not sd else float(sd)))
    return out


def scaled_array(cols: list[str], params: list[tuple[float, float]]):
    """``array((x - mean) / sd, ...)`` in column order."""
    return F.array(*[(F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                     for c, (m, s) in zip(cols, params)])


def standardized_features(model: DataFrame, split: DataFrame,
                          cols: list[str] = FEATURES_28) -> DataFrame:
    """Z-scores of the predictors, fitted on the training rows only."""
    return standardized(join_weeks(model, split), cols)


def standardized(df: DataFrame, cols: list[str] = FEATURES_28) -> DataFrame:
    """``standardized_features`` of rows that already have their ``split``."""
    params = fit_scaler(df.filter(F.col("split") == "train"), cols)
    return df.select("community", "year_week", "split",
                     scaled_array(cols, params).alias("features"),
                     F.col("is_collapsed").alias("label"))


def class_weights(labels: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights ``n / (2 * n_class)`` for classes 0 and 1.

    Raises :class:`OneClassError` when a class has no row, since such weights
    would be unusable.
    """
    counts = labels.groupBy(F.col(label_col).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("row_count"))
    seen = {r["label"]: r["row_count"] for r in counts.collect()}
    if seen.get(0, 0) == 0 or seen.get(1, 0) == 0:
        raise OneClassError(f"training rows need both classes, got counts {seen}")
    n = sum(seen.values())
    return (counts.filter(F.col("label").isin(0, 1))
            .withColumn("weight", F.lit(float(n)) / (F.lit(2.0) * F.col("row_count"))))


def weight_map(weights: DataFrame) -> dict[int, float]:
    return {r["label"]: r["weight"] for r in weights.collect()}


def z_scores_sql(stats_from: str) -> str:
    """DuckDB list items z-scoring the 28 predictors with moments of the rows
    matching ``stats_from`` (a deviation of 0 becomes 1)."""
    return ", ".join(
        f"(CAST({c} AS DOUBLE) - avg(CAST({c} AS DOUBLE)) FILTER (WHERE {stats_from}) OVER ())"
        f" / coalesce(nullif(stddev_pop(CAST({c} AS DOUBLE)) FILTER (WHERE {stats_from}) OVER (),"
        f" 0), 1)" for c in FEATURES_28)


STANDARDIZED_FEATURES_SQL = f"""WITH {SPLIT_CTES}
SELECT m.community, m.year_week, r.split,
       [{z_scores_sql("r.split = 'train'")}] AS features,
       m.is_collapsed AS label
FROM model m JOIN row_split r ON m.community = r.community AND m.year_week = r.year_week"""

CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_CTES},
train AS (
    SELECT m.is_collapsed AS label FROM model m JOIN row_split r
      ON m.community = r.community AND m.year_week = r.year_week WHERE r.split = 'train'
)
SELECT label, count(*) AS row_count,
       (SELECT count(*) FROM train) / (2.0 * count(*)) AS weight
FROM train GROUP BY label"""
