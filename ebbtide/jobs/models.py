"""Jobs that fit, score, report on and explain the collapse-risk models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.jobs.panel import (collapse_spans_of, flags_table, model_table_of, row_split_of,
                                snap, standardized_of)
from ebbtide.jobs.store import Snapshot
from ebbtide.operators.scaling import class_weights, weight_map
from ebbtide.plans import backtest, baseline, explain, forest, metrics, models
from ebbtide.schema import FEATURES_28

N_EXPLAINED = 200


def _train(s: Snapshot) -> DataFrame:
    return standardized_of(s).filter(F.col("split") == "train")


def _test(s: Snapshot) -> DataFrame:
    return standardized_of(s).filter(F.col("split") == "test")


def _weights(s: Snapshot) -> dict[int, float]:
    return weight_map(class_weights(_train(s)))


def logistic_of(s: Snapshot):
    return s.model("logistic", lambda: models.fit_logistic(_train(s), _weights(s)),
                   models.LOADERS["logistic"])


def forest_of(s: Snapshot) -> tuple[list[np.ndarray], DataFrame, DataFrame]:
    """Bins, upper nodes and branches of the forest, stored once per session."""
    cuts = [np.array(r.cuts) for r in s.stored(
        "models/forest_cuts", lambda: forest.feature_cuts(_train(s))).orderBy("feature").collect()]
    tops = s.stored("models/forest_tops", lambda: forest.grow_tops(_train(s), cuts, _weights(s)))
    return cuts, tops, s.stored("models/forest_branches",
                                lambda: forest.grow_branches(_train(s), cuts, tops, _weights(s)))


def boosted_of(s: Snapshot):
    return s.model("boosted", lambda: models.fit_boosted(_train(s)), models.LOADERS["boosted"])


def fit_logistic_risk(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-weighted L2 logistic model."""
    s = snap(spark, root)
    return models.logistic_coefficients(logistic_of(s), FEATURES_28, spark)


def logistic_scores_of(s: Snapshot) -> DataFrame:
    return models.score(logistic_of(s), _test(s))


def logistic_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by the logistic model."""
    return logistic_scores_of(snap(spark, root))


def forest_scores_of(s: Snapshot) -> DataFrame:
    return forest.score(_test(s), *forest_of(s))


def fit_forest_risk(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by the class-weighted random forest."""
    return forest_scores_of(snap(spark, root))


def boosted_scores_of(s: Snapshot) -> DataFrame:
    return models.score(boosted_of(s), _test(s))


def fit_boosted_risk(spark: SparkSession, root: str) -> DataFrame:
    """Test rows scored by the unweighted boosted trees."""
    return boosted_scores_of(snap(spark, root))


def tabular_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-model classification report on the test rows."""
    s = snap(spark, root)
    scored = (logistic_scores_of(s).withColumn("model", F.lit("logistic"))
              .unionByName(forest_scores_of(s).withColumn("model", F.lit("forest")))
              .unionByName(boosted_scores_of(s).withColumn("model", F.lit("boosted"))))
    return metrics.classification_report(scored, by="model")


def collapse_risk_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Boosted probability over every model week beside flags and spans."""
    s = snap(spark, root)
    return models.risk_timeline(boosted_of(s), standardized_of(s), collapse_spans_of(s))


BACKTEST_SCHEMA = ("community string, year_week date, test_year int, train_rows bigint, "
                   "label int, prediction int, probability double")


def backtest_of(s: Snapshot) -> DataFrame:
    def build() -> DataFrame:
        scored = backtest.yearly_backtest(model_table_of(s))
        return s.spark.createDataFrame([], BACKTEST_SCHEMA) if scored is None else scored
    return s.stored("yearly_backtest", build)


def yearly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Boosted forecasts of each year, trained on the years before it."""
    return backtest_of(snap(spark, root))


def yearly_backtest_report(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC, precision and recall of the backtest per year."""
    return backtest.yearly_report(backtest_of(snap(spark, root)))


def importance_of(s: Snapshot) -> DataFrame:
    return forest.importance(*forest_of(s)[1:], FEATURES_28)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of the 28 predictors in the forest."""
    return importance_of(snap(spark, root))


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten most important forest predictors."""
    return models.top_features(importance_of(snap(spark, root)))


def explanations_of(s: Snapshot) -> DataFrame:
    def build():
        boosted = boosted_of(s)
        trees = explain.read_trees(s.spark, s.path("models/boosted"))
        rows = explain.sample_rows(_test(s), N_EXPLAINED)
        return explain.explain_rows(rows, trees, list(boosted.treeWeights), FEATURES_28)
    return s.stored("risk_explanations", build)


def risk_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Tree SHAP attributions (log-odds) for up to 200 sampled test rows."""
    return explanations_of(snap(spark, root))


def explanation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by mean absolute attribution."""
    return explain.explanation_summary(explanations_of(snap(spark, root)))


def baseline_of(s: Snapshot) -> DataFrame:
    return s.stored("persistence_baseline_scores",
                    lambda: baseline.persistence_scores(flags_table(s), row_split_of(s)))


def persistence_baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test weeks scored from the previous week's decline ratio."""
    return baseline_of(snap(spark, root))


def baseline_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(baseline_of(snap(spark, root)))


def baseline_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(baseline_of(snap(spark, root)))


def baseline_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(baseline_of(snap(spark, root)))


def baseline_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(baseline_of(snap(spark, root)))
