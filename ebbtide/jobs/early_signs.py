"""Jobs for moderators: early signs of decline, and who is at risk next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.jobs.models import boosted_of, collapse_risk_timeline
from ebbtide.jobs.panel import flags_table, model_table_of, row_split_of, snap, weekly_panel_table
from ebbtide.jobs.store import Snapshot
from ebbtide.jobs.text import drift_of, eligible_of, weekly_toxicity_of
from ebbtide.operators import early_signs, scaling, splits
from ebbtide.plans import models
from ebbtide.schema import FEATURES_28


def signals_of(s: Snapshot) -> DataFrame:
    return s.stored("weekly_signals", lambda: early_signs.with_signals(
        weekly_panel_table(s), flags_table(s), weekly_toxicity_of(s), drift_of(s)))


def drift_words(spark: SparkSession, root: str) -> DataFrame:
    """Ten words per community-week that stand out against all earlier weeks."""
    return early_signs.drift_words(eligible_of(snap(spark, root)))


def toxicity_tipping_points(spark: SparkSession, root: str) -> DataFrame:
    """The week from which each community's toxicity settles at a higher level."""
    return early_signs.tipping_points(weekly_toxicity_of(snap(spark, root)))


def collapse_onset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour and text signals in the four weeks before a collapse begins."""
    return early_signs.onset_profile(signals_of(snap(spark, root)))


def next_week_risk(spark: SparkSession, root: str) -> DataFrame:
    """Boosted collapse risk of every community's coming week; stored table."""
    s = snap(spark, root)

    def build() -> DataFrame:
        train = splits.with_split(model_table_of(s), row_split_of(s)).where("split = 'train'")
        scaled = scaling.scaled_array(FEATURES_28, scaling.fit_scaler(train, FEATURES_28))
        weeks = early_signs.coming_weeks(weekly_panel_table(s), flags_table(s))
        return models.coming_risk(boosted_of(s), weeks.withColumn("features", scaled))
    return s.stored("next_week_risk", build)


def community_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Latest metrics, collapse state, text signals and risk of each tracked name."""
    s = snap(spark, root)
    return early_signs.scorecard(s.tables.community_list, signals_of(s), collapse_risk_timeline(spark, root))
