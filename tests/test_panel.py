"""Panels, labels, model table and split jobs against DuckDB SQL."""

import pytest

from ebbtide.jobs import panel
from ebbtide.operators import collapse, panels, reshape, scaling, splits
from ebbtide.sources import crawl
from tests.compare import assert_matches

CASES = [
    ("ingest_posts", panel.ingest_posts, crawl.INGEST_POSTS_SQL),
    ("ingest_report", panel.ingest_report, crawl.INGEST_REPORT_SQL),
    ("weekly_panel", panel.weekly_panel, panels.WEEKLY_PANEL_SQL),
    ("monthly_panel", panel.monthly_panel, panels.MONTHLY_PANEL_SQL),
    ("weekly_collapse_flags", panel.weekly_collapse_flags, collapse.WEEKLY_COLLAPSE_FLAGS_SQL),
    ("model_table", panel.model_table, collapse.MODEL_TABLE_SQL),
    ("panel_summary", panel.panel_summary, splits.PANEL_SUMMARY_SQL),
    ("collapse_timeline", panel.collapse_timeline, collapse.COLLAPSE_TIMELINE_SQL),
    ("collapse_spans", panel.collapse_spans, collapse.COLLAPSE_SPANS_SQL),
    ("collapse_episodes", panel.collapse_episodes, collapse.COLLAPSE_EPISODES_SQL),
    ("first_collapsed_community", panel.first_collapsed_community,
     collapse.FIRST_COLLAPSED_COMMUNITY_SQL),
    ("class_balance", panel.class_balance, collapse.CLASS_BALANCE_SQL),
    ("state_profile", panel.state_profile, collapse.STATE_PROFILE_SQL),
    ("tracked_community_status", panel.tracked_community_status,
     collapse.TRACKED_COMMUNITY_STATUS_SQL),
    ("split_by_rows", panel.split_by_rows, splits.SPLIT_BY_ROWS_SQL),
    ("split_by_weeks", panel.split_by_weeks, splits.SPLIT_BY_WEEKS_SQL),
    ("standardized_features", panel.standardized_features, scaling.STANDARDIZED_FEATURES_SQL),
    ("class_weights", panel.class_weights, scaling.CLASS_WEIGHTS_SQL),
    ("node_index", panel.node_index, reshape.NODE_INDEX_SQL),
    ("dense_engagement_grid", panel.dense_engagement_grid, reshape.DENSE_ENGAGEMENT_GRID_SQL),
    ("engagement_pivot", panel.engagement_pivot, reshape.ENGAGEMENT_PIVOT_SQL),
    ("node_snapshots", panel.node_snapshots, reshape.NODE_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, job, sql):
    assert_matches(job(spark, sf01), sql, sf01)


ODD_CASES = CASES[:8] + [c for c in CASES if c[0] in ("engagement_pivot", "node_snapshots")]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_odd(spark, name, job, sql):
    from tests.conftest import data_root
    root = data_root("odd")
    assert_matches(job(spark, root), sql, root)
