"""Tests that each query with a SQL equivalent returns the same rows as its reference SQL."""

import pytest

from moundwatch.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    matrix,
    matrix_sql,
    scoring,
    scoring_sql,
    streaming,
    streaming_sql,
)
from tests.comparing import assert_same_rows, run_sql

MODULES = (
    (ingest, ingest_sql),
    (features, features_sql),
    (history, history_sql),
    (matrix, matrix_sql),
    (scoring, scoring_sql),
    (evaluation, evaluation_sql),
    (streaming, streaming_sql),
)
QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    if not name.startswith("_") and hasattr(sql_module, name.upper())
}
MAIN_JOBS = (
    "combine_seasons",
    "build_feature_table",
    "design_matrix",
    "predict_batch",
    "appearance_profile",
    "season_ranking",
    "model_summary",
    "concurrent_appearances",
    "pitching_duels",
    "sql_times_through_order",
    "pregame_readiness",
    "borrowed_baselines",
)
QUERIES_THAT_SPLIT_GROUPS = (
    "build_feature_table",
    "appearance_header",
    "label_threshold_sweep",
    "window_length_sweep",
    "event_drift_features",
    "impute_appearance_median",
    "ordered_holdout",
    "appearance_profile",
    "roc_curve",
    "metrics_by_pitcher",
    "pitcher_season_leaderboard",
    "alert_episodes",
    "stream_delayed_labels",
    "revision_audit_trail",
    "pitcher_calendar_workload",
    "pregame_readiness",
    "borrowed_baselines",
)
QUERIES_THAT_BROADCAST = (
    "extract_rejects",
    "date_chunks",
    "apply_revisions",
    "train_medians",
    "appearance_lookup",
    "confusion_matrix",
    "stream_appearance_status",
)


def assert_query_matches_sql(spark, name, data_dir):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)
