"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from moundwatch.operators.groups import keep_first_per_group
from moundwatch.plans.ingest import parse_extracts
from moundwatch.queries import evaluation, features, matrix, scoring
from moundwatch.queries.inputs import read_extracts
from moundwatch.schema import PITCH_KEY
from moundwatch.sources.datasets import read_dataset
from moundwatch.sources.parsing import select_accepted
from tests.building import physical_plan


def steps(df) -> list[str]:
    return re.findall(r"^[ :+\-*()\d]*(\w+)", physical_plan(df), re.MULTILINE)


def test_ranking_shuffles_pitches_once_before_aggregation(spark, sample_dir):
    plan = steps(
        scoring.top_appearances_by_season(spark, sample_dir, model_name="boosted")
    )
    first_aggregate = max(
        index for index, node in enumerate(plan) if node.endswith("Aggregate")
    )
    assert [
        plan[first_aggregate:].count(node) for node in ("Exchange", "ArrowEvalPython")
    ] == [1, 1]
    assert plan[:first_aggregate].count("WindowGroupLimit") == 2


def test_saved_models_share_one_scan_and_one_python_udf_pass(spark, sample_dir):
    plan = steps(scoring.score_saved_models(spark, sample_dir))
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_queries_prune_columns_and_push_down_date_filters(spark, sample_dir):
    scan = (
        physical_plan(features.spin_features(spark, sample_dir))
        .partition("FileScan parquet [")[2]
        .partition("]")[0]
    )
    assert re.findall(r"(\w+)#", scan) == [*PITCH_KEY, "release_spin_rate"]
    single_year_plan = physical_plan(features.fastball_loss_ranking(spark, sample_dir))
    assert "GreaterThanOrEqual(game_date,2024-01-01)" in single_year_plan


def test_lines_are_parsed_once_without_shuffle(spark, sample_dir):
    pitches = select_accepted(
        parse_extracts(
            read_extracts(spark, sample_dir), read_dataset(spark, sample_dir, "seasons")
        )
    )
    assert physical_plan(pitches).count("from_csv") == 1 and "Exchange" not in steps(
        pitches
    )


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = steps(
        keep_first_per_group(
            read_dataset(spark, sample_dir, "pitches"), PITCH_KEY, ["game_date"]
        )
    )
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_design_matrix_requires_no_shuffle(spark, sample_dir):
    assert "Exchange" not in steps(matrix.design_matrix(spark, sample_dir))


@pytest.mark.parametrize("query", [matrix.ordered_holdout, scoring.season_ranking])
def test_numbering_sorted_rows_requires_no_extra_shuffle(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert not re.search("Exchange|Window|Join|CartesianProduct", plan)


@pytest.mark.parametrize("query", [evaluation.roc_curve, evaluation.metrics_by_pitcher])
def test_sorted_results_avoid_single_partition(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)
    window_partition_keys = re.findall(
        r"windowspecdefinition\((\w+)", plan.partition("BroadcastExchange")[0]
    )
    assert set(window_partition_keys) == {"_slice"}
