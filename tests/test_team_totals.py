"""Tests for grouping-set aggregations, compared with exact SQL results."""

import pytest
from pyspark.sql import functions as F

from moundwatch.operators.cubes import Cube, approx_distinct_count, mean_of, row_count
from moundwatch.operators.lookups import literal_table
from moundwatch.queries.history import team_pitch_totals
from moundwatch.queries.history_sql import EXACT_TEAM_PITCH_TOTALS
from moundwatch.sources.table import Table
from tests.building import physical_plan
from tests.comparing import assert_same_rows, run_sql

ESTIMATED_COLUMNS = ["n_pitchers", "n_appearances"]


def assert_close_to_exact(totals, data_dir):
    sort_keys = [(name, "ascending") for name in totals.columns[:4]]
    actual = totals.toArrow().sort_by(sort_keys)
    exact = run_sql(EXACT_TEAM_PITCH_TOTALS, data_dir).sort_by(sort_keys)
    assert_same_rows(
        actual.drop_columns(ESTIMATED_COLUMNS), exact.drop_columns(ESTIMATED_COLUMNS)
    )
    for name in ESTIMATED_COLUMNS:
        assert actual[name].to_pylist() == pytest.approx(
            exact[name].to_pylist(), rel=0.05, abs=2
        )


def test_team_pitch_totals_match_sql_on_largest_sample(spark, data_root):
    assert_close_to_exact(
        team_pitch_totals(spark, data_root / "sf0.1"), data_root / "sf0.1"
    )


def test_rollup_distinguishes_totals_from_null_keys_in_single_scan(spark):
    df = literal_table(
        spark, [(1, None, 2), (1, "x", 4), (None, None, None)], "a int, b string, v int"
    )
    measures = {
        "n": row_count(),
        "mean": mean_of(F.col("v")),
        "kinds": approx_distinct_count("a", "v"),
    }
    cube = Cube(["a", "b"], measures, levels=[["b", "a"], ["a", "b"], ["a"], []])
    result_df = cube.figures(cube.summarize(df))
    assert [physical_plan(result_df).count(node) for node in ("Scan", "Expand")] == [
        1,
        1,
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (0, 1, "x", 1, 4.0, 1),
        (0, 1, None, 1, 2.0, 1),
        (0, None, None, 1, None, 0),
        (1, 1, None, 2, 3.0, 2),
        (1, None, None, 1, None, 0),
        (3, None, None, 3, 3.0, 2),
    ]
    assert cube.summarize(df.limit(0)).isEmpty()
