"""Tests for the generic operators against Python reference results, with groups forced to span many tasks."""

import math
import statistics
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moundwatch.operators.arrivals import with_point_in_time_statistics
from moundwatch.operators.column_stats import (
    column_medians,
    column_quantiles,
    median_by_column,
)
from moundwatch.operators.groups import (
    fan_out_join,
    keep_first_per_group,
    find_oversized_groups,
)
from moundwatch.operators.lookups import KeySet, broadcast_if_small, literal_table
from moundwatch.operators.ordering import (
    with_row_numbers,
    running_totals,
    running_totals_by_value,
)
from moundwatch.operators.runs import find_consecutive_runs
from moundwatch.operators.sequences import WindowExtent, number_sequences
from moundwatch.session import BROADCAST_ROWS_SETTING
from tests.building import physical_plan, session_settings

pytestmark = pytest.mark.usefixtures("tiny_tasks")

SKEWED_KEYS = st.sampled_from(["hot", "hot", "hot", "cold", None])


@given(st.lists(st.tuples(SKEWED_KEYS, st.integers(-9, 9)), min_size=30, max_size=80))
@example([])
def test_running_totals_accumulate_across_partitions(spark, entries):
    rows = [(key, position, amount) for position, (key, amount) in enumerate(entries)]
    df = literal_table(spark, rows, "key string, place int, amount int")
    result = running_totals(df, ["key"], [F.desc("place")], {"so_far": F.col("amount")})

    expected = set()
    for key in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == key]
        sums = list(accumulate(row[2] for row in group_rows))
        expected |= {
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(group_rows, sums, strict=True)
        }
    assert set(map(tuple, result.collect())) == expected


@pytest.mark.parametrize(
    ("by", "n_rows"), [(["key"], 0), (["key"], 1), (["key"], 3000), ([], 6), ([], 3000)]
)
def test_running_totals_by_value_handle_special_values_and_skew(spark, by, n_rows):
    values = [
        None,
        -math.inf,
        0.0,
        5e-324,
        math.inf,
        math.nan,
        *np.random.default_rng(0).normal(size=3000).tolist(),
    ]
    rows = [
        (n, ("hot", "hot", None, f"key {n % 40}")[n % 4], value)
        for n, value in enumerate(values[:n_rows])
    ]
    df = literal_table(spark, rows, "id int, key string, value double")
    result = running_totals_by_value(df, by, F.col("value"), {"so_far": F.col("id")})

    groups = {}
    for n, key, _ in sorted(
        rows,
        key=lambda row: (-1, 0) if row[2] is None else (math.isnan(row[2]), row[2]),
    ):
        groups.setdefault(key if by else None, []).append(n)
    expected = [
        (*pair, sum(ids))
        for ids in groups.values()
        for pair in zip(ids, accumulate(ids), strict=True)
    ]
    assert sorted(result.drop("key", "value").collect()) == sorted(expected)


def test_running_totals_by_value_shuffle_once_into_balanced_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "pow(id, 8) AS value"
    )
    result = running_totals_by_value(df, ["key"], F.col("value"), {"place": F.lit(1)})
    assert (
        physical_plan(result).partition("BroadcastExchange")[0].count("Exchange") == 1
    )
    partition_sizes = [
        row["count"] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.4 * 40_000 / 8


@pytest.mark.parametrize("n_rows", [0, 1, 200])
def test_global_row_numbers_span_partitions(spark, n_rows):
    rows = [
        (None if row_id % 11 == 0 else row_id * 7 % 13, row_id)
        for row_id in range(n_rows)
    ]
    result = with_row_numbers(
        literal_table(spark, rows, "score int, id int"),
        [],
        [F.desc("score"), "id"],
        "place",
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert set(map(tuple, result.collect())) == {
        (*row, rank, n_rows) for rank, row in enumerate(sorted_rows, 1)
    }


@given(
    st.lists(
        st.none() | st.floats(-1e300, 1e300) | st.sampled_from([0.0, 1.0, math.nan]),
        min_size=1,
        max_size=40,
    )
)
@example([1.0, 2.0, 3.0, 10.0, None])
def test_medians_are_exact(spark, values):
    valid_values = [
        value for value in values if value is not None and not math.isnan(value)
    ]
    row = column_medians(
        literal_table(spark, [[value] for value in values], "x double"), ["x"]
    ).first()
    assert (row.n_values, row.n_missing) == (
        len(valid_values),
        len(values) - len(valid_values),
    )
    assert row.median_value == (
        pytest.approx(statistics.median(valid_values), rel=1e-15)
        if valid_values
        else None
    )


def test_medians_are_exact_when_quantile_sketch_is_approximate(spark):
    df = spark.range(120_000, numPartitions=5).selectExpr(
        "pow(rand(1), 9) AS skewed",
        "double(id) AS sorted",
        "if(id % 2 = 0, -rand(2), 1e9) AS two_halves",
    )
    pandas_df = df.toPandas()
    assert median_by_column(df, df.columns) == pytest.approx(
        pandas_df.median().to_dict(), rel=1e-15
    )
    for row in column_quantiles(df, df.columns, [0.5], 2000).collect():
        signs = np.sign(pandas_df[row.feature] - row.quantiles[0])
        assert max((signs < 0).sum(), (signs > 0).sum()) <= 0.501 * row.n_values + 1


@given(st.sets(st.integers(-12, 30), min_size=15))
def test_consecutive_runs_are_merged_across_blocks(spark, positions):
    df = literal_table(
        spark, [(1, pos, pos % 7) for pos in positions], "key int, place int, value int"
    )
    run_groups = groupby(
        enumerate(sorted(positions)), lambda entry: entry[1] - entry[0]
    )
    runs = [[pos for _, pos in entries] for _, entries in run_groups]
    expected = [
        (1, run[0], run[-1], len(run), max(pos % 7 for pos in run)) for run in runs
    ]
    assert (
        sorted(
            map(tuple, find_consecutive_runs(df, ["key"], "place", "value").collect())
        )
        == expected
    )


def test_long_sequence_blocks_are_bounded_by_block_size_plus_window_extent(spark):
    df = spark.range(600).selectExpr(
        "if(id < 597, 0, 1) AS key", "least(id, 200) AS place"
    )
    assert [row.key for row in find_oversized_groups(df, ["key"]).collect()] == [0]
    sequences = number_sequences(
        df, ["key"], ["place"], "number", WindowExtent(head=3, behind=5, ahead=2)
    )
    assert (
        sequences.working_rows.groupBy("key", "_block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 4 + 3 + 5 + 2
    )
    numbered = (
        sequences.rows()
        .where("key = 0")
        .select("place", "number", "sequence_length")
        .collect()
    )
    assert sorted(map(tuple, numbered)) == [
        (position, position + 1, 201) for position in range(201)
    ]


@pytest.mark.parametrize("lateness", [0, 12, 10_000])
def test_point_in_time_statistics_are_exact_across_chunks(spark, lateness):
    rng = np.random.default_rng(lateness)
    arrivals = np.arange(400) // 2 + rng.integers(lateness + 1, size=400)
    values = np.where(rng.random(400) < 0.2, np.nan, rng.normal(size=400))
    records = [
        (1, *row)
        for row in zip(range(400), arrivals.tolist(), values.tolist(), strict=True)
    ]
    df = literal_table(
        spark,
        [*records, *records[:9], (2, 0, 0, None)],
        "key int, place int, arrival int, x double",
    )
    *large_group, singleton = sorted(
        with_point_in_time_statistics(
            df, ["key"], ["place"], "arrival", ["x"], 4, 3
        ).collect()
    )

    assert singleton[4:] == (1, None, None, None, None)
    for position, row in zip(range(400), large_group, strict=True):
        history = pd.Series(
            values[: position + 1][arrivals[: position + 1] <= arrivals[position]]
        )
        recent = history.tail(4).dropna()
        slope = np.polyfit(recent.index, recent, 1)[0] if len(recent) > 1 else math.nan
        expected = [
            len(history),
            recent.mean(),
            recent.std(),
            slope,
            history.head(3).mean(),
        ]
        assert list(row[4:]) == pytest.approx(
            [None if math.isnan(stat) else stat for stat in expected]
        )


def test_rejects_window_frame_beyond_declared_extent(spark):
    sequences = number_sequences(
        spark.range(2).withColumn("key", F.lit(1)),
        ["key"],
        ["id"],
        "n",
        WindowExtent(behind=4),
    )
    sequences.trailing(5)
    with pytest.raises(ValueError, match="reach"):
        sequences.trailing(6)


def test_keep_first_preserves_full_rows_and_groups_null_keys(spark):
    df = literal_table(
        spark,
        [(None, 2, "b"), (None, 1, None), (7, 3, "c")],
        "key int, origin int, text string",
    )
    assert set(map(tuple, keep_first_per_group(df, ["key"], ["origin"]).collect())) == {
        (None, 1, None),
        (7, 3, "c"),
    }


def test_fan_out_join_spreads_hot_key_across_partitions(spark):
    requests_df = spark.range(90).selectExpr(
        "id AS question", "if(id < 85, 0, id) AS key"
    )
    lookup_df = literal_table(
        spark, [(0, "a"), (0, "b"), (86, "c"), (404, "d")], "key bigint, answer string"
    )
    joined = fan_out_join(lookup_df, requests_df, ["key"])
    assert sorted(joined.collect()) == sorted(
        lookup_df.join(requests_df, "key").collect()
    )
    assert (
        len(set(joined.where("key = 0").select(F.spark_partition_id()).collect())) > 3
    )


def test_broadcast_if_small_respects_row_and_size_limits(spark):
    def is_broadcast(df) -> bool:
        return "BroadcastExchange" in physical_plan(
            spark.range(99).join(broadcast_if_small(df), "id")
        )

    with session_settings(
        spark,
        {BROADCAST_ROWS_SETTING: "40", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert is_broadcast(spark.range(40)) and not is_broadcast(spark.range(41))
        assert not is_broadcast(
            spark.range(40).withColumn("text", F.repeat(F.lit("x"), 2**20))
        )


def test_key_set_splits_rows_and_never_matches_null(spark):
    df = literal_table(
        spark, [("a", 1), ("b", 2), ("c", 3), ("d", None)], "text string, key int"
    )
    keys = KeySet.of(df.where("text <> 'b'"), ["key"])
    assert sorted(row.text for row in keys.select_from(df).collect()) == ["a", "c"]
    assert sorted(row.text for row in keys.remove_from(df).collect()) == ["b", "d"]
    assert KeySet.of(df.limit(0), ["key"]).select_from(df).isEmpty()
