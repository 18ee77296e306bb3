"""Tests for as-of joins, checked against a brute-force search, and for the audit trail built on them."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product
from operator import ge, gt, le, lt
from random import Random

import pytest
from pyspark.sql import functions as F

from moundwatch.operators.as_of import Lookup, as_of_join
from moundwatch.operators.lookups import literal_table
from moundwatch.plans.revision_history import build_audit_trail
from moundwatch.schema import PITCH_KEY, REVISION_COLUMNS
from tests.building import make_appearance, make_df, physical_plan

# Each tuple is (forward, inclusive, per_column, tolerance).
JOIN_OPTIONS = [(*flags, None) for flags in product((False, True), repeat=3)]
JOIN_OPTIONS += [(False, True, True, 2), (True, False, False, 3)]


def nulls_first(values):
    return [(value is not None, value) for value in values]


def reference_lookup(right_rows, key, ts, forward, inclusive, per_column, tolerance):
    key_rows = sorted(
        (row[1:] for row in right_rows if key is not None and row[0] == key),
        key=nulls_first,
        reverse=forward,
    )
    compare = [[lt, le], [gt, ge]][forward][inclusive]
    candidates = [
        row for row in key_rows if compare(nulls_first(row[:1]), nulls_first([ts]))
    ]
    for column in (1, 2):
        nearest = next(
            (
                row
                for row in candidates[::-1]
                if row[column] is not None or not per_column
            ),
            None,
        )
        is_match = nearest and (
            tolerance is None
            or (None not in (ts, nearest[0]) and abs(ts - nearest[0]) <= tolerance)
        )
        yield nearest[column] if is_match else None


@pytest.mark.parametrize("split", [False, True])
def test_join_options_match_reference_with_ties_nulls_and_hot_key(
    spark, request, split
):
    if split:
        request.getfixturevalue("tiny_tasks")
    rng = Random(0)

    def sample_key_and_ts():
        return rng.choice([None, *range(12), *[0] * 12]), rng.choice(
            [None, *range(-20, 20)]
        )

    left_rows = [(*sample_key_and_ts(), n) for n in range(150)] + [(99, 0, 150)]
    right_rows = [
        (
            *sample_key_and_ts(),
            rng.choice([None, None, 1, 2]),
            rng.choice([*[None] * 12, *"ab"]),
        )
        for _ in range(120)
    ]
    right_dfs = [
        literal_table(spark, right_rows, f"k int, t int, x{n} int, y{n} string")
        for n in range(len(JOIN_OPTIONS))
    ]
    lookups = [
        Lookup(df, *opts[:3], opts[3] and F.lit(opts[3]))
        for df, opts in zip(right_dfs, JOIN_OPTIONS, strict=True)
    ]
    joined_df = as_of_join(
        literal_table(spark, left_rows, "k int, t int, id int"),
        ["k"],
        ["t"],
        *lookups,
        number_as="nth",
    )
    rows = joined_df.collect()
    expected = [
        (
            *row,
            *(
                value
                for opts in JOIN_OPTIONS
                for value in reference_lookup(right_rows, *row[:2], *opts)
            ),
        )
        for row in left_rows
    ]
    assert Counter(row[:-1] for row in rows) == Counter(expected)
    hot_key_rows = sorted((row.nth, nulls_first([row.t])) for row in rows if row.k == 0)
    assert hot_key_rows == list(enumerate(sorted(ts for _, ts in hot_key_rows), 1))


@pytest.mark.parametrize("split", [False, True])
def test_nearest_join_matches_reference_with_ties_and_hot_key(spark, request, split):
    if split:
        request.getfixturevalue("tiny_tasks")
    rng = Random(1)
    join_options = list(product((False, True), (False, True), (None, 2)))
    left_rows = [
        (rng.choice([None, 0, 0, 0, 1, 2, 9]), rng.randrange(-30, 30))
        for _ in range(150)
    ]
    right_rows = [
        (rng.choice([None, 0, 0, 0, 1, 2]), rng.randrange(-25, 25), n)
        for n in range(40)
    ]

    def reference_nearest(key, ts, forward, inclusive, tolerance):
        gaps = [
            (right_ts - ts, value)
            for right_key, right_ts, value in right_rows
            if key is not None and right_key == key
        ]
        candidates = [
            (gap, value)
            for gap, value in gaps
            if (gap or inclusive) and abs(gap) <= (tolerance or math.inf)
        ]
        with_direction = [
            (abs(gap), gap > 0 if gap else forward, value) for gap, value in candidates
        ]
        ranked = [
            (distance, is_forward != forward, value if is_forward else -value, value)
            for distance, is_forward, value in with_direction
        ]
        return min(ranked)[-1] if ranked else None

    right_dfs = [
        literal_table(spark, right_rows, f"k int, t int, x{n} int")
        for n in range(len(join_options))
    ]
    lookups = [
        Lookup(
            df, forward, inclusive, within=tolerance and F.lit(tolerance), nearest=True
        )
        for df, (forward, inclusive, tolerance) in zip(
            right_dfs, join_options, strict=True
        )
    ]
    joined_df = as_of_join(
        literal_table(spark, left_rows, "k int, t int"), ["k"], ["t"], *lookups
    )
    expected = [
        (*row, *(reference_nearest(*row, *opts) for opts in join_options))
        for row in left_rows
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def test_nearest_join_uses_null_timestamp_only_as_fallback(spark):
    right_df = literal_table(
        spark,
        [(1, None, "always"), (1, 50, "far"), (2, None, "always")],
        "k int, t int, v string",
    )
    left_df = literal_table(spark, [(1, 0), (2, 0)], "k int, t int")
    joined_df = as_of_join(left_df, ["k"], ["t"], Lookup(right_df, nearest=True))
    assert physical_plan(joined_df).count("Exchange") == 1
    assert sorted(joined_df.collect()) == [(1, 0, "far"), (2, 0, "always")]


@pytest.mark.usefixtures("tiny_tasks")
def test_match_propagates_across_hot_key_partitions(spark):
    left_df = spark.range(4000).selectExpr("1 AS k", "id AS t")
    joined_df = as_of_join(
        left_df,
        ["k"],
        ["t"],
        Lookup(literal_table(spark, [(1, 0, "only")], "k int, t long, v string")),
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id(), "v").count().collect()
    assert {row.v for row in partition_counts} == {"only"} and max(
        row["count"] for row in partition_counts
    ) < 2000


def test_date_join_supports_interval_tolerance_with_one_shuffle(spark):
    days = [(1, date(2024, 2, 27) + timedelta(n)) for n in range(5)]
    left_df = literal_table(spark, days, "k int, day date")
    right_df = literal_table(spark, days[:1], "k int, day date")
    weight_lookup = Lookup(
        right_df.withColumn("weight", F.lit(90)), within=F.expr("INTERVAL 2 DAYS")
    )
    joined_df = as_of_join(
        left_df,
        ["k"],
        ["day"],
        weight_lookup,
        Lookup(right_df.withColumn("next", F.lit(1)), forward=True),
    )
    assert physical_plan(joined_df).count(
        "Exchange"
    ) == 1 and "Join" not in physical_plan(joined_df)
    assert [row.weight for row in sorted(joined_df.collect())] == [
        90,
        90,
        90,
        None,
        None,
    ]
    assert as_of_join(left_df.limit(0), ["k"], ["day"], weight_lookup).isEmpty()
    with pytest.raises(ValueError, match="must differ"):
        as_of_join(left_df, ["k"], ["day"], weight_lookup, weight_lookup)


def test_audit_trail_matches_expected_rows(spark):
    (pitch,) = make_appearance(1, launch_speed=math.nan, barrel=0.0)
    monday = datetime(2024, 6, 3)
    tuesday = datetime(2024, 6, 4)
    key = {name: pitch[name] for name in PITCH_KEY}
    revisions = [
        key | {"revision_id": 9, "revised_at": monday, "launch_speed": 97.0},
        key
        | {
            "revision_id": 2,
            "revised_at": tuesday,
            "pitch_type": "ff",
            "launch_speed": math.nan,
        },
        key
        | {"revision_id": 3, "revised_at": tuesday, "pitch_type": "ff", "barrel": -0.0},
        key | {"revision_id": 4, "revised_at": monday, "pitcher": 404},
    ]
    audit_df = build_audit_trail(
        make_df(spark, revisions, REVISION_COLUMNS), make_df(spark, [pitch] * 3)
    )
    assert sorted(
        audit_df.drop(*PITCH_KEY, "revised_at", "old_xwoba", "new_xwoba").collect()
    ) == [
        (2, 2, tuesday, True, "FF", "ff", 97.0, 97.0, 0.0, 0.0, True),
        (3, 3, None, True, "ff", "ff", 97.0, 97.0, 0.0, 0.0, False),
        (4, 1, None, False, None, None, None, None, None, None, False),
        (9, 1, tuesday, True, "FF", "FF", None, 97.0, 0.0, 0.0, True),
    ]
