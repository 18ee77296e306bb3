"""Tests for interval merging, overlap joins and overlap counts against brute-force references."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from moundwatch.operators.intervals import (
    merge_intervals,
    with_overlap_counts,
    overlap_join,
)
from moundwatch.operators.lookups import literal_table
from tests.building import physical_plan

INTERVALS_SCHEMA = "id int, key int, start long, end long"
INVALID_INTERVALS = [(-1, 0, 5, 4), (-2, 0, None, 4), (-3, 0, 4, None)]


def make_intervals(count, seed):
    """Generate zero-length, adjacent, duplicate and varied-length intervals, with about a third sharing one key."""
    rng = Random(seed)
    lengths = [0, 0, 1, 2, 3, 4, 15, 16, 40, 300]
    starts = [rng.randrange(-150, 150) for _ in range(count)]
    rows = [
        (n, rng.choice([None, *range(7), 0, 0]), start, start + rng.choice(lengths))
        for n, start in enumerate(starts)
    ]
    return [*rows, (count, *rows[0][1:]), (count + 1, 3, -(2**58), 2**58 + 1)]


def overlap_length(left, right):
    return min(left[3], right[3]) - max(left[2], right[2])


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_overlap_join_returns_each_pair_once(spark, request, keys):
    if not keys:
        request.getfixturevalue("tiny_tasks")
    left = make_intervals(70, 1)
    right = make_intervals(50, 2)
    joined = overlap_join(
        *(
            literal_table(spark, side + INVALID_INTERVALS, INTERVALS_SCHEMA)
            for side in (left, right)
        ),
        keys,
    )
    pairs = [
        (a, b)
        for a in left
        for b in right
        if overlap_length(a, b) >= 0 and (not keys or a[1] == b[1] is not None)
    ]
    assert not re.search("NestedLoop|Cartesian", physical_plan(joined))
    actual = joined.select("left.id", "right.id", "shared").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (a[0], b[0], overlap_length(a, b)) for a, b in pairs
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_overlap_counts_match_brute_force(spark):
    def build_expected_row(interval):
        others = [
            row
            for row in rows
            if row is not interval and overlap_length(interval, row) >= 0
        ]
        peak = max(
            sum(row[2] <= max(interval[2], probe[2]) <= row[3] for row in rows)
            for probe in [interval, *others]
        )
        return (
            *interval,
            len(others),
            len({row[1] for row in others} - {interval[1]}),
            sum(overlap_length(interval, b) for b in others),
            peak,
        )

    rows = make_intervals(120, 3)
    counts_df = with_overlap_counts(
        literal_table(spark, rows + INVALID_INTERVALS, INTERVALS_SCHEMA), ["key"]
    )
    assert sorted(counts_df.collect()) == list(map(build_expected_row, rows))


def test_counts_a_billion_overlaps_without_materializing_pairs(spark):
    n = 2**15
    nested_df = spark.range(n).selectExpr(
        "id % 100 AS key", "-id AS start", "id AS end"
    )
    stats_df = (
        with_overlap_counts(nested_df, ["key"])
        .groupBy("n_overlapping", "n_other_groups", "peak")
        .agg(F.max("shared"))
    )
    assert stats_df.collect() == [(n - 1, 99, n, (n - 1) * (n - 2))]


@pytest.mark.parametrize("gap", [0, 7])
def test_merge_intervals_matches_sequential_merge(spark, gap):
    rows, merged = make_intervals(60, 4), {}
    for interval_id, key, start, end in sorted(rows, key=lambda row: row[2]):
        spans = merged.setdefault(key, [])
        if not spans or start - spans[-1][2] > gap:
            spans.append([key, start, end, 0, spans[-1][2] if spans else None])
        spans[-1][2:4] = max(spans[-1][2], end), spans[-1][3] + interval_id
    actual = merge_intervals(
        literal_table(spark, rows + INVALID_INTERVALS, INTERVALS_SCHEMA),
        ["key"],
        gap,
        ["id"],
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        tuple(span) for spans in merged.values() for span in spans
    )


def test_results_are_empty_without_valid_intervals(spark):
    invalid_df = literal_table(spark, INVALID_INTERVALS, INTERVALS_SCHEMA)
    assert (
        overlap_join(invalid_df, invalid_df).isEmpty()
        and with_overlap_counts(invalid_df, ["key"]).isEmpty()
    )
