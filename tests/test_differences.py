"""Tests for diffing two versions of a table, checked against Counter multiset operations."""

import math
from collections import Counter
from random import Random

import pytest

from moundwatch.operators.differences import TableComparison
from moundwatch.operators.lookups import literal_table
from moundwatch.plans.revision_history import compare_pitch_tables
from moundwatch.session import BROADCAST_ROWS_SETTING
from tests.building import make_appearance, make_df, session_settings

ROWS_SCHEMA = "row int, sign string, bucket string, n double"


@pytest.mark.parametrize(("near", "n_words"), [(None, "200000"), (["row"], "1")])
def test_multiset_operations_with_nulls_duplicates_and_column_name_collisions(
    spark, near, n_words
):
    rng = Random(0)
    texts = [None, "", "a", "A", "a ", "á"]
    old = [
        (rng.randrange(40), *rng.choices(texts, k=2), rng.choice([None, 0.1]))
        for _ in range(300)
    ]
    new = (
        old[20:]
        + old[100:110]
        + [
            (50, "a", None, 0.0),
            (51, None, None, -0.0),
            (52, "", "", math.nextafter(1, 2)),
        ]
    )
    old += [
        (50, None, "a", 0.0),
        (51, None, None, 0.0),
        (52, "", "", 1.0),
        *[(None,) * 4] * 2001,
    ]
    reordered_df = literal_table(spark, new, ROWS_SCHEMA).select(
        "n", "bucket", "sign", "row"
    )
    with session_settings(spark, {BROADCAST_ROWS_SETTING: n_words}):
        comparison = TableComparison(
            literal_table(spark, old, ROWS_SCHEMA), reordered_df, near
        )

    old, new = Counter(old), Counter(new)
    result_dfs = (
        comparison.added(),
        comparison.removed(),
        comparison.common(),
        comparison.changes(),
    )
    *actual, changes = (Counter(map(tuple, df.collect())) for df in result_dfs)
    assert actual == [new - old, old - new, old & new]
    expected_changes = [("added", row) for row in new - old] + [
        ("removed", row) for row in old - new
    ]
    assert changes == Counter(
        (change_type, old[row], new[row], *row) for change_type, row in expected_changes
    )


def test_compares_only_changed_at_bats(spark):
    old = make_appearance(400, launch_speed=math.nan)
    new = make_appearance(400, release_speed=lambda n: 91.0 if n == 7 else 95.0)
    comparison = compare_pitch_tables(make_df(spark, old), make_df(spark, new[::-1]))
    changes_df = comparison.changes().select(
        "change_type", "n_old", "n_new", "release_speed"
    )
    assert sorted(changes_df.collect()) == [
        ("added", 0, 1, 91.0),
        ("removed", 1, 0, 95.0),
    ]
    assert comparison.n_rows_compared() == 8


def test_handles_empty_input_and_rejects_schema_mismatch(spark):
    empty_df = literal_table(spark, [], ROWS_SCHEMA)
    assert TableComparison(empty_df, empty_df).changes().isEmpty()
    for mismatched_df in (
        empty_df.drop("n"),
        empty_df.withColumn("n", empty_df.n.cast("float")),
    ):
        with pytest.raises(
            ValueError, match=r"different columns. Only in the old: \['n double'\]"
        ):
            TableComparison(empty_df, mismatched_df)
