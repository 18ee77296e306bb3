"""Tests that deduplication and corrections shuffle full rows only for affected pitches. All rows are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from moundwatch.features.appearances import deduplicate_pitches
from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.operators.lookups import KeySet, literal_table, split_by_bloom_filter
from moundwatch.plans.revisions import apply_corrections, compact_revisions
from moundwatch.schema import APPEARANCE_KEY, REVISION_COLUMNS
from moundwatch.session import BROADCAST_ROWS_SETTING, materialize
from tests.building import make_appearance, make_df, session_settings
from tests.comparing import assert_same_rows

PITCHES = [
    pitch
    for game in range(1, 6)
    for pitch in make_appearance(40, game_pk=game, launch_speed=80.0)
]
REVISION = PITCHES[29] | {
    "revision_id": 1,
    "revised_at": datetime(2024, 6, 2),
    "launch_speed": 100.0,
}


@pytest.fixture
def fixed_plans(spark):
    """Disable automatic broadcast joins to simulate large tables, and AQE to keep plans fixed at runtime."""
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the records written by shuffles whose schema includes `column`."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize("n_blocks", [1, 2**18])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, n_blocks
):
    monkeypatch.setattr("moundwatch.operators.lookups._BLOOM_BLOCKS", n_blocks)
    ids = [None, *range(-500, 500)]
    lookup_ids = [None, *range(-500, 500, 7)]
    parts = split_by_bloom_filter(
        literal_table(spark, zip(ids), "id bigint"),
        literal_table(spark, zip(lookup_ids * 2), "id int"),
    )
    candidates, unmatched = ([row.id for row in part.collect()] for part in parts)
    assert (
        set(lookup_ids) <= set(candidates)
        and unmatched
        and sorted(candidates + unmatched, key=str) == sorted(ids, key=str)
    )


def test_deduplication_shuffles_full_rows_only_for_duplicate_keys(spark, fixed_plans):
    null_pitcher_rows = [
        PITCHES[0] | {"pitcher": None, "plate_x": value} for value in (None, math.nan)
    ]
    pitches = materialize(
        make_df(
            spark, [*PITCHES, PITCHES[0], PITCHES[1] | {"zone": 3}, *null_pitcher_rows]
        )
    )
    # Six rows have a duplicate key; map-side deduplication may drop up to two of them before the shuffle.
    assert (
        4
        <= count_shuffled_rows(
            deduplicated := deduplicate_pitches(pitches), "home_team"
        )
        <= 6
    )
    assert_same_rows(deduplicated, replace_nans_with_nulls(pitches).distinct())


def test_corrections_shuffle_full_rows_only_for_revised_pitches(spark, fixed_plans):
    corrections = compact_revisions(make_df(spark, [REVISION], REVISION_COLUMNS))
    corrected = apply_corrections(materialize(make_df(spark, PITCHES)), corrections)
    assert count_shuffled_rows(corrected, "home_team") == 1
    assert_same_rows(
        corrected, make_df(spark, [*PITCHES[:29], REVISION, *PITCHES[30:]])
    )


def test_key_set_above_broadcast_limit_shuffles_only_matching_rows(spark, fixed_plans):
    pitches = materialize(make_df(spark, PITCHES))
    with session_settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        keys = KeySet.of(pitches.filter("game_pk IN (1, 5)"), APPEARANCE_KEY)
    for df, games in (
        (keys.select_from(pitches), (1, 5)),
        (keys.remove_from(pitches), (2, 3, 4)),
    ):
        assert count_shuffled_rows(df, "home_team") == 80
        assert_same_rows(df, pitches.filter(f"game_pk IN {games}"))
