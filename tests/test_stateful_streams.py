"""Tests for stateful streaming jobs: bounded state, recovery after restarts and parity with batch results."""

from datetime import timedelta

import pytest

from moundwatch.operators.change_points import CusumTest
from moundwatch.schema import FEED_COLUMNS
from moundwatch.streaming.change_points import (
    SpeedChangeMonitor,
    detect_speed_change_points,
)
from moundwatch.streaming.spells import SpellSessionizer, sessionize_pitches
from tests.building import make_df, session_settings
from tests.comparing import assert_same_rows
from tests.live import (
    FIRST_PITCH_TIME,
    run_batch,
    run_batch_and_crash_before_commit,
    make_live_appearance,
    read_state_store,
)
from tests.odd_tables import HUGE_ID

SHORT_CUSUM_TEST = CusumTest(
    baseline_rows=2, allowance=0.5, limit=3.0, gap_seconds=3600
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_pitches_at_seconds(*seconds, **overrides):
    times = dict.fromkeys(
        ("thrown_at", "received_at"),
        lambda n: FIRST_PITCH_TIME + timedelta(seconds=seconds[n - 1]),
    )
    return make_live_appearance(len(seconds), **times, **overrides)


def collect_spells(df):
    def to_elapsed_seconds(timestamp):
        return (timestamp - FIRST_PITCH_TIME).total_seconds()

    spells = (
        df.filter("game_pk = 1")
        .select("spell_start", "spell_end", "n_pitches", "rest_seconds")
        .collect()
    )
    return sorted(
        (to_elapsed_seconds(start), to_elapsed_seconds(end), *metrics)
        for start, end, *metrics in spells
    )


def test_change_points_are_correct_after_restarts_duplicates_and_lost_commit(
    spark, tmp_path
):
    speeds = [94.0, 96.0, 93.0, None, 93.0, 99.0, 94.0, 90.0, 90.0, 86.0]
    seconds = [0, 1, 2, 2, 2, 3, 3603, 7203.000001, 7204, 7205]
    pitches = make_pitches_at_seconds(
        *seconds, game_pk=HUGE_ID, release_speed=lambda n: speeds[n - 1]
    )
    without_baseline = make_pitches_at_seconds(
        0, 1, 2, game_pk=2, pitch_type=lambda n: "FF" if n == 3 else "SL"
    )

    run_batch(
        SpeedChangeMonitor(spark, tmp_path, SHORT_CUSUM_TEST),
        pitches[:3] + without_baseline,
    )
    run_batch(
        job := SpeedChangeMonitor(spark, tmp_path, SHORT_CUSUM_TEST),
        pitches[2:6] + pitches[:1],
    )
    assert job.result().count() == 3 and len(read_state_store(job)) == 2
    # Delete the last commit log entry so that Spark replays that micro-batch.
    last_commit = max(tmp_path.glob("checkpoint/commits/[0-9]*"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink()
    run_batch(job := SpeedChangeMonitor(spark, tmp_path, SHORT_CUSUM_TEST), pitches[5:])

    results = sorted(job.result().collect())
    assert {row.game_pk for row in results} == {HUGE_ID} and [
        row[4:] for row in results
    ] == [
        (3, 95.0, 1.5, False),
        (5, 95.0, 3.0, True),
        (6, 95.0, 0.0, False),
        (7, 95.0, 0.5, False),
        (3, 90.0, 3.5, True),
    ]
    assert [key.game_pk for key, _ in read_state_store(job)] == [HUGE_ID]
    assert_same_rows(
        job.result(),
        detect_speed_change_points(
            spark.read.parquet(f"{tmp_path}/inbox"), SHORT_CUSUM_TEST
        ),
    )


def test_out_of_order_pitches_are_reported_as_missed(spark, tmp_path):
    pitches = make_pitches_at_seconds(*range(5))
    run_batch(
        job := SpeedChangeMonitor(spark, tmp_path, SHORT_CUSUM_TEST),
        pitches[:3] + pitches[4:],
    )
    run_batch(job, pitches[3:4])
    assert [
        row.pitches_seen
        for row in job.missed(make_df(spark, pitches, FEED_COLUMNS)).collect()
    ] == [4]


def test_late_pitches_create_extend_and_merge_persisted_spells(spark, tmp_path):
    on_time = (0, 120, 240.5, 1000, 1000)
    late = (200, 1100, 3000)
    pitches = make_pitches_at_seconds(*on_time, *late, 9000)
    other_game = make_pitches_at_seconds(5000, game_pk=2)
    run_batch(
        job := SpellSessionizer(spark, tmp_path), pitches[:5] + pitches[:2] + other_game
    )
    assert collect_spells(job.result()) == [
        (0, 120, 2, None),
        (240.5, 240.5, 1, 120.5),
        (1000, 1000, 2, 759.5),
    ]
    assert [key.game_pk for key, _ in read_state_store(job)] == [2]

    run_batch_and_crash_before_commit(
        job := SpellSessionizer(spark, tmp_path), pitches[4:]
    )
    corrected = [(0, 240.5, 4, None), (1000, 1100, 3, 759.5), (3000, 3000, 1, 1900)]
    assert collect_spells(job.result()) == corrected
    assert collect_spells(job.close()) == [*corrected, (9000, 9000, 1, 6000)]
    assert_same_rows(
        job.result(),
        sessionize_pitches(make_df(spark, pitches + other_game, FEED_COLUMNS)),
    )
    with pytest.raises(ValueError, match="another gap"):
        SpellSessionizer(spark, tmp_path, gap_seconds=60)


@pytest.mark.parametrize("make_job", [SpeedChangeMonitor, SpellSessionizer])
def test_feed_with_only_null_pitchers_produces_no_output(spark, tmp_path, make_job):
    run_batch(job := make_job(spark, tmp_path), make_live_appearance(20, pitcher=None))
    assert job.close().isEmpty()
