"""Tests for streaming jobs with late data, out-of-order arrival and mid-batch failures."""

import pytest
from pyspark.sql import DataFrame
from moundwatch.schema import FEED_COLUMNS
from moundwatch.streaming import views
from moundwatch.streaming.feed import (
    AppendOnlyAppearanceView,
    IncrementalAppearanceView,
    FeedIngest,
)
from tests.building import make_df, physical_plan, count_rows_on_disk
from tests.live import (
    FIRST_PITCH_TIME,
    run_batch,
    run_batch_and_crash_before_commit,
    make_live_appearance,
)


def test_null_pitcher_rows_are_routed_to_unassigned_table(spark, tmp_path):
    for _ in range(2):
        run_batch(
            job := FeedIngest(spark, tmp_path), make_live_appearance(3, pitcher=None)
        )
    assert (job.result().count(), job.table("unassigned").read().count()) == (0, 3)


def test_running_query_ingests_files_as_they_arrive(spark, tmp_path):
    pitches = make_live_appearance(4)
    job = FeedIngest(spark, tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = job.start(job.read_inbox(inbox), processingTime="1 second")
    try:
        for n_pitches in (2, 4):
            make_df(spark, pitches[:n_pitches], FEED_COLUMNS).write.parquet(
                str(inbox), mode="append"
            )
            query.processAllAvailable()
            assert job.result().count() == n_pitches
    finally:
        query.stop()


def test_late_pitches_update_then_retract_alert(spark, tmp_path):
    pitches = make_live_appearance(
        32, release_speed=lambda n: {1: 65.0, 2: 95.0}.get(n, 95.0 if n <= 17 else 93.0)
    )
    job = IncrementalAppearanceView(spark, tmp_path, views.first_alerts)
    alerts = []
    for batch in (pitches[2:], pitches[1:2], pitches[:1]):
        run_batch(job, batch)
        alerts.append([row.game_pitch_num for row in job.result().collect()])
    assert alerts == [[27], [28], []]


def test_point_in_time_readings_are_written_exactly_once(spark, tmp_path):
    pitches = make_live_appearance(4, release_speed=lambda n: 90.0 + n)
    job = AppendOnlyAppearanceView(spark, tmp_path, views.arrival_readings)
    run_batch(job, [pitches[0], pitches[2]])
    run_batch_and_crash_before_commit(
        job, [pitches[1] | {"received_at": pitches[3]["received_at"]}, *pitches[2:]]
    )
    readings = sorted(
        (row.pitch_number, row.pitches_seen, row.roll_velocity_mean)
        for row in job.close().collect()
    )
    assert readings == [(1, 1, 91.0), (2, 2, 91.5), (3, 2, 92.0), (4, 4, 92.5)]


def test_pitches_with_same_arrival_time_can_span_batches(spark, tmp_path):
    first, second = make_live_appearance(
        2, release_speed=lambda n: 90.0 + n, received_at=FIRST_PITCH_TIME
    )
    published = []
    for batch in ([second], [first], make_live_appearance(1, game_pk=2)):
        run_batch(
            job := AppendOnlyAppearanceView(spark, tmp_path, views.arrival_readings),
            batch,
        )
        published.append(
            sorted(
                (row.pitches_seen, row.roll_velocity_mean)
                for row in job.result().collect()
            )
        )
    assert published == [[], [], [(1, 91.0), (2, 91.5)]]
    assert "Arrow" not in physical_plan(
        views.arrival_readings(job.table("pitches").read())
    )


def test_rows_written_grow_linearly_with_batch_count(spark, tmp_path):
    job = IncrementalAppearanceView(spark, tmp_path, DataFrame.distinct)
    row_counts = []
    for game in range(20):
        # Each batch ends one game and starts the next.
        pitches = make_live_appearance(10, game_pk=game)[5:] + make_live_appearance(
            5, game_pk=game + 1
        )
        job.merge(make_df(spark, pitches, FEED_COLUMNS))
        row_counts.append(count_rows_on_disk(tmp_path))
    assert job.result().count() == job.table("pitches").read().count() == 200
    # About 6 writes per pitch: it is ingested and compacted; its result is written 1.5 times, carried over and compacted.
    assert (
        row_counts[-1] <= 6 * 200
        and row_counts[-1] < 2.2 * row_counts[9]
        and len(job.table("results").folders()) < 10
    )
