"""Test rolling time windows against brute-force sums, and workload metrics against hand-computed values."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from moundwatch.operators.lookups import literal_table
from moundwatch.operators.time_frames import TimeFrame, with_time_frames
from moundwatch.plans.workload import with_rolling_workload, daily_totals
from tests.building import make_appearance, make_df


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("lengths", [(1,), (2, 9)])
def test_window_frames_span_time_buckets(spark, lengths):
    rng = Random(0)
    rows = [
        (rng.choice([None, 1, 1, 2]), rng.choice([None, *range(-40, 40)]), n)
        for n in range(200)
    ]

    def sum_frame(key, ts, length):
        return sum(
            n
            for row_key, row_ts, n in rows
            if row_key == key and row_ts is not None and 0 <= ts - row_ts < length
        )

    frames = {f"last_{length}": TimeFrame(F.sum("n"), length) for length in lengths}
    result_df = with_time_frames(
        literal_table(spark, rows, "key int, tick int, n int"),
        ["key"],
        F.col("tick"),
        frames,
    )
    expected = [
        (
            *row,
            *(
                None if row[1] is None else sum_frame(*row[:2], length)
                for length in lengths
            ),
        )
        for row in rows
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "shapes", [[(3, 1)], [(2, -3)], [(7, 1), (5, -2), (2, 10), (6, -6)]]
)
def test_lagging_and_leading_frames_span_preceding_and_following_buckets(spark, shapes):
    rng = Random(1)
    rows = [(rng.choice([1, 1, 2]), rng.randrange(-40, 40), n + 1) for n in range(90)]

    def sum_frame(key, ts, length, lag):
        return (
            sum(
                n
                for row_key, row_ts, n in rows
                if row_key == key and 0 <= ts - lag - row_ts < length
            )
            or None
        )

    frames = {
        f"frame_{n}": TimeFrame(F.sum("n"), *shape) for n, shape in enumerate(shapes)
    }
    result_df = with_time_frames(
        literal_table(spark, rows, "key int, tick int, n int"),
        ["key"],
        F.col("tick"),
        frames,
    )
    expected = [
        (*row, *(sum_frame(*row[:2], *shape) for shape in shapes)) for row in rows
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_rejects_zero_length_frame(spark):
    with pytest.raises(ValueError, match="at least one tick"):
        with_time_frames(
            spark.range(1), [], F.col("id"), {"nothing": TimeFrame(F.count("*"), 0)}
        )


def test_rolling_workload_handles_year_boundary_doubleheader_and_multi_day_game(spark):
    def make_date(offset):
        return date(2023, 12, 30) + timedelta(offset)

    pitches = make_appearance(
        10, game_date=lambda n: make_date(n > 6)
    ) * 2 + make_appearance(3, pitcher=None, game_date=make_date(0))
    for game_pk, (offset, n_pitches) in enumerate(
        [(6, 20), (7, 1), (7, 2), (28, 5), (400, 8)], 2
    ):
        pitches += make_appearance(
            n_pitches, game_pk=game_pk, game_date=make_date(offset)
        )
    assert [
        row[1:]
        for row in sorted(
            with_rolling_workload(daily_totals(make_df(spark, pitches))).collect()
        )
    ] == [
        (make_date(0), 6, 1, 6, 6, 1, 1, None),
        (make_date(1), 4, 1, 10, 10, 2, 2, 0),
        (make_date(6), 20, 1, 30, 30, 3, 3, 4),
        (make_date(7), 3, 2, 27, 33, 3, 4, 0),
        (make_date(28), 5, 1, 5, 32, 1, 4, 20),
        (make_date(400), 8, 1, 8, 8, 1, 1, 371),
    ]
