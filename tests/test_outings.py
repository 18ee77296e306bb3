"""Tests for features derived from a pitcher's other appearances, with hand-computed expected values."""

import math
from datetime import date, timedelta

import pytest

from moundwatch.plans.outings import (
    fill_missing_baselines,
    pregame_readiness,
    summarize_outings,
)
from tests.building import make_appearance, make_df


def day(offset):
    return date(2023, 12, 30) + timedelta(offset)


def test_pregame_readiness_uses_only_prior_days(spark):
    velocity_drop = make_appearance(
        30,
        game_date=lambda n: day(n > 20),
        release_speed=lambda n: 96.0 if n <= 15 else 94.0,
    )
    pitches = velocity_drop * 2 + make_appearance(9, pitcher=None, game_date=day(1))
    later_games = [
        (7, 10, 94.5),
        (7, 20, 94.5),
        (28, 4, 94.0),
        (29, 5, None),
        (400, 8, 80.0),
    ]
    for game, (offset, n_pitches, speed) in enumerate(later_games, 2):
        pitches += make_appearance(
            n_pitches, game_pk=game, game_date=day(offset), release_speed=speed
        )
    assert [
        row[2:]
        for row in sorted(
            pregame_readiness(summarize_outings(make_df(spark, pitches))).collect()
        )
    ] == [
        (day(0), 96.0, None, None, 0, 0, None, None, None, None, None),
        (day(7), 94.5, 96.0, True, 30, 30, 4.0, 1, 6, 30, -2.0),
        (day(7), 94.5, 96.0, True, 30, 30, 4.0, 1, 6, 30, -2.0),
        (day(28), 94.0, 95.0, False, 0, 60, 0.0, 3, 20, 20, 0.0),
        (day(29), None, 283 / 3, None, 4, 34, 16 / 34, 4, 0, 4, 0.0),
        (day(400), 80.0, None, None, 0, 0, None, 5, 370, 5, None),
    ]


def test_missing_baselines_are_filled_independently_from_nearest_day(spark):
    games = [
        (0, 96.0, None),
        (3, math.nan, None),
        (6, 92.0, None),
        (6, 94.0, None),
        (6, None, 2000.0),
    ]
    games += [(17, None, None)]
    pitches = make_appearance(
        5, game_pk=9, pitcher=2, game_date=day(17), release_spin_rate=2500.0
    )
    for game, (offset, speed, spin) in enumerate(games):
        pitches += make_appearance(
            5,
            game_pk=game,
            game_date=day(offset),
            release_speed=speed,
            release_spin_rate=spin,
        )
    filled = fill_missing_baselines(
        summarize_outings(make_df(spark, pitches)), max_days=10
    ).filter("pitcher = 1")
    columns = [
        f"baseline_{name}{suffix}"
        for name in ("velocity_fb", "spin_rate")
        for suffix in ("", "_from")
    ]
    assert filled.orderBy("game_pk").select(columns).collect() == [
        (96.0, None, 2000.0, day(6)),
        (96.0, day(0), 2000.0, day(6)),
        (92.0, None, 2000.0, day(6)),
        (94.0, None, 2000.0, day(6)),
        (93.0, day(6), 2000.0, None),
        (None, None, None, None),
    ]


def test_handles_empty_input_and_rejects_invalid_windows(spark):
    outings = summarize_outings(make_df(spark, []))
    assert (
        pregame_readiness(outings).isEmpty()
        and fill_missing_baselines(outings).isEmpty()
    )
    with pytest.raises(ValueError, match="longer one"):
        pregame_readiness(outings, (28, 7))
    with pytest.raises(ValueError, match="0 or more"):
        fill_missing_baselines(outings, -1)
