"""Tests for features and labels, using small hand-verifiable pitch sequences."""

import math
from dataclasses import replace

import pytest
from pytest import approx

from moundwatch.features.appearances import build_appearance_headers, number_pitches
from moundwatch.features.windows import BASELINE_SOURCE_COLUMNS, with_features
from tests.building import make_appearance, make_df

STEP_CHANGE_APPEARANCE = make_appearance(
    45,
    release_speed=lambda n: 95.0 if n <= 15 else 93.0,
    effective_speed=lambda n: 100.0 - n,
    launch_speed=lambda n: None if n % 5 else 80.0 if n <= 20 else 100.0,
)
CASES = {
    "step": STEP_CHANGE_APPEARANCE,
    "cut_short": STEP_CHANGE_APPEARANCE[:30],
    "gaps": make_appearance(
        5, release_speed=lambda n: [None, 96.0, math.nan, 94.0, 90.0][n - 1]
    ),
    "mixed": make_appearance(
        20,
        pitch_type=lambda n: "FF" if n in (1, 5) else None,
        release_speed=lambda n: 100.0 - n,
    ),
    "no_early_fastball": make_appearance(
        40, pitch_type=lambda n: "SL" if n <= 15 else "FF"
    ),
    "two_ahead": make_appearance(21, pitch_type=lambda n: "FF" if n <= 3 else "SL"),
    "one_speed_ahead": make_appearance(
        21, release_speed=lambda n: 95.0 if n <= 2 else None
    ),
    "no_speed_ahead": make_appearance(
        21, release_speed=lambda n: 95.0 if n == 1 else None
    ),
    "no_contact": make_appearance(
        45, release_speed=lambda n: 95.0 if n <= 15 else 90.0
    ),
    "just_short_of_the_rise": make_appearance(
        35,
        release_speed=lambda n: 95.0 if n <= 15 else 90.0,
        launch_speed=lambda n: 100.0 if n <= 3 or n >= 30 else 80.0,
    ),
    "own_barrels": make_appearance(
        4, launch_speed=98.0, launch_angle=lambda n: [25.9, 26.0, 30.0, 30.1][n - 1]
    ),
    "supplied_barrels": make_appearance(
        4,
        launch_speed=98.0,
        launch_angle=28.0,
        barrel=lambda n: 1.0 if n == 4 else None,
    ),
}


def test_player_name_falls_back_to_pitcher_id_when_column_is_missing(spark):
    pitches = make_df(spark, make_appearance(3, pitcher=77))
    assert build_appearance_headers(pitches).first().player_name is None
    assert (
        build_appearance_headers(pitches.drop("player_name")).first().player_name
        == "77"
    )


def test_rejects_unknown_feature_names(spark):
    with pytest.raises(ValueError, match="roll_tempo_mean"):
        with_features(
            number_pitches(make_df(spark, make_appearance(1))),
            names=["roll_tempo_mean"],
        )
