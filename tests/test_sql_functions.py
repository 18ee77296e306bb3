"""Tests for the flag, feature and label functions exposed to analysts in SQL."""

import re

import pytest

from moundwatch.features.sql_functions import register_flags
from moundwatch.plans.batting_order import times_through_order
from moundwatch.settings import FeatureSettings
from tests.building import make_appearance, make_df

FLAGS_SQL = """
SELECT DISTINCT game_pk, pitcher, at_bat_number, pitch_number, game_year(game_date) AS game_year,
       is_fb(pitch_type) AS is_fb, is_hard_contact(launch_speed) AS is_hard_contact,
       fallback_barrel(launch_speed, launch_angle) AS fallback_barrel, is_line_drive(bb_type) AS is_line_drive,
       is_strike(type) AS is_strike, in_zone(plate_x, plate_z) AS in_zone, movement_mag(pfx_x, pfx_z) AS movement_mag,
       xwoba_fill(estimated_woba_using_speedangle) AS xwoba_fill
FROM {pitches} WHERE pitcher IS NOT NULL"""


def test_persistent_functions_work_across_sessions_and_respect_settings(
    spark, tmp_path
):
    spark.sql(f"CREATE DATABASE flags LOCATION '{tmp_path}/flags'")
    settings = FeatureSettings(
        fastball_codes=("it's", "a\\b"), hard_contact_speed=90, null_policy="zero"
    )
    assert "flags.in_zone" in register_flags(spark, settings, "flags")
    calls = [
        "is_fb(?)",
        "is_fb(?)",
        "is_fb('FF')",
        "is_hard_contact(90)",
        "in_zone(NULL, 2)",
    ]
    statement = "SELECT " + ", ".join(f"flags.{call}" for call in calls)
    assert spark.newSession().sql(statement, list(settings.fastball_codes)).first() == (
        True,
        True,
        False,
        1,
        0,
    )
    with pytest.raises(ValueError, match="as a name in SQL"):
        register_flags(spark, database="a; b")


def test_times_through_order_matches_hand_computed_values(spark):
    overrides = {
        "batter": lambda n: [7, None, 8, 7][(n - 1) // 4],
        "launch_speed": lambda n: 80.0 + n,
    }
    pitches = make_appearance(16, inning_topbot="Top", **overrides)
    pitches += make_appearance(
        2, pitcher=2, inning_topbot="Top", batter=7
    ) + make_appearance(1, pitcher=0, inning_topbot="top")
    rows = times_through_order(make_df(spark, pitches + pitches[:3])).collect()
    assert sorted((*row[1:5], row.hc_rate) for row in rows) == [
        ("reliever", 0, 1, 1, None),
        ("reliever", 1, 2, 1, None),
        ("starter", 0, 4, 1, 0.0),
        ("starter", 1, 8, 1, 0.0),
        ("starter", 2, 4, 1, 0.5),
    ]
