"""DuckDB SQL reference implementations of the feature and label queries."""

from moundwatch.features.catalog import FEATURES
from moundwatch.schema import PITCH_COLUMNS, pitch_columns_of_type


def nan_to_null_sql(table: str, columns: list[str]) -> str:
    """Return SQL that selects the distinct rows of a table, replacing NaN with null in the given columns."""
    replacements = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in columns
    )
    return f"SELECT DISTINCT * REPLACE ({replacements}) FROM {table}"


def _rolling_stats_sql(name: str, column: str) -> str:
    return f"""avg({column}) OVER recent AS roll_{name}_mean,
         stddev_samp({column}) OVER recent AS roll_{name}_std,
         CASE WHEN count({column}) OVER recent >= 2 THEN regr_slope({column}, game_pitch_num) OVER recent END
           AS roll_{name}_slope"""


def feature_ctes(
    distinct_pitches_sql: str, partition_keys: str = "game_pk, pitcher"
) -> str:
    """Return CTEs ending in `measured`, which has one row per pitch with its baselines, features and label."""
    return f"""
numbered AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY {partition_keys} ORDER BY at_bat_number, pitch_number) AS INT) AS game_pitch_num,
         count(*) OVER (PARTITION BY {partition_keys}) AS total_pitches,
         count(barrel) OVER (PARTITION BY {partition_keys}) AS barrel_flags,
         coalesce(pitch_type IN ('FF', 'SI', 'FC'), false) AS is_fb,
         CASE WHEN pitch_type IN ('FF', 'SI', 'FC') THEN release_speed END AS fb_speed,
         CASE WHEN pitch_type IN ('FF', 'SI', 'FC') THEN NULL ELSE release_speed END AS os_speed,
         CAST(launch_speed >= 95 AS DOUBLE) AS is_hard_contact,
         CASE WHEN launch_speed >= 98 AND launch_angle BETWEEN 26 AND 30 THEN 1e0 ELSE 0e0 END AS fallback_barrel,
         CASE WHEN bb_type = 'line_drive' THEN 1e0 ELSE 0e0 END AS is_line_drive,
         CASE WHEN type = 'S' THEN 1e0 ELSE 0e0 END AS is_strike,
         CAST(abs(plate_x) <= 0.83e0 AND plate_z >= 1.5e0 AND plate_z <= 3.5e0 AS DOUBLE) AS in_zone,
         sqrt(pfx_x * pfx_x + pfx_z * pfx_z) AS movement_mag,
         coalesce(estimated_woba_using_speedangle, 0e0) AS xwoba_fill
  FROM ({distinct_pitches_sql}) WHERE pitcher IS NOT NULL),
baselines AS (
  SELECT {partition_keys}, avg(release_speed) AS baseline_velocity, avg(fb_speed) AS baseline_velocity_fb,
         avg(os_speed) AS baseline_velocity_os, avg(release_spin_rate) AS baseline_spin_rate,
         avg(is_hard_contact) AS baseline_hc_rate, avg(xwoba_fill) AS baseline_xwoba,
         avg(fallback_barrel) AS baseline_barrel_rate
  FROM numbered WHERE game_pitch_num <= 15 GROUP BY {partition_keys}),
windowed AS (
  SELECT *,
         {_rolling_stats_sql("velocity", "release_speed")},
         {_rolling_stats_sql("fb_velocity", "fb_speed")},
         {_rolling_stats_sql("os_velocity", "os_speed")},
         {_rolling_stats_sql("spin", "release_spin_rate")},
         stddev_samp(release_pos_x) OVER recent AS roll_relx_std,
         stddev_samp(release_pos_z) OVER recent AS roll_relz_std,
         avg(release_extension) OVER recent AS roll_ext_mean,
         stddev_samp(release_extension) OVER recent AS roll_ext_std,
         avg(pfx_x) OVER recent AS roll_pfxx_mean, avg(pfx_z) OVER recent AS roll_pfxz_mean,
         stddev_samp(pfx_x) OVER recent AS roll_pfxx_std, stddev_samp(pfx_z) OVER recent AS roll_pfxz_std,
         avg(movement_mag) OVER recent AS roll_move_mean,
         stddev_samp(plate_x) OVER recent AS roll_platex_std, stddev_samp(plate_z) OVER recent AS roll_platez_std,
         avg(in_zone) OVER recent AS roll_in_zone_rate, avg(is_hard_contact) OVER recent AS roll_hc_rate,
         avg(xwoba_fill) OVER recent AS roll_xwoba_mean, avg(is_line_drive) OVER recent AS roll_ld_rate,
         avg(is_strike) OVER recent AS roll_strike_rate, avg(effective_speed) OVER recent AS eff_level,
         count(CASE WHEN is_fb THEN 1 END) OVER recent AS recent_fastballs,
         CASE WHEN barrel_flags > 0 THEN coalesce(barrel, 0e0) ELSE fallback_barrel END AS is_barrel,
         CAST(count(*) OVER future AS INT) AS future_pitches,
         CAST(count(CASE WHEN is_fb THEN 1 END) OVER future AS INT) AS future_fastballs,
         avg(fb_speed) OVER future AS future_fb_velocity, avg(is_hard_contact) OVER future AS future_hc_rate
  FROM numbered JOIN baselines USING ({partition_keys})
  WINDOW recent AS (PARTITION BY {partition_keys} ORDER BY game_pitch_num ROWS 14 PRECEDING),
         future AS (PARTITION BY {partition_keys} ORDER BY game_pitch_num ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING)),
measured AS (
  SELECT *,
         roll_velocity_mean - baseline_velocity AS velocity_decay,
         max(roll_velocity_mean - release_speed) OVER recent AS velocity_drop_max,
         roll_fb_velocity_mean - baseline_velocity_fb AS fb_velocity_decay,
         roll_os_velocity_mean - baseline_velocity_os AS os_velocity_decay,
         roll_spin_mean - baseline_spin_rate AS spin_decay,
         roll_hc_rate - baseline_hc_rate AS hc_rate_rise,
         roll_xwoba_mean - baseline_xwoba AS xwoba_rise,
         avg(is_barrel) OVER recent AS roll_barrel_rate,
         CAST(game_pitch_num AS DOUBLE) AS pitch_count,
         eff_level - avg(CASE WHEN game_pitch_num <= 15 THEN eff_level END) OVER (PARTITION BY {partition_keys})
           AS eff_speed_decay,
         CASE WHEN future_pitches < 20 OR future_fastballs < 3 THEN NULL
              WHEN future_fb_velocity IS NULL OR baseline_velocity_fb IS NULL THEN NULL
              WHEN future_fb_velocity <= baseline_velocity_fb - 1.5e0 + 1e-9
               AND future_hc_rate >= roll_hc_rate + 0.1e0 THEN 1
              ELSE 0 END AS fatigue_label
  FROM windowed
  WINDOW recent AS (PARTITION BY {partition_keys} ORDER BY game_pitch_num ROWS 14 PRECEDING))"""


def cast_to_float_sql(columns: list[str] | tuple[str, ...]) -> str:
    """Return a select list that casts the columns to 32-bit floats."""
    return ", ".join(f"CAST({name} AS FLOAT) AS {name}" for name in columns)


DISTINCT_PITCHES = nan_to_null_sql("pitches", pitch_columns_of_type("double"))
_MEASURED = f"WITH {feature_ctes(DISTINCT_PITCHES)}"
_PER_PITCH = f"{_MEASURED}\nSELECT game_pk, pitcher, game_pitch_num"
_BASELINES = [
    f"baseline_{name}"
    for name in (
        "velocity",
        "velocity_fb",
        "velocity_os",
        "spin_rate",
        "hc_rate",
        "xwoba",
        "barrel_rate",
    )
]

PITCH_SEQUENCE = f"{_MEASURED} SELECT game_pk, pitcher, at_bat_number, pitch_number, game_pitch_num FROM numbered"

PITCH_FLAGS = f"""{_MEASURED}
SELECT game_pk, pitcher, at_bat_number, pitch_number, CAST(year(game_date) AS INT) AS game_year, is_fb,
       is_hard_contact, fallback_barrel, is_line_drive, is_strike, in_zone, movement_mag, xwoba_fill
FROM numbered"""

APPEARANCE_HEADER = f"""{_MEASURED}
SELECT game_pk, pitcher, player_name, game_date, total_pitches,
       total_pitches >= 15 AS long_enough, total_pitches >= 40 AS reaches_late_game
FROM numbered WHERE game_pitch_num = 1"""

APPEARANCE_BASELINES = f"{_MEASURED} SELECT * FROM baselines"

VELOCITY_FEATURES = f"""{_PER_PITCH},
       roll_velocity_mean, roll_velocity_std, roll_velocity_slope, velocity_decay, velocity_drop_max
FROM measured"""

PITCH_CLASS_FEATURES = f"""{_PER_PITCH},
       roll_fb_velocity_mean, roll_fb_velocity_std, roll_fb_velocity_slope, fb_velocity_decay,
       roll_os_velocity_mean, roll_os_velocity_std, roll_os_velocity_slope, os_velocity_decay
FROM measured"""

SPIN_FEATURES = f"{_PER_PITCH}, roll_spin_mean, roll_spin_std, roll_spin_slope, spin_decay FROM measured"

RELEASE_MOVEMENT_FEATURES = f"""{_PER_PITCH}, roll_relx_std, roll_relz_std, roll_ext_mean, roll_ext_std,
       roll_pfxx_mean, roll_pfxz_mean, roll_pfxx_std, roll_pfxz_std, roll_move_mean
FROM measured"""

LOCATION_FEATURES = (
    f"{_PER_PITCH}, roll_platex_std, roll_platez_std, roll_in_zone_rate FROM measured"
)

CONTACT_FEATURES = f"""{_PER_PITCH},
       is_barrel, roll_hc_rate, hc_rate_rise, roll_xwoba_mean, xwoba_rise, roll_barrel_rate, roll_ld_rate
FROM measured"""

WORKLOAD_FEATURES = (
    f"{_PER_PITCH}, pitch_count, roll_strike_rate, eff_speed_decay FROM measured"
)

FEATURE_SET = f"{_PER_PITCH}, {', '.join([*_BASELINES, *FEATURES])} FROM measured"

FORWARD_WINDOW = f"{_PER_PITCH}, future_pitches, future_fastballs, future_fb_velocity, future_hc_rate FROM measured"

FATIGUE_LABELS = f"{_PER_PITCH}, fatigue_label FROM measured"

BUILD_FEATURE_TABLE = f"""{_MEASURED}
SELECT {", ".join(cast_to_float_sql([name]) if dtype == "double" else name for name, dtype in PITCH_COLUMNS.items())},
       game_pitch_num, {cast_to_float_sql(_BASELINES)}, is_fb,
       {cast_to_float_sql(["movement_mag", "is_hard_contact", "xwoba_fill", "is_barrel", "is_line_drive", "is_strike"])},
       {cast_to_float_sql(FEATURES)}, fatigue_label
FROM measured WHERE total_pitches >= 15 AND fatigue_label IS NOT NULL"""

LABEL_DISTRIBUTION = f"""{_MEASURED},
as_soft AS (
  SELECT fatigue_label, future_fb_velocity <= baseline_velocity_fb - 1.5e0 + 1e-9 AS slower,
         avg(coalesce(is_hard_contact, 0e0)) OVER (game ROWS 14 PRECEDING) AS current_rate,
         avg(coalesce(is_hard_contact, 0e0)) OVER (game ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) AS future_rate
  FROM measured WINDOW game AS (PARTITION BY game_pk, pitcher ORDER BY game_pitch_num)),
both_policies AS (
  SELECT 'skip' AS null_policy, fatigue_label AS label FROM as_soft WHERE fatigue_label IS NOT NULL
  UNION ALL
  SELECT 'zero', CAST(slower AND future_rate >= current_rate + 0.1e0 AS INT)
  FROM as_soft WHERE fatigue_label IS NOT NULL)
SELECT null_policy, fatigue_label, count(*) FILTER (label = fatigue_label) AS n_rows,
       round_even(10000 * count(*) FILTER (label = fatigue_label) / nullif(count(label), 0), 0) / 1e4 AS share
FROM (VALUES ('skip', 0), ('skip', 1), ('zero', 0), ('zero', 1)) AS classes(null_policy, fatigue_label)
LEFT JOIN both_policies USING (null_policy)
GROUP BY ALL"""

_EVIDENCE_BY_HORIZON = " UNION ALL ".join(
    f"""
  SELECT {horizon} AS horizon, game_pk, pitcher, baseline_velocity_fb, roll_hc_rate,
         count(*) OVER future AS n_next, count(CASE WHEN is_fb THEN 1 END) OVER future AS n_fastballs,
         avg(fb_speed) OVER future AS next_speed, avg(is_hard_contact) OVER future AS next_rate
  FROM windowed
  WINDOW future AS (
    PARTITION BY game_pk, pitcher ORDER BY game_pitch_num ROWS BETWEEN 1 FOLLOWING AND {horizon} FOLLOWING)"""
    for horizon in (10, 20, 30)
)

LABEL_THRESHOLD_SWEEP = f"""{_MEASURED},
evidence AS (
  SELECT * FROM ({_EVIDENCE_BY_HORIZON})
  WHERE n_next = horizon AND n_fastballs >= 3 AND next_speed IS NOT NULL AND baseline_velocity_fb IS NOT NULL),
grid AS (
  SELECT *, unnest([0.05e0, 0.1e0, 0.15e0]) AS contact_rise
  FROM (SELECT *, unnest([1e0, 1.5e0, 2e0]) AS speed_drop FROM (SELECT unnest([10, 20, 30]) AS horizon))),
labelled AS (
  SELECT *, next_speed <= baseline_velocity_fb - speed_drop + 1e-9 AND next_rate >= roll_hc_rate + contact_rise AS tired
  FROM grid LEFT JOIN evidence USING (horizon))
SELECT horizon, speed_drop, contact_rise, count(game_pk) AS n_labelled, count(*) FILTER (tired) AS n_positive,
       count(DISTINCT (game_pk, pitcher)) FILTER (tired) AS n_appearances,
       count(*) FILTER (tired) / nullif(count(game_pk), 0) AS positive_rate
FROM labelled GROUP BY ALL"""

_DECAY_BY_LENGTH = " UNION ALL ".join(f"""
  SELECT {window_length} AS window_length, fatigue_label,
         avg(fb_speed) OVER (PARTITION BY game_pk, pitcher ORDER BY game_pitch_num ROWS {window_length - 1} PRECEDING)
           - baseline_velocity_fb AS decay
  FROM measured""" for window_length in (5, 10, 15, 30))

WINDOW_LENGTH_SWEEP = f"""{_MEASURED}
SELECT window_length, fatigue_label, count(*) AS n_rows, avg(decay) AS mean_decay, stddev_samp(decay) AS std_decay
FROM ({_DECAY_BY_LENGTH})
WHERE decay IS NOT NULL AND fatigue_label IS NOT NULL GROUP BY ALL"""

ROW_FUNNEL = f"""{_MEASURED}
SELECT (SELECT count(*) FROM pitches) AS raw_rows,
       (SELECT count(*) FROM ({DISTINCT_PITCHES})) AS distinct_pitches,
       count(*) AS with_pitcher,
       count(DISTINCT (game_pk, pitcher)) AS appearances,
       count(DISTINCT (game_pk, pitcher)) FILTER (total_pitches >= 15) AS kept_appearances,
       count(*) FILTER (total_pitches >= 15) AS kept_pitches,
       count(fatigue_label) AS labelled_pitches,
       count(*) FILTER (fatigue_label = 1) AS positive_pitches
FROM measured"""

FATIGUE_BY_PITCH_COUNT = f"""{_MEASURED}
SELECT CAST(year(game_date) AS INT) AS game_year, game_pitch_num, count(*) AS n_pitches,
       count(fatigue_label) AS n_labelled, avg(fb_velocity_decay) AS mean_fb_decay,
       avg(spin_decay) AS mean_spin_decay, avg(fatigue_label) AS positive_rate
FROM measured WHERE total_pitches >= 15 GROUP BY ALL"""

FASTBALL_LOSS_RANKING = f"""WITH {feature_ctes(f"{DISTINCT_PITCHES} WHERE year(game_date) = 2024")},
losses AS (
  SELECT game_pk, pitcher, max(player_name) FILTER (game_pitch_num = 1) AS player_name, count(*) AS total_pitches,
         avg(fb_velocity_decay) FILTER (game_pitch_num >= 40) AS mean_late_decay
  FROM measured GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY round(mean_late_decay, 9), game_pk, pitcher) AS INT) AS place, *
FROM losses WHERE mean_late_decay IS NOT NULL QUALIFY place <= 20"""

EVENT_DRIFT_FEATURES = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value NULLS LAST) AS seq
  FROM (SELECT DISTINCT user_id, ts, event_id, CASE WHEN isfinite(value) THEN value END AS value
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)),
windowed AS (
  SELECT user_id, seq, event_id, avg(value) OVER recent AS roll_mean, stddev_samp(value) OVER recent AS roll_std,
         CASE WHEN count(value) OVER recent >= 2 THEN regr_slope(value, seq) OVER recent END AS roll_slope,
         avg(CASE WHEN seq <= 15 THEN value END) OVER (PARTITION BY user_id) AS baseline
  FROM numbered WINDOW recent AS (PARTITION BY user_id ORDER BY seq ROWS 14 PRECEDING))
SELECT *, roll_mean - baseline AS drift FROM windowed"""
