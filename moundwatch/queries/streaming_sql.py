"""DuckDB SQL reference implementations that compute the streaming queries' final results over the full input."""

from moundwatch.queries.evaluation_sql import SCORE_LOG
from moundwatch.queries.features_sql import feature_ctes, nan_to_null_sql
from moundwatch.queries.ingest_sql import CORRECTED_PITCHES, PARSED_LINES
from moundwatch.queries.scoring_sql import scoring_ctes
from moundwatch.schema import FEED_COLUMNS

_KEY = "game_pk, pitcher, at_bat_number, pitch_number"
_FEED = nan_to_null_sql(
    "pitch_feed", [name for name, dtype in FEED_COLUMNS.items() if dtype == "double"]
)
_MEASURED = f"WITH {feature_ctes(_FEED)}"

STREAM_LAND_PITCHES = f"{_FEED} WHERE pitcher IS NOT NULL"

STREAM_APPEARANCE_STATUS = f"""{_MEASURED}
SELECT game_pk, pitcher, count(*) AS total_pitches, min(thrown_at) AS first_thrown_at, max(thrown_at) AS last_thrown_at,
       avg(fb_speed) FILTER (game_pitch_num <= 15) AS baseline_velocity_fb,
       avg(fb_speed) FILTER (numbered.total_pitches - game_pitch_num < 15) AS recent_velocity_fb,
       count(*) FILTER (launch_speed >= 95) AS hard_contacts
FROM numbered GROUP BY game_pk, pitcher"""

STREAM_FATIGUE_SCORES = f"""
WITH RECURSIVE {feature_ctes(f"SELECT * REPLACE (CAST(NULL AS DOUBLE) AS barrel) FROM ({_FEED})")},
{scoring_ctes("FROM measured WHERE total_pitches >= 15", "boosted")}
SELECT {_KEY}, game_pitch_num, fatigue_proba, CAST(fatigue_proba >= 0.5 AS INT) AS fatigued FROM scored"""

STREAM_FIRST_ALERT = f"""{_MEASURED}
SELECT game_pk, pitcher, game_pitch_num, thrown_at, baseline_velocity_fb, roll_fb_velocity_mean FROM measured
WHERE game_pitch_num > 15 AND recent_fastballs >= 3 AND roll_fb_velocity_mean <= baseline_velocity_fb - 1.5e0 + 1e-9
QUALIFY row_number() OVER (PARTITION BY game_pk, pitcher ORDER BY game_pitch_num) = 1"""

STREAM_DELAYED_LABELS = f"""{_MEASURED}
SELECT {_KEY}, game_pitch_num, fatigue_label,
       max(received_at) OVER (PARTITION BY game_pk, pitcher ORDER BY game_pitch_num
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 20 FOLLOWING) AS known_at
FROM measured QUALIFY fatigue_label IS NOT NULL"""

STREAM_FEED_LATENESS = f"""
SELECT date_trunc('hour', thrown_at) AS hour_start, count(*) AS n_pitches, count(DISTINCT game_pk) AS n_games,
       count(*) FILTER (delay > 60) AS n_late, count(*) - count(release_speed) AS n_untracked,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(thrown_at)) / 1e6 AS delay FROM ({_FEED})) GROUP BY ALL"""

STREAM_ROLLING_FEATURES = f"""
WITH gathered AS (
  SELECT {_KEY}, received_at,
         list({{'received': received_at, 'speed': release_speed, 'spin': release_spin_rate}})
           OVER (PARTITION BY game_pk, pitcher ORDER BY at_bat_number, pitch_number) AS so_far
  FROM ({STREAM_LAND_PITCHES})),
histories AS (SELECT {_KEY}, list_filter(so_far, lambda pitch: pitch.received <= received_at) AS seen FROM gathered),
spread AS (
  SELECT {_KEY}, unnest(seen, recursive := true), generate_subscripts(seen, 1) AS place, len(seen) - 15 AS forgotten
  FROM histories)
SELECT {_KEY}, CAST(count(*) AS INT) AS pitches_seen,
       avg(speed) FILTER (place > forgotten) AS roll_velocity_mean,
       stddev_samp(speed) FILTER (place > forgotten) AS roll_velocity_std,
       CASE WHEN count(speed) FILTER (place > forgotten) >= 2
            THEN regr_slope(speed, place) FILTER (place > forgotten) END AS roll_velocity_slope,
       roll_velocity_mean - avg(speed) FILTER (place <= 15) AS velocity_decay,
       avg(spin) FILTER (place > forgotten) AS roll_spin_mean
FROM spread GROUP BY {_KEY}"""

STREAM_EXTRACT_INGEST = f"WITH {PARSED_LINES} SELECT * FROM combined"

STREAM_REVISION_UPSERT = f"""WITH {CORRECTED_PITCHES}
SELECT {_KEY}, pitch_type, launch_speed, barrel, estimated_woba_using_speedangle, n_revisions, last_revised_at
FROM corrected WHERE n_revisions > 0"""

STREAM_MODEL_MONITOR = f"""{SCORE_LOG}
SELECT model, CAST(date_trunc('month', game_date) AS DATE) AS month_start, count(*) AS n_rows,
       count(*) - count(score) AS n_unscored, count(*) FILTER (score >= 0.5) AS n_alerts,
       count(*) FILTER (score >= 0.5 AND label = 1) AS tp, count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
       count(*) FILTER (score < 0.5 AND label = 1) AS fn, count(*) FILTER (score < 0.5 AND label = 0) AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_1
FROM logged GROUP BY model, month_start"""

_FASTBALL_SPEED = "CASE WHEN pitch_type IN ('FF', 'SI', 'FC') THEN release_speed END"

STREAM_SPEED_CHANGE_POINTS = f"""
WITH RECURSIVE arrivals AS (
  SELECT {_KEY}, {_FASTBALL_SPEED} AS speed, row_number() OVER arriving AS place,
         epoch_us(received_at) - lag(epoch_us(received_at)) OVER arriving > 21600000000 AS after_gap
  FROM ({_FEED}) WHERE pitcher IS NOT NULL
  WINDOW arriving AS (PARTITION BY game_pk, pitcher ORDER BY received_at, at_bat_number, pitch_number)),
sequences AS (
  SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY game_pk, pitcher ORDER BY place) AS run FROM arrivals),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY game_pk, pitcher, run ORDER BY place) AS INT) AS pitches_seen
  FROM sequences),
baselines AS (
  SELECT game_pk, pitcher, run, avg(speed) AS baseline_velocity_fb FROM numbered
  WHERE pitches_seen <= 15 AND speed IS NOT NULL GROUP BY ALL),
tested AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY game_pk, pitcher, run ORDER BY place) AS step
  FROM numbered JOIN baselines USING (game_pk, pitcher, run) WHERE pitches_seen > 15 AND speed IS NOT NULL),
sums(game_pk, pitcher, run, step, cusum) AS (
  SELECT game_pk, pitcher, run, CAST(0 AS BIGINT), 0e0 FROM baselines
  UNION ALL
  SELECT game_pk, pitcher, run, step,
         greatest(0e0, if(cusum >= 4.5e0 - 1e-9, 0e0, cusum) + baseline_velocity_fb - speed - 0.75e0)
  FROM (SELECT * REPLACE (step + 1 AS step) FROM sums) JOIN tested USING (game_pk, pitcher, run, step))
SELECT {_KEY}, pitches_seen, baseline_velocity_fb, cusum, cusum >= 4.5e0 - 1e-9 AS change_point
FROM tested JOIN sums USING (game_pk, pitcher, run, step)"""

STREAM_PLAY_SPELLS = f"""
WITH paused AS (
  SELECT game_pk, pitcher, thrown_at, {_FASTBALL_SPEED} AS speed,
         epoch_us(thrown_at) - lag(epoch_us(thrown_at)) OVER (PARTITION BY game_pk, pitcher ORDER BY thrown_at) AS pause
  FROM ({_FEED}) WHERE pitcher IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (pause > 120000000) OVER (PARTITION BY game_pk, pitcher ORDER BY thrown_at) AS spell
  FROM paused)
SELECT game_pk, pitcher, min(thrown_at) AS spell_start, max(thrown_at) AS spell_end, count(*) AS n_pitches,
       avg(speed) AS mean_fb_velocity, max(pause) FILTER (pause > 120000000) / 1e6 AS rest_seconds
FROM numbered GROUP BY game_pk, pitcher, spell"""
