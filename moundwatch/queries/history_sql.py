"""The results of the queries across the stored history, stated in DuckDB SQL."""

from moundwatch.plans.outings import ARM_BASELINES
from moundwatch.queries.features_sql import (
    DISTINCT_PITCHES,
    feature_ctes,
    nan_to_null_sql,
)
from moundwatch.queries.ingest_sql import CORRECTED_PITCHES
from moundwatch.schema import PITCH_COLUMNS, REVISABLE_COLUMNS

_COLUMNS = ", ".join(PITCH_COLUMNS)
_KEY = "game_pk, pitcher, at_bat_number, pitch_number"
_SHORT_NAMES = dict(
    zip(
        REVISABLE_COLUMNS,
        ("pitch_type", "launch_speed", "barrel", "xwoba"),
        strict=True,
    )
)
_OLD_AND_NEW = ",\n       ".join(
    f"coalesce(last_value(r.{name} IGNORE NULLS) OVER {frame}, p.{name}) AS {age}_{short}"
    for name, short in _SHORT_NAMES.items()
    for age, frame in (("old", "earlier"), ("new", "versions"))
)

REVISION_AUDIT_TRAIL = f"""
SELECT revision_id, {_KEY}, CAST(row_number() OVER versions AS INT) AS version_no, revised_at,
       lead(revised_at) OVER versions AS superseded_at, p.game_date IS NOT NULL AS matched,
       {_OLD_AND_NEW},
       {" OR ".join(f"old_{short} IS DISTINCT FROM new_{short}" for short in _SHORT_NAMES.values())} AS changed
FROM ({nan_to_null_sql("pitch_revisions", list(REVISABLE_COLUMNS[1:]))}) r LEFT JOIN ({DISTINCT_PITCHES}) p USING ({_KEY})
WINDOW versions AS (PARTITION BY {_KEY} ORDER BY revised_at, revision_id),
       earlier AS (PARTITION BY {_KEY} ORDER BY revised_at, revision_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

PITCH_TABLE_DIFF = f"""
WITH {CORRECTED_PITCHES},
versions AS (
  SELECT {_COLUMNS}, false AS is_new FROM ({DISTINCT_PITCHES.replace("SELECT DISTINCT", "SELECT")})
  UNION ALL
  SELECT {_COLUMNS}, true FROM corrected),
counted AS (SELECT count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new, {_COLUMNS}
            FROM versions GROUP BY ALL)
SELECT CASE WHEN n_new > n_old THEN 'added' ELSE 'removed' END AS change_type, * FROM counted WHERE n_old != n_new"""

PITCHER_CALENDAR_WORKLOAD = f"""
WITH days AS (
  SELECT pitcher, game_date, count(*) AS n_pitches, count(DISTINCT game_pk) AS n_games
  FROM ({DISTINCT_PITCHES}) WHERE pitcher IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT today.*, today.game_date - earlier.game_date AS age, earlier.n_pitches AS thrown
  FROM days today JOIN days earlier ON today.pitcher = earlier.pitcher AND earlier.game_date <= today.game_date)
SELECT pitcher, game_date, n_pitches, n_games,
       CAST(sum(thrown) FILTER (age < 7) AS BIGINT) AS pitches_7d,
       CAST(sum(thrown) FILTER (age < 28) AS BIGINT) AS pitches_28d,
       CAST(count(*) FILTER (age < 7) AS INT) AS days_7d, CAST(count(*) FILTER (age < 28) AS INT) AS days_28d,
       CAST(min(age) FILTER (age > 0) - 1 AS INT) AS rest_days
FROM pairs GROUP BY ALL"""

_OUTINGS = f"""{feature_ctes(DISTINCT_PITCHES)},
outings AS (
  SELECT game_pk, pitcher, arg_min(game_date, game_pitch_num) AS game_date, total_pitches, {", ".join(ARM_BASELINES)},
         max(fb_velocity_decay) FILTER (game_pitch_num = total_pitches) AS final_fb_decay
  FROM measured GROUP BY ALL)"""

PREGAME_READINESS = f"""WITH {_OUTINGS},
pairs AS (
  SELECT own.*, earlier, own.game_date - earlier.game_date AS age
  FROM outings own LEFT JOIN outings earlier ON own.pitcher = earlier.pitcher AND earlier.game_date < own.game_date),
summed AS (
  SELECT game_pk, pitcher, game_date, baseline_velocity_fb,
         avg(earlier.baseline_velocity_fb) FILTER (age <= 28) AS usual_velocity_fb,
         CAST(coalesce(sum(earlier.total_pitches) FILTER (age <= 7), 0) AS BIGINT) AS prior_pitches_7d,
         CAST(coalesce(sum(earlier.total_pitches) FILTER (age <= 28), 0) AS BIGINT) AS prior_pitches_28d,
         first(earlier ORDER BY age, earlier.game_pk DESC) AS previous, CAST(min(age) - 1 AS INT) AS rest_days
  FROM pairs GROUP BY ALL)
SELECT game_pk, pitcher, game_date, baseline_velocity_fb, usual_velocity_fb,
       round(usual_velocity_fb - baseline_velocity_fb, 9) >= 1.5e0 AS starts_slow, prior_pitches_7d, prior_pitches_28d,
       4e0 * prior_pitches_7d / nullif(prior_pitches_28d, 0) AS load_ratio, previous.game_pk AS previous_game_pk,
       rest_days, previous.total_pitches AS previous_pitches, previous.final_fb_decay AS previous_fb_decay
FROM summed"""

_OWN_OR_BORROWED = ",\n       ".join(
    f"""coalesce(any_value({name}), arg_min(lender.{name}, remoteness)) AS {name},
       arg_min(lender.game_date, remoteness) FILTER ({name} IS NULL AND lender.{name} IS NOT NULL) AS {name}_from"""
    for name in ARM_BASELINES
)

BORROWED_BASELINES = f"""WITH {_OUTINGS},
days AS (SELECT pitcher, game_date, avg(COLUMNS('baseline_.*')) FROM outings GROUP BY ALL),
pairs AS (
  SELECT own.*, lender, abs(lender.game_date - own.game_date + 0.25e0) AS remoteness
  FROM outings own JOIN days lender ON own.pitcher = lender.pitcher AND abs(lender.game_date - own.game_date) <= 28)
SELECT game_pk, pitcher, game_date,
       {_OWN_OR_BORROWED}
FROM pairs GROUP BY ALL"""

# With true counts where the query has estimates.
EXACT_TEAM_PITCH_TOTALS = f"""
SELECT CAST(grouping(game_year, team, pitch_type) AS INT) AS total_level, game_year, team, pitch_type,
       count(*) AS n_pitches, avg(release_speed) AS mean_speed, avg(release_spin_rate) AS mean_spin,
       avg(CAST(launch_speed >= 95 AS DOUBLE)) AS hc_rate, count(DISTINCT pitcher) AS n_pitchers,
       count(DISTINCT (game_pk, pitcher)) FILTER (pitcher IS NOT NULL) AS n_appearances
FROM (SELECT *, CAST(year(game_date) AS INT) AS game_year,
             CASE inning_topbot WHEN 'Top' THEN home_team WHEN 'Bot' THEN away_team END AS team
      FROM ({DISTINCT_PITCHES}))
GROUP BY CUBE (game_year, team, pitch_type) HAVING count(*) > 0"""

_APPEARANCE_TIMES = """
times AS (
  SELECT game_pk, pitcher, min(thrown_at) AS first_thrown_at, max(thrown_at) AS last_thrown_at
  FROM pitch_feed WHERE pitcher IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT own.*, other.game_pk AS other_game, other.pitcher AS other_pitcher,
         greatest(own.first_thrown_at, other.first_thrown_at) AS together_from,
         least(own.last_thrown_at, other.last_thrown_at) AS together_until,
         (epoch_us(together_until) - epoch_us(together_from)) / 1e6 AS overlap_seconds,
         own.game_pk != other.game_pk OR own.pitcher != other.pitcher AS is_other
  FROM times own JOIN times other
    ON own.first_thrown_at <= other.last_thrown_at AND other.first_thrown_at <= own.last_thrown_at)"""

CONCURRENT_APPEARANCES = f"""WITH {_APPEARANCE_TIMES},
depths AS (
  SELECT together_from, count(*) AS depth
  FROM (SELECT DISTINCT together_from FROM pairs) JOIN times ON together_from BETWEEN first_thrown_at AND last_thrown_at
  GROUP BY ALL)
SELECT game_pk, pitcher, first_thrown_at, last_thrown_at, count(*) - 1 AS n_overlapping,
       count(DISTINCT other_game) - 1 AS n_other_games,
       coalesce(sum(overlap_seconds) FILTER (is_other), 0) AS overlap_seconds, max(depth) AS peak_concurrent
FROM pairs JOIN depths USING (together_from) GROUP BY ALL"""

PITCHING_DUELS = f"""WITH {_APPEARANCE_TIMES}
SELECT game_pk, pitcher, other_pitcher, together_from, together_until, overlap_seconds
FROM pairs WHERE game_pk = other_game AND pitcher < other_pitcher"""

SQL_TIMES_THROUGH_ORDER = f"""WITH {feature_ctes(DISTINCT_PITCHES)},
placed AS (
  SELECT *, inning_topbot IN ('Top', 'Bot') AND 1 = row_number() OVER (
              PARTITION BY game_pk, inning_topbot ORDER BY at_bat_number, pitch_number, pitcher) AS opens,
         count(DISTINCT at_bat_number) FILTER (batter IS NOT NULL) OVER (
              PARTITION BY game_pk, pitcher, batter ORDER BY at_bat_number) AS meeting
  FROM measured),
cast_list AS (SELECT *, bool_or(opens) OVER (PARTITION BY game_pk, pitcher) AS starts FROM placed)
SELECT CAST(year(game_date) AS INT) AS game_year, CASE WHEN starts THEN 'starter' ELSE 'reliever' END AS pitcher_role,
       CAST(meeting AS INT) AS times_faced, count(*) AS n_pitches, count(DISTINCT (game_pk, pitcher)) AS n_appearances,
       count(fatigue_label) AS n_labelled, avg(is_hard_contact) AS hc_rate, avg(fb_velocity_decay) AS mean_fb_decay,
       avg(fatigue_label) AS positive_rate
FROM cast_list GROUP BY ALL"""
