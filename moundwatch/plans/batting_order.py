"""How starters and relievers fade as they meet the same batters again: a study written as an analyst would, in SQL."""

from pyspark.sql import DataFrame

from moundwatch.features.sql_functions import register_pitches
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings

# Pitches are summed by at-bat first, in the partitions that their features were computed in.
_TIMES_THROUGH_ORDER_SQL = """
WITH at_bats AS (
  SELECT game_pk, pitcher, batter, at_bat_number, game_year(game_date) AS game_year, count(*) AS n_pitches,
         sum(is_hard_contact(launch_speed)) AS n_hard, count(is_hard_contact(launch_speed)) AS n_contacts,
         sum(fb_velocity_decay) AS decay, count(fb_velocity_decay) AS n_decays,
         sum(fatigue_label) AS n_positive, count(fatigue_label) AS n_labelled
  FROM batting_order_features
  GROUP BY game_pk, pitcher, batter, at_bat_number, game_date),
meetings AS (
  SELECT *, if(batter IS NULL, 0, dense_rank() OVER (PARTITION BY game_pk, pitcher, batter ORDER BY at_bat_number))
              AS times_faced
  FROM at_bats),
starters AS (
  SELECT DISTINCT game_pk, min(struct(at_bat_number, pitch_number, pitcher)).pitcher AS pitcher, 'starter' AS role
  FROM {pitches}
  WHERE pitcher IS NOT NULL AND inning_topbot IN ('Top', 'Bot')
  GROUP BY game_pk, inning_topbot)
SELECT game_year, coalesce(role, 'reliever') AS pitcher_role, times_faced, sum(n_pitches) AS n_pitches,
       count(DISTINCT game_pk, pitcher) AS n_appearances, sum(n_labelled) AS n_labelled,
       try_divide(sum(n_hard), sum(n_contacts)) AS hc_rate, try_divide(sum(decay), sum(n_decays)) AS mean_fb_decay,
       try_divide(sum(n_positive), sum(n_labelled)) AS positive_rate
FROM meetings LEFT JOIN starters USING (game_pk, pitcher)
GROUP BY ALL
"""


def times_through_order(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Hard contact, fastball decay and fatigue rate by year, role, and how often the pitcher has faced the batter.

    A starter throws a team's first pitch of the game. `times_faced` includes the current at-bat, and is 0 where the
    batter is unknown.
    """
    register_pitches(pitches, "batting_order", settings)
    return pitches.sparkSession.sql(_TIMES_THROUGH_ORDER_SQL, pitches=pitches)
