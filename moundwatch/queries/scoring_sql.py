"""DuckDB SQL reference implementations of the scoring queries."""

from moundwatch.queries.evaluation_sql import ranking_metrics_sql
from moundwatch.queries.features_sql import (
    APPEARANCE_HEADER,
    DISTINCT_PITCHES,
    feature_ctes,
)
from moundwatch.queries.ingest_sql import CORRECTED_PITCHES
from moundwatch.queries.matrix_sql import (
    BY_FEATURE,
    MATRIX_STEPS,
    ROW_KEY,
    WIDE_ROWS,
    render_per_feature,
    imputed_feature_ctes,
)


def scoring_ctes(source_sql: str, *model_names: str) -> str:
    """Build recursive CTEs ending in `scored`, which has one row per input feature row and model."""
    return f"""
inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({source_sql})),
asked AS (SELECT row_id, unnest({list(model_names)}) AS model FROM inputs),
cells AS MATERIALIZED (SELECT row_id, feature, value FROM inputs {BY_FEATURE}),
walk(row_id, model, tree, node) AS (
  SELECT row_id, model, tree, CAST(1 AS BIGINT)
  FROM asked JOIN (SELECT DISTINCT model, tree FROM tree_nodes) USING (model)
  UNION ALL
  SELECT row_id, model, tree, 2 * walk.node + CASE WHEN value >= node_value THEN 1 ELSE 0 END
  FROM walk JOIN tree_nodes USING (model, tree, node) LEFT JOIN cells USING (row_id, feature)
  WHERE tree_nodes.feature IS NOT NULL),
tree_sums AS (
  SELECT row_id, model, coalesce(sum(node_value) FILTER (feature IS NULL), 0) AS yields,
         count(*) FILTER (walk.node = 1) AS n_trees
  FROM walk LEFT JOIN tree_nodes USING (model, tree, node) GROUP BY ALL),
linear_sums AS (
  SELECT row_id, coalesce((SELECT weight FROM linear_terms WHERE feature = 'intercept'), 0)
                 + coalesce(sum(weight * (value - center) / nullif(spread, 0)), 0) AS log_odds
  FROM cells LEFT JOIN linear_terms USING (feature) GROUP BY row_id),
scored AS (
  SELECT inputs.*, model,
         CASE model WHEN 'logistic' THEN 1 / (1 + exp(-log_odds))
                    WHEN 'boosted' THEN 1 / (1 + exp(-coalesce(yields, 0)))
                    ELSE yields / n_trees END AS fatigue_proba
  FROM inputs JOIN asked USING (row_id) JOIN linear_sums USING (row_id) LEFT JOIN tree_sums USING (row_id, model))"""


def fill_with_medians_sql(relation: str, partition_clause: str) -> str:
    """Build a query that imputes each null feature value with the median of its window partition."""
    imputed_columns = render_per_feature("coalesce({0}, median({0}) OVER scope) AS {0}")
    return f"SELECT * REPLACE ({imputed_columns}) FROM {relation} WINDOW scope AS ({partition_clause})"


_ALL_MODELS = ("logistic", "forest", "boosted")
_LATE_GAME = """count(*) AS total_pitches, avg(fatigue_proba) FILTER (game_pitch_num >= 40) AS mean_late_fatigue,
             max(fatigue_proba) AS max_fatigue_proba"""
_MOST_FATIGUED_FIRST = "ORDER BY round(mean_late_fatigue, 9) DESC, game_pk, pitcher"

PREDICT_BATCH = f"""WITH RECURSIVE {WIDE_ROWS}, {scoring_ctes(fill_with_medians_sql("wide", ""), "boosted")}
SELECT {ROW_KEY}, fatigue_proba, CAST(fatigue_proba >= 0.5 AS INT) AS fatigued FROM scored"""

SCORE_SAVED_MODELS = f"""WITH RECURSIVE {WIDE_ROWS}, {scoring_ctes("FROM wide", *_ALL_MODELS)}
SELECT model, {ROW_KEY}, fatigue_proba FROM scored"""

EVALUATE_SAVED_MODELS = f"""
WITH RECURSIVE {WIDE_ROWS}, {scoring_ctes("FROM filled WHERE game_year >= 2024", *_ALL_MODELS)},
usable AS (
  SELECT model, game_year, round(fatigue_proba, 9) AS score, fatigue_label AS label FROM scored WHERE score IS NOT NULL)
SELECT model, game_year, n_rows, n_positive, roc_auc, pr_auc,
       coalesce(n_hits / nullif(n_flagged, 0), 0) AS precision_1,
       coalesce(n_hits / nullif(n_positive, 0), 0) AS recall_1
FROM ({ranking_metrics_sql("usable", "model, game_year")})"""

PROMOTE_DEFAULT_MODEL = f"""
WITH RECURSIVE {MATRIX_STEPS}, {scoring_ctes("FROM matrix WHERE subset != 'fit'", *_ALL_MODELS)},
usable AS MATERIALIZED (
  SELECT model, subset, row_id, round(fatigue_proba, 9) AS score, fatigue_label AS label
  FROM scored WHERE score IS NOT NULL),
figures AS ({ranking_metrics_sql("usable", "model, subset")}),
points AS (
  SELECT model, score, avg(label) OVER falling AS p,
         coalesce(sum(label) OVER falling / nullif(sum(label) OVER (PARTITION BY model), 0), 0) AS r
  FROM usable WHERE subset = 'validation' WINDOW falling AS (PARTITION BY model ORDER BY score DESC)),
tuned AS (
  SELECT model, coalesce(first(score ORDER BY 2 * p * r / (p + r + 1e-9) DESC, score), 0.5e0) AS threshold
  FROM (SELECT unnest({list(_ALL_MODELS)}) AS model) LEFT JOIN points USING (model) GROUP BY model),
alerts AS (SELECT model, row_id FROM usable JOIN tuned USING (model) WHERE subset = 'test' AND score >= threshold),
compared AS (
  SELECT model, count(row_id) AS n_alerts,
         count(row_id) FILTER (row_id IN (SELECT row_id FROM alerts WHERE model = 'boosted')) AS n_shared
  FROM tuned LEFT JOIN alerts USING (model) GROUP BY model)
SELECT model, row_number() OVER (ORDER BY round(tuning.pr_auc, 9) DESC NULLS LAST, model) = 1 AS is_default,
       tuning.pr_auc AS validation_pr_auc, threshold, test.roc_auc AS test_roc_auc, test.pr_auc AS test_pr_auc,
       n_alerts - n_shared AS alerts_gained,
       (SELECT n_alerts FROM compared WHERE model = 'boosted') - n_shared AS alerts_lost
FROM tuned JOIN compared USING (model)
LEFT JOIN (FROM figures WHERE subset = 'validation') AS tuning USING (model)
LEFT JOIN (FROM figures WHERE subset = 'test') AS test USING (model)"""

APPEARANCE_LOOKUP = f"""
SELECT request_id, game_pk, pitcher,
       CASE WHEN game_pk IS NULL OR pitcher IS NULL THEN 'incomplete'
            WHEN header.total_pitches IS NULL THEN 'not_found' ELSE 'found' END AS status,
       coalesce(header.total_pitches, 0) AS total_pitches, player_name, game_date
FROM profile_requests LEFT JOIN ({APPEARANCE_HEADER}) AS header USING (game_pk, pitcher)"""

APPEARANCE_PROFILE = f"""
WITH RECURSIVE {feature_ctes(f"{DISTINCT_PITCHES} SEMI JOIN profile_requests USING (game_pk, pitcher)")},
{scoring_ctes(fill_with_medians_sql("measured", "PARTITION BY game_pk, pitcher"), *_ALL_MODELS)}
SELECT request_id, model, {ROW_KEY}, opening.player_name, opening.game_date, own.pitch_type, own.release_speed,
       own.release_spin_rate, own.baseline_velocity, own.baseline_spin_rate, own.roll_velocity_mean,
       own.velocity_decay, own.roll_hc_rate, fatigue_proba
FROM (SELECT * REPLACE (coalesce(model, 'boosted') AS model) FROM profile_requests)
JOIN scored USING (model, game_pk, pitcher)
JOIN measured AS own USING ({ROW_KEY})
JOIN (SELECT game_pk, pitcher, player_name, game_date FROM numbered WHERE game_pitch_num = 1) AS opening
  USING (game_pk, pitcher)"""


def _ranking(pitches: str) -> str:
    return f"""
WITH RECURSIVE {feature_ctes(f"{pitches} WHERE year(game_date) = 2024")},
{scoring_ctes(fill_with_medians_sql("measured", "PARTITION BY game_pk, pitcher"), "boosted")}
SELECT row_number() OVER ({_MOST_FATIGUED_FIRST}) AS place, *
FROM (SELECT pitcher, max(player_name) FILTER (game_pitch_num = 1) AS player_name, game_pk,
             max(game_date) FILTER (game_pitch_num = 1) AS game_date, {_LATE_GAME}
      FROM scored GROUP BY game_pk, pitcher HAVING count(*) >= 40)"""


SEASON_RANKING = _ranking(DISTINCT_PITCHES)

_PITCHES_WITH_YEAR = (
    f"SELECT *, CAST(year(game_date) AS INT) AS game_year FROM ({DISTINCT_PITCHES})"
)

TOP_APPEARANCES_BY_SEASON = f"""
WITH RECURSIVE {feature_ctes(_PITCHES_WITH_YEAR, "game_year, game_pk, pitcher")},
{scoring_ctes(fill_with_medians_sql("measured", "PARTITION BY game_year, game_pk, pitcher"), "logistic")}
SELECT game_year, CAST(row_number() OVER (PARTITION BY game_year {_MOST_FATIGUED_FIRST}) AS INT) AS place,
       * EXCLUDE (game_year)
FROM (SELECT game_year, game_pk, pitcher, {_LATE_GAME}
      FROM scored GROUP BY game_year, game_pk, pitcher HAVING count(*) >= 40)
QUALIFY place <= 20"""

PUBLISH_OUTPUTS = f"""WITH {CORRECTED_PITCHES},
labels AS (
  WITH {feature_ctes("FROM corrected")}
  SELECT game_pk, pitcher, count(fatigue_label) AS n_labelled, count(*) FILTER (fatigue_label = 1) AS n_positive
  FROM measured GROUP BY ALL)
SELECT game_pk, pitcher, n_pitches, mean_launch_speed, coalesce(n_labelled, 0) AS n_labelled,
       coalesce(n_positive, 0) AS n_positive, place, nullif(player_name, '') AS player_name, mean_late_fatigue
FROM (SELECT game_pk, pitcher, count(*) AS n_pitches, avg(launch_speed) AS mean_launch_speed
      FROM corrected GROUP BY ALL)
LEFT JOIN labels USING (game_pk, pitcher) LEFT JOIN ({_ranking("FROM corrected")}) USING (game_pk, pitcher)"""

_TRIALS = f"""
SELECT * REPLACE ({render_per_feature("CASE WHEN tried = '{0}' THEN median_value ELSE {0} END AS {0}")})
FROM flagged JOIN (SELECT {ROW_KEY}, feature AS tried, value AS feature_value FROM flagged {BY_FEATURE})
  USING ({ROW_KEY})
JOIN (SELECT feature AS tried, median(value) AS median_value FROM wide {BY_FEATURE} GROUP BY ALL) USING (tried)"""

EXPLAIN_ALERTS = f"""WITH {WIDE_ROWS},
flagged AS MATERIALIZED (
  WITH RECURSIVE {scoring_ctes(fill_with_medians_sql("wide", ""), "boosted")}
  SELECT {ROW_KEY}, {render_per_feature("{0}")}, fatigue_proba AS original FROM scored WHERE round(fatigue_proba, 9) >= 0.5),
effects AS (
  WITH RECURSIVE {scoring_ctes(_TRIALS, "boosted")}
  SELECT {ROW_KEY}, original, tried AS feature, feature_value, median_value, original - fatigue_proba AS effect
  FROM scored)
SELECT {ROW_KEY},
       CAST(row_number() OVER (PARTITION BY {ROW_KEY} ORDER BY round(effect, 9) DESC, feature) AS INT) AS place,
       original AS fatigue_proba, feature, coalesce(category, 'Other') AS category,
       coalesce(display_name, feature) AS display_name, feature_value, median_value, effect
FROM effects LEFT JOIN feature_catalog USING (feature) WHERE round(effect, 9) > 0 QUALIFY place <= 3"""

OPPONENT_RESULTS_AROUND_ALERT = f"""
WITH RECURSIVE {feature_ctes(f"SELECT * REPLACE (CAST(NULL AS DOUBLE) AS barrel) FROM ({DISTINCT_PITCHES})")},
{scoring_ctes("FROM measured WHERE total_pitches >= 15", "boosted")},
placed AS (
  SELECT *, avg(xwoba_fill) OVER (PARTITION BY game_pitch_num) AS usual,
         min(game_pitch_num) FILTER (game_pitch_num > 15 AND round(fatigue_proba, 9) >= 0.5)
           OVER (PARTITION BY game_pk, pitcher) AS alert
  FROM scored)
SELECT game_pitch_num - alert AS pitch_offset, count(*) AS n_pitches, count(launch_speed) AS n_contact,
       avg(is_hard_contact) AS hc_rate, avg(xwoba_fill) AS mean_xwoba, avg(xwoba_fill - baseline_xwoba) AS xwoba_change,
       avg(fb_speed - baseline_velocity_fb) AS fb_speed_change, avg(usual) AS usual_xwoba
FROM placed WHERE alert IS NOT NULL GROUP BY ALL"""


def _test_scores_sql(pitches: str) -> str:
    stored_features_sql = f"""(SELECT {ROW_KEY}, game_date, {render_per_feature("CAST({0} AS FLOAT) AS {0}")}, fatigue_label
                  FROM measured WHERE fatigue_label IS NOT NULL)"""
    return f"""
  WITH RECURSIVE {feature_ctes(pitches)}, {imputed_feature_ctes(stored_features_sql)},
  {scoring_ctes("FROM filled WHERE game_year >= 2024", *_ALL_MODELS)}
  SELECT model, game_year, {ROW_KEY}, round(fatigue_proba, 9) AS score, fatigue_label AS label
  FROM scored WHERE score IS NOT NULL"""


REVISION_IMPACT = f"""WITH {CORRECTED_PITCHES},
earlier AS MATERIALIZED ({_test_scores_sql(DISTINCT_PITCHES)}),
later AS MATERIALIZED ({_test_scores_sql("FROM corrected")}),
changes AS (
  SELECT model, game_year, count(*) FILTER (earlier.label <> later.label) AS labels,
         count(*) FILTER ((earlier.score >= 0.5) <> (later.score >= 0.5)) AS decisions,
         max(abs(earlier.score - later.score)) AS max_proba_change
  FROM earlier JOIN later USING (model, game_year, {ROW_KEY}) GROUP BY ALL)
SELECT model, game_year, coalesce(b.n_rows, 0) AS n_before, coalesce(a.n_rows, 0) AS n_after,
       coalesce(labels, 0) AS labels_changed, coalesce(decisions, 0) AS decisions_changed, max_proba_change,
       b.roc_auc AS roc_auc_before, a.roc_auc AS roc_auc_after, b.pr_auc AS pr_auc_before, a.pr_auc AS pr_auc_after
FROM ({ranking_metrics_sql("earlier", "model, game_year")}) b
FULL JOIN ({ranking_metrics_sql("later", "model, game_year")}) a USING (model, game_year)
LEFT JOIN changes USING (model, game_year)"""

FEATURE_SHIFT_BY_YEAR = f"""WITH {WIDE_ROWS},
cells AS (SELECT game_year AS own_year, feature, value FROM wide {BY_FEATURE}),
curves AS (
  SELECT *, own_year = game_year AS is_own, own_year BETWEEN 2019 AND 2023 AS is_train,
         count(value) FILTER (is_own) OVER rising / nullif(count(value) FILTER (is_own) OVER whole, 0)
         - count(value) FILTER (is_train) OVER rising / nullif(count(value) FILTER (is_train) OVER whole, 0) AS gap
  FROM cells JOIN (SELECT DISTINCT game_year FROM wide) ON own_year = game_year OR own_year BETWEEN 2019 AND 2023
  WINDOW whole AS (PARTITION BY feature, game_year), rising AS (PARTITION BY feature, game_year ORDER BY value))
SELECT feature, game_year, count(value) FILTER (is_own) AS n_values, count(value) FILTER (is_train) AS n_train_values,
       avg(CAST(value IS NULL AS DOUBLE)) FILTER (is_own) AS missing_share, max(abs(gap)) AS ks_distance
FROM curves GROUP BY ALL"""
