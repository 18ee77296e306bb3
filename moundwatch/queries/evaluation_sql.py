"""DuckDB SQL reference implementations of the evaluation and alert queries."""


def ranking_metrics_sql(scores_table: str, group_by: str) -> str:
    """Build SQL that computes counts, rank-sum ROC-AUC and average precision for each group of scored rows."""
    return f"""
SELECT {group_by}, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       count(*) FILTER (score >= 0.5) AS n_flagged, count(*) FILTER (score >= 0.5 AND label = 1) AS n_hits,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
       CASE WHEN n_negative > 0 THEN avg(share_above) FILTER (label = 1) END AS pr_auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
             avg(label) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS share_above
      FROM {scores_table} WINDOW rising AS (PARTITION BY {group_by} ORDER BY score))
GROUP BY {group_by}"""


SCORE_LOG = """
WITH logged AS (SELECT * REPLACE (CASE WHEN NOT isnan(score) THEN score END AS score) FROM pitch_scores),
usable AS (SELECT * FROM logged WHERE score IS NOT NULL AND label IS NOT NULL),
test AS (SELECT * FROM usable WHERE holdout = 'test')"""

_TUNED = f"""{SCORE_LOG},
points AS (
  SELECT DISTINCT model, holdout, dense_rank() OVER falling AS point_no, score AS threshold,
         count(*) FILTER (label = 1) OVER falling AS tp, count(*) FILTER (label = 0) OVER falling AS fp,
         count(*) FILTER (label = 1) OVER whole AS positives, count(*) FILTER (label = 0) OVER whole AS negatives
  FROM usable
  WINDOW whole AS (PARTITION BY model, holdout), falling AS (PARTITION BY model, holdout ORDER BY score DESC)),
curve AS (
  SELECT * FROM points WHERE holdout = 'test'
  UNION ALL
  SELECT DISTINCT model, holdout, 0, NULL, 0, 0, positives, negatives FROM points WHERE holdout = 'test'),
best AS (
  SELECT model, threshold, tp / (tp + fp) AS precision_1, coalesce(tp / nullif(positives, 0), 0) AS recall_1,
         2 * precision_1 * recall_1 / (precision_1 + recall_1 + 1e-9) AS f1_1
  FROM points WHERE holdout = 'validation'
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1_1 DESC, threshold) = 1),
decided AS (
  SELECT model, label, coalesce(best.threshold, 0.5) AS threshold,
         CAST(score >= coalesce(best.threshold, 0.5) AS INT) AS decision
  FROM test LEFT JOIN best USING (model))"""

ROC_CURVE = f"""{_TUNED}
SELECT model, point_no, threshold, tp, fp, fp / nullif(negatives, 0) AS fpr, tp / nullif(positives, 0) AS tpr
FROM curve"""

PR_CURVE = f"""{_TUNED}
SELECT model, point_no, threshold, CASE WHEN point_no = 0 THEN 1 ELSE tp / (tp + fp) END AS precision_1,
       CASE WHEN point_no = 0 THEN 0 ELSE tp / nullif(positives, 0) END AS recall_1,
       positives / (positives + negatives) AS prevalence
FROM curve"""

RANKING_METRICS = f"""{SCORE_LOG}
SELECT model, holdout, n_positive, n_negative, roc_auc, pr_auc FROM ({ranking_metrics_sql("usable", "model, holdout")})"""

BEST_F1_THRESHOLD = f"{_TUNED} SELECT * FROM best"

CLASSIFICATION_REPORT = f"""{SCORE_LOG}
SELECT model, class AS label, count(*) FILTER (has_class) AS support,
       coalesce(avg(CAST(has_class AS INT)) FILTER (called_class), 0) AS class_precision,
       coalesce(avg(CAST(called_class AS INT)) FILTER (has_class), 0) AS class_recall,
       coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
FROM (SELECT model, class, label = class AS has_class, CAST(score >= 0.5 AS INT) = class AS called_class
      FROM (SELECT *, unnest([0, 1]) AS class FROM test))
GROUP BY model, class"""

CONFUSION_MATRIX = f"""{_TUNED}
SELECT model, cell // 2 AS label, cell % 2 AS predicted, threshold,
       count(*) FILTER (2 * truth + decision = cell) AS n_rows,
       coalesce(n_rows / nullif(count(*) FILTER (truth = cell // 2), 0), 0) AS share
FROM (SELECT model, threshold, label AS truth, decision, unnest([0, 1, 2, 3]) AS cell FROM decided)
GROUP BY model, threshold, cell"""

MODEL_SUMMARY = f"""{_TUNED}
SELECT model, roc_auc, pr_auc, precision_1, recall_1,
       coalesce(2 * precision_1 * recall_1 / nullif(precision_1 + recall_1, 0), 0) AS f1_1, threshold
FROM ({ranking_metrics_sql("test", "model")})
JOIN (SELECT model, threshold, coalesce(avg(label) FILTER (decision = 1), 0) AS precision_1,
             coalesce(avg(decision) FILTER (label = 1), 0) AS recall_1
      FROM decided GROUP BY ALL) USING (model)"""

METRICS_BY_PITCHER = f"""{SCORE_LOG}
SELECT model, pitcher, n_rows, n_positive, n_flagged, roc_auc, pr_auc
FROM ({ranking_metrics_sql("test", "model, pitcher")})"""

SCORE_CALIBRATION = f"""{SCORE_LOG}
SELECT model, CAST(least(floor(10 * score), 9) AS INT) AS score_bin, count(*) AS n_rows, avg(score) AS mean_score,
       avg(label) AS positive_rate, avg(pow(score - label, 2)) AS brier_score
FROM test GROUP BY ALL"""

LATE_GAME_SUMMARY = f"""{SCORE_LOG}
SELECT model, game_pk, pitcher, first(game_date ORDER BY game_pitch_num) AS game_date, count(*) AS total_pitches,
       avg(score) FILTER (game_pitch_num >= 40) AS mean_late_fatigue, max(score) AS max_fatigue_proba
FROM logged GROUP BY model, game_pk, pitcher HAVING mean_late_fatigue IS NOT NULL"""

PITCHER_SEASON_LEADERBOARD = f"""
SELECT model, game_year, pitcher,
       row_number() OVER (PARTITION BY model, game_year ORDER BY round(avg(late), 9) DESC, pitcher) AS place,
       count(*) AS n_appearances, avg(late) AS mean_late_fatigue, max(late) AS worst_late_fatigue
FROM (SELECT model, CAST(year(game_date) AS INT) AS game_year, pitcher, mean_late_fatigue AS late
      FROM ({LATE_GAME_SUMMARY}))
GROUP BY model, game_year, pitcher"""

ALERT_EPISODES = f"""{SCORE_LOG}
SELECT model, game_pk, pitcher, min(game_pitch_num) AS first_pitch, max(game_pitch_num) AS last_pitch,
       CAST(count(*) AS INT) AS n_pitches, max(score) AS peak_score
FROM (SELECT *, game_pitch_num - row_number() OVER (PARTITION BY model, game_pk, pitcher ORDER BY game_pitch_num) AS run
      FROM logged WHERE score >= 0.5)
GROUP BY model, game_pk, pitcher, run"""

ALERT_LEAD_TIME = f"""{SCORE_LOG}
SELECT model, game_pk, pitcher, min(game_pitch_num) FILTER (score >= 0.5) AS first_alert,
       min(game_pitch_num) FILTER (label = 1) AS first_fatigued, first_fatigued - first_alert AS lead_pitches,
       CASE WHEN first_alert IS NULL AND first_fatigued IS NULL THEN 'quiet'
            WHEN first_alert IS NULL THEN 'missed' WHEN first_fatigued IS NULL THEN 'false_alarm'
            WHEN first_alert <= first_fatigued THEN 'in_time' ELSE 'late' END AS outcome
FROM logged GROUP BY model, game_pk, pitcher HAVING count(label) > 0"""
