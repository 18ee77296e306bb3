"""Queries that evaluate models from their logged scores and derive alerts and leaderboards from those scores."""

from pyspark.sql import DataFrame, SparkSession

from moundwatch.operators import thresholds
from moundwatch.plans import alerts, evaluation
from moundwatch.plans.evaluation import (
    MODEL_KEYS,
    MODEL_HOLDOUT_KEYS,
    Evaluation,
    filter_labelled_scores,
)
from moundwatch.queries.inputs import open_warehouse
from moundwatch.sources.datasets import read_dataset


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's true and false positive rates at every distinct test score."""
    return thresholds.roc_points(
        _load_threshold_table(spark, data_dir, "test"), MODEL_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision and recall at every distinct test score, with prevalence as the baseline."""
    return thresholds.precision_recall_points(
        _load_threshold_table(spark, data_dir, "test"), MODEL_KEYS
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision per model and holdout."""
    threshold_table = thresholds.build_threshold_table(
        filter_labelled_scores(_read_score_log(spark, data_dir)), MODEL_HOLDOUT_KEYS
    )
    return thresholds.ranking_metrics(threshold_table, MODEL_HOLDOUT_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert threshold that maximizes each model's F1 on the validation set."""
    return thresholds.best_f1(
        _load_threshold_table(spark, data_dir, "validation"), MODEL_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test precision, recall and F1 per model and class at a threshold of 0.5."""
    return evaluation.classification_report(_read_score_log(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix on the test set at its tuned threshold."""
    return Evaluation(_read_score_log(spark, data_dir)).confusion_matrix()


def model_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the side-by-side comparison of the logged models as a CSV report, and read it back."""
    summary = Evaluation(_read_score_log(spark, data_dir)).summary()
    return open_warehouse(spark, out_dir).reports.write_one_file(
        "model_summary", summary, "model"
    )


def metrics_by_pitcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics per pitcher, to identify pitchers for whom a model performs poorly."""
    return evaluation.metrics_by_pitcher(_read_score_log(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing the mean score with the observed positive rate in ten bins."""
    return evaluation.calibration(_read_score_log(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `ranking_metrics` with a small, bounded error, for logs that are too large to sort."""
    return evaluation.estimated_ranking_metrics(_read_score_log(spark, data_dir))


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a near-optimal threshold and its exact F1, for logs that are too large to sort."""
    return evaluation.estimated_best_threshold(_read_score_log(spark, data_dir))


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for each model's test ROC-AUC, with appearances as the sampling unit."""
    return evaluation.auc_with_interval(_read_score_log(spark, data_dir))


def late_game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored appearance's mean score from pitch 40 onward and its overall maximum score."""
    return alerts.late_game_summary(_read_score_log(spark, data_dir))


def pitcher_season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pitchers by mean late-game fatigue score for each model and year."""
    return alerts.pitcher_leaderboard(_read_score_log(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerted pitches into episodes, so a coach is notified once per episode rather than per pitch."""
    return alerts.alert_episodes(_read_score_log(spark, data_dir))


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time and outcome of each appearance's first alert: in time, late, false alarm, missed or quiet."""
    return alerts.alert_lead_time(_read_score_log(spark, data_dir))


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "pitch_scores")


def _load_threshold_table(
    spark: SparkSession, data_dir: str, holdout: str
) -> DataFrame:
    return thresholds.build_threshold_table(
        filter_labelled_scores(_read_score_log(spark, data_dir), holdout), MODEL_KEYS
    )
