"""Model evaluation on a score log with the columns `model`, `holdout` (validation or test), `score` and `label`."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.operators import decisions, thresholds
from moundwatch.operators.bootstrap import auc_interval
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.operators.score_bins import binned_threshold_table
from moundwatch.schema import APPEARANCE_KEY
from moundwatch.session import materialize
from moundwatch.settings import DEFAULT_THRESHOLD

MODEL_KEYS = ["model"]
MODEL_HOLDOUT_KEYS = ["model", "holdout"]
_CALIBRATION_BINS = 10


def filter_labelled_scores(score_log: DataFrame, *holdouts: str) -> DataFrame:
    """Return the rows that have both a score and a label, optionally restricted to the given holdouts."""
    valid_rows = score_log.filter(
        F.isnotnull("label") & F.isnotnull("score") & ~F.isnan("score")
    )
    return (
        valid_rows.filter(F.col("holdout").isin(*holdouts)) if holdouts else valid_rows
    )


class Evaluation:
    """Tunes each model's threshold on the validation set and evaluates it on the test set, sorting the log once."""

    def __init__(self, score_log: DataFrame) -> None:
        threshold_table = materialize(
            thresholds.build_threshold_table(
                filter_labelled_scores(score_log, "validation", "test"),
                MODEL_HOLDOUT_KEYS,
            )
        )
        self._validation = threshold_table.filter("holdout = 'validation'")
        self._test = threshold_table.filter("holdout = 'test'")

    @cached_property
    def tuned_thresholds(self) -> DataFrame:
        """The `threshold` that maximizes validation F1, for each model that has validation rows."""
        return broadcast_if_small(
            thresholds.best_f1(self._validation, MODEL_KEYS).select(
                "model", "threshold"
            )
        )

    def summary(self) -> DataFrame:
        """Return each model's test ROC-AUC and average precision, plus precision, recall and F1 at its threshold."""
        outcome_aggs = decisions.outcome_counts(F.col("threshold"))
        return thresholds.ranking_metrics(
            self._test_with_threshold(), ["model", "threshold"], *outcome_aggs
        ).select(
            "model",
            "roc_auc",
            "pr_auc",
            decisions.precision().alias("precision_1"),
            decisions.recall().alias("recall_1"),
            decisions.f1().alias("f1_1"),
            "threshold",
        )

    def confusion_matrix(self) -> DataFrame:
        """Return each model's test confusion matrix at its threshold, as counts and normalized by true class."""
        group_cols = ["model", "threshold"]
        confusion_counts = (
            self._test_with_threshold()
            .groupBy(*group_cols)
            .agg(*decisions.outcome_counts(F.col("threshold")))
        )
        cells = decisions.confusion_cells(confusion_counts, group_cols)
        return cells.select(
            "model", "label", "predicted", "threshold", "n_rows", "share"
        )

    def roc_curve(self) -> DataFrame:
        """Return each model's ROC curve on the test set."""
        return thresholds.roc_points(self._test, MODEL_KEYS)

    def pr_curve(self) -> DataFrame:
        """Return each model's precision-recall curve on the test set."""
        return thresholds.precision_recall_points(self._test, MODEL_KEYS)

    def _test_with_threshold(self) -> DataFrame:
        return self._test.join(self.tuned_thresholds, "model", "left").fillna(
            {"threshold": DEFAULT_THRESHOLD}
        )


def classification_report(
    score_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-class support, precision, recall and F1 for each model on the test set."""
    confusion_counts = (
        decisions.as_counts(filter_labelled_scores(score_log, "test"))
        .groupBy(MODEL_KEYS)
        .agg(*decisions.outcome_counts(threshold))
    )
    return decisions.class_report(confusion_counts, MODEL_KEYS)


def metrics_by_pitcher(
    score_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute test counts and ranking metrics per model and pitcher. Handles skew in the rows per pitcher."""
    group_cols = ["model", "pitcher"]
    threshold_table = thresholds.build_threshold_table(
        filter_labelled_scores(score_log, "test"), group_cols
    )
    return thresholds.ranking_metrics(
        threshold_table, group_cols, *decisions.outcome_counts(threshold)
    ).selectExpr(
        *group_cols,
        "n_positive + n_negative AS n_rows",
        "n_positive",
        "tp + fp AS n_flagged",
        "roc_auc",
        "pr_auc",
    )


def calibration(score_log: DataFrame) -> DataFrame:
    """Compare the mean score with the observed fatigue rate in ten equal-width bins of each model's test scores."""
    score_bin = F.least(
        F.floor(_CALIBRATION_BINS * F.col("score")), F.lit(_CALIBRATION_BINS - 1)
    ).cast("int")
    error = F.col("score") - F.col("label")
    return (
        filter_labelled_scores(score_log, "test")
        .groupBy("model", score_bin.alias("score_bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("positive_rate"),
            F.avg(error * error).alias("brier_score"),
        )
    )


def estimated_ranking_metrics(score_log: DataFrame) -> DataFrame:
    """Estimate ROC-AUC (within 0.002) and average precision (within 0.01) per model and holdout, without sorting."""
    return thresholds.ranking_metrics(
        binned_threshold_table(filter_labelled_scores(score_log), MODEL_HOLDOUT_KEYS),
        MODEL_HOLDOUT_KEYS,
    )


def estimated_best_threshold(score_log: DataFrame) -> DataFrame:
    """Find a threshold per model whose exact validation F1 is within 0.005 of the optimum, without sorting the log."""
    threshold_table = binned_threshold_table(
        filter_labelled_scores(score_log, "validation"), MODEL_KEYS
    )
    with_row_counts = threshold_table.withColumn(
        "n_rows", F.col("n_positive") + F.col("n_negative")
    )
    return thresholds.best_f1(with_row_counts, ["model", "n_rows"], smoothing=0.0).drop(
        "precision_1", "recall_1"
    )


def auc_with_interval(score_log: DataFrame) -> DataFrame:
    """Compute each model's test ROC-AUC with a 95% bootstrap confidence interval.

    Whole appearances are resampled, because pitches within an appearance are correlated.
    """
    test_scores = filter_labelled_scores(score_log, "test")
    appearance_counts = test_scores.groupBy(MODEL_KEYS).agg(
        F.count_distinct(*APPEARANCE_KEY).alias("n_appearances")
    )
    return appearance_counts.join(
        auc_interval(test_scores, "model", APPEARANCE_KEY), MODEL_KEYS
    )


def monthly_outcomes(
    score_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count alerts and prediction outcomes per model and month. As a plain aggregation, this also supports streams."""
    return (
        decisions.as_counts(replace_nans_with_nulls(score_log))
        .groupBy("model", F.trunc("game_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("score")).alias("n_unscored"),
            F.count_if(F.col("score") >= threshold).alias("n_alerts"),
            *decisions.outcome_counts(threshold),
        )
        .withColumn("f1_1", decisions.f1())
    )
