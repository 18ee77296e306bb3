"""Exact ranking metrics for a binary classifier, all computed from a single threshold table.

Scored rows have a non-null `score` and a non-null 0/1 `label`. The threshold table has one row per group and distinct
score: `pos` and `neg` are the label counts at that score, `tp` and `fp` are the cumulative counts at or above it,
`n_positive` and `n_negative` are the group totals, and `point_no` ranks the scores in descending order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.functions.numbers import ratio_or_zero
from moundwatch.operators.ordering import running_totals_by_value, total_column_name

# Added to the F1 denominator during threshold tuning, so that F1 is defined when precision and recall are both 0.
F1_SMOOTHING = 1e-9


def label_counts() -> list[Column]:
    """Return the aggregate expressions that count positive (`pos`) and negative (`neg`) labels."""
    return [
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    ]


def build_threshold_table(
    scored_rows: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build the threshold table. Tied scores are aggregated before the shuffle, and no task processes a whole group."""
    return accumulate_counts(
        scored_rows.groupBy(*group_cols, "score").agg(*label_counts()), group_cols
    )


def accumulate_counts(
    score_counts: DataFrame, group_cols: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    """Build the threshold table from pre-aggregated `pos` and `neg` counts for each distinct `score`."""
    increments = {"tp": F.col("pos"), "fp": F.col("neg"), "point_no": F.lit(1)}
    return (
        running_totals_by_value(
            score_counts, group_cols, -F.col("score"), increments, largest_group
        )
        .withColumnsRenamed(
            {
                total_column_name("tp"): "n_positive",
                total_column_name("fp"): "n_negative",
            }
        )
        .drop(total_column_name("point_no"))
    )


def ranking_metrics(
    threshold_table: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `n_positive`, `n_negative`, `roc_auc` and `pr_auc` per group, followed by any `extra_aggs`.

    Tied pairs count as 0.5 towards `roc_auc`. `pr_auc` is step-wise average precision, not the interpolated area that
    MLlib reports. Both are null if either class is absent.
    """
    positives, negatives = F.sum("pos"), F.sum("neg")
    has_both_classes = (positives > 0) & (negatives > 0)
    concordant_pairs = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    weighted_precision_sum = F.sum(F.col("pos") * _precision())
    return threshold_table.groupBy(*group_cols).agg(
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        F.when(has_both_classes, F.try_divide(weighted_precision_sum, positives)).alias(
            "pr_auc"
        ),
        *extra_aggs,
    )


def best_f1(
    threshold_table: DataFrame,
    group_cols: Sequence[str],
    smoothing: float = F1_SMOOTHING,
) -> DataFrame:
    """Return each group's F1-maximizing `threshold` (the lowest on ties) with `precision_1`, `recall_1` and `f1_1`."""
    precision = _precision()
    recall = ratio_or_zero(F.col("tp"), F.col("n_positive"))
    f1 = ratio_or_zero(2 * precision * recall, precision + recall + smoothing)
    candidate = F.struct(
        F.col("score").alias("threshold"),
        precision.alias("precision_1"),
        recall.alias("recall_1"),
        f1.alias("f1_1"),
    )
    best = F.max_by(candidate, F.struct(f1, -F.col("score")))
    return (
        threshold_table.groupBy(*group_cols)
        .agg(best.alias("best"))
        .select(*group_cols, "best.*")
    )


def roc_points(threshold_table: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return all points of each group's ROC curve, starting with the origin as point 0."""
    return _with_origin(threshold_table, group_cols).select(
        *group_cols,
        "point_no",
        "threshold",
        "tp",
        "fp",
        F.try_divide("fp", "n_negative").alias("fpr"),
        F.try_divide("tp", "n_positive").alias("tpr"),
    )


def precision_recall_points(
    threshold_table: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return all points of each group's precision-recall curve, starting with precision 1 and recall 0 as point 0."""
    is_origin = F.col("point_no") == 0
    return _with_origin(threshold_table, group_cols).select(
        *group_cols,
        "point_no",
        "threshold",
        F.when(is_origin, 1.0).otherwise(_precision()).alias("precision_1"),
        F.when(is_origin, 0.0)
        .otherwise(F.try_divide("tp", "n_positive"))
        .alias("recall_1"),
        F.try_divide("n_positive", F.col("n_positive") + F.col("n_negative")).alias(
            "prevalence"
        ),
    )


def _precision() -> Column:
    return F.try_divide("tp", F.col("tp") + F.col("fp"))


def _with_origin(threshold_table: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's origin (no predicted positives), exploding it from the first point to avoid a second scan."""
    zero = F.lit(0).cast("bigint")
    origin = F.struct(
        zero.alias("point_no"),
        F.lit(None).cast("double").alias("threshold"),
        zero.alias("tp"),
        zero.alias("fp"),
    )
    point = F.struct("point_no", F.col("score").alias("threshold"), "tp", "fp")
    points = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return threshold_table.select(
        *group_cols, "n_positive", "n_negative", F.inline(points)
    )
