"""Promote a saved model to be the default, and export models for external use."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.functions.numbers import round_for_ranking
from moundwatch.models.learners import fit_models
from moundwatch.models.matrix import DesignMatrix, FitRows, design_matrix
from moundwatch.models.portable import export_model, require_new_path
from moundwatch.models.store import FatigueModel, ModelSource, ModelStore
from moundwatch.operators.lookups import literal_table
from moundwatch.operators.thresholds import (
    best_f1,
    ranking_metrics,
    build_threshold_table,
)
from moundwatch.plans.evaluation import (
    MODEL_KEYS,
    MODEL_HOLDOUT_KEYS,
    filter_labelled_scores,
)
from moundwatch.schema import LABEL_COLUMN
from moundwatch.session import run_concurrently, materialize
from moundwatch.settings import (
    DEFAULT_THRESHOLD,
    MODEL_NAMES,
    TRAINING_DEFAULTS,
    TrainingSettings,
)

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = (
    "model string, is_default boolean, validation_pr_auc double, threshold double, test_roc_auc double, "
    "test_pr_auc double, alerts_gained bigint, alerts_lost bigint"
)


def promote_best_model(
    matrix: DesignMatrix,
    source: ModelSource,
    store: ModelStore,
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Set the candidate with the best validation average precision as the default of `store`, and return a comparison.

    The current default is always a candidate. `alerts_gained` and `alerts_lost` count the test rows on which a model
    disagrees with it, each using its own tuned threshold. Ties are broken alphabetically. Test rows do not affect
    model selection.

    The best model is saved with its tuned threshold and the training medians. Candidates missing from `store` are
    copied into it.
    """
    spark = store.spark
    incumbent = store.default_name()
    model_names = sorted({*model_names, incumbent})
    models = dict(
        zip(
            model_names,
            run_concurrently(
                spark, [partial(source.load, name) for name in model_names]
            ),
            strict=True,
        )
    )
    probabilities = [
        round_for_ranking(model.probability()).alias(name)
        for name, model in models.items()
    ]
    holdout_df = matrix.subset("validation", "test").withColumnsRenamed(
        {"subset": "holdout", LABEL_COLUMN: "label"}
    )
    scores = materialize(holdout_df.select("holdout", "label", *probabilities))

    score_log = filter_labelled_scores(
        scores.unpivot(["holdout", "label"], model_names, "model", "score")
    )
    threshold_table = materialize(build_threshold_table(score_log, MODEL_HOLDOUT_KEYS))
    metrics = ranking_metrics(threshold_table, MODEL_HOLDOUT_KEYS).collect()
    roc_auc, pr_auc = (
        {(row.model, row.holdout): row[metric] for row in metrics}
        for metric in ("roc_auc", "pr_auc")
    )
    tuned_thresholds = (
        best_f1(threshold_table.filter("holdout = 'validation'"), MODEL_KEYS)
        .select("model", "threshold")
        .collect()
    )
    thresholds = dict.fromkeys(model_names, DEFAULT_THRESHOLD) | dict(tuned_thresholds)

    best_name = max(
        model_names, key=lambda name: round(pr_auc.get((name, "validation")) or -1.0, 9)
    )
    promoted = replace(
        models[best_name],
        threshold=thresholds[best_name],
        fill_values=matrix.fill_values,
    )
    to_save = {name: model for name, model in models.items() if not store.has(name)} | {
        best_name: promoted
    }
    run_concurrently(
        spark, [partial(store.save, name, model) for name, model in to_save.items()]
    )
    store.set_default(best_name)
    log.info(
        "The default model is now %s, alerting from %.4f; it was %s",
        best_name,
        promoted.threshold,
        incumbent,
    )

    alert_changes = _count_alert_changes(
        scores.filter("holdout = 'test'"), thresholds, incumbent
    )
    default_name = store.default_name()
    rows = [
        (name, name == default_name, pr_auc.get((name, "validation")), thresholds[name])
        + (
            roc_auc.get((name, "test")),
            pr_auc.get((name, "test")),
            *alert_changes[name],
        )
        for name in model_names
    ]
    return literal_table(spark, rows, _COMPARISON_SCHEMA)


def train_and_export(
    features: DataFrame,
    model_name: str,
    path: str,
    settings: TrainingSettings = TRAINING_DEFAULTS,
) -> FatigueModel | None:
    """Fit the named model and export it as a pipeline. Return None without exporting if the training data lacks a class."""
    if model_name not in MODEL_NAMES:
        raise ValueError(
            f"Unknown model {model_name!r}; choose one of {', '.join(MODEL_NAMES)}."
        )
    require_new_path(features.sparkSession, path)
    model = fit_models(
        FitRows(design_matrix(features, settings.split)), [model_name], settings
    ).get(model_name)
    if model is None:
        log.warning("The fit rows lack a class, so no model was exported")
    else:
        export_model(features.sparkSession, model, path)
    return model


def _count_alert_changes(
    scores: DataFrame, thresholds: dict[str, float], incumbent: str
) -> dict[str, list[int]]:
    """For each model, count the alerts it gains and loses relative to the incumbent."""
    flags = {
        name: (F.col(name) >= threshold).eqNullSafe(True)
        for name, threshold in thresholds.items()
    }
    incumbent_flag = flags[incumbent]
    counts = [
        F.array(
            F.count_if(flag & ~incumbent_flag), F.count_if(incumbent_flag & ~flag)
        ).alias(name)
        for name, flag in flags.items()
    ]
    return scores.agg(*counts).first().asDict()
