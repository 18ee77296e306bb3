"""Model monitoring: feature drift, the impact of data corrections, and alert explanations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import with_game_year
from moundwatch.features.catalog import FEATURES, describe_features, widen_features
from moundwatch.functions.numbers import round_for_ranking
from moundwatch.models.store import FatigueModel
from moundwatch.operators.column_stats import median_by_column
from moundwatch.operators.groups import top_n_per_group
from moundwatch.operators.lookups import literal_table
from moundwatch.operators.ordering import running_totals, total_column_name
from moundwatch.operators.thresholds import ranking_metrics, build_threshold_table
from moundwatch.plans.scoring import score_as_live, score_test_years
from moundwatch.schema import (
    APPEARANCE_KEY,
    POSITION_COLUMN,
    PROBABILITY_COLUMN,
    ROW_KEY,
    YEAR_COLUMN,
)
from moundwatch.session import run_concurrently, materialize
from moundwatch.settings import (
    DEFAULT_THRESHOLD,
    FEATURE_DEFAULTS,
    SPLIT_DEFAULTS,
    FeatureSettings,
    SplitSettings,
)


def feature_shift(
    features: DataFrame, split: SplitSettings = SPLIT_DEFAULTS
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between each year and the training years.

    All years share one distributed sort of each feature's distinct values, with a cumulative count per year.
    """
    df = with_game_year(widen_features(features))
    year_counts = sorted(df.groupBy(YEAR_COLUMN).count().collect())
    sample_filters = {
        f"year_{n}": F.col(YEAR_COLUMN) == year
        for n, (year, _) in enumerate(year_counts)
    }
    sample_filters["train"] = F.col(YEAR_COLUMN).isin(list(split.train_years))
    values = df.select(
        YEAR_COLUMN, F.posexplode(F.array(*FEATURES)).alias("feature_no", "value")
    ).dropna(subset="value")
    counts = values.groupBy("feature_no", "value").agg(
        *(
            F.count_if(condition).alias(sample)
            for sample, condition in sample_filters.items()
        )
    )
    cumulative_counts = running_totals(
        counts,
        ["feature_no"],
        ["value"],
        {f"{sample}_below": F.col(sample) for sample in sample_filters},
    )

    ecdfs = {
        sample: F.try_divide(f"{sample}_below", total_column_name(f"{sample}_below"))
        for sample in sample_filters
    }
    stat_exprs = [
        F.struct(F.sum(sample), F.max(F.abs(ecdfs[sample] - ecdfs["train"])))
        for sample in sample_filters
    ]
    sample_stats = F.array(
        *(
            stat_expr.cast("struct<n_values: bigint, ks_distance: double>")
            for stat_expr in stat_exprs
        )
    )
    distances = cumulative_counts.groupBy("feature_no").agg(
        F.sum("train").alias("n_train_values"), sample_stats.alias("sides")
    )
    grid = [
        (*feature, n, *year_count)
        for feature in enumerate(FEATURES)
        for n, year_count in enumerate(year_counts)
    ]
    schema = (
        f"feature_no int, feature string, side int, {YEAR_COLUMN} int, n_rows bigint"
    )
    grid = literal_table(df.sparkSession, grid, schema)
    year_stats = F.get("sides", "side")
    return grid.join(distances, "feature_no", "left").select(
        "feature",
        YEAR_COLUMN,
        F.zeroifnull(year_stats["n_values"]).alias("n_values"),
        F.zeroifnull("n_train_values").alias("n_train_values"),
        (1 - F.zeroifnull(year_stats["n_values"]) / F.col("n_rows")).alias(
            "missing_share"
        ),
        year_stats["ks_distance"].alias("ks_distance"),
    )


def compare_feature_versions(
    before: DataFrame, after: DataFrame, models: dict[str, FatigueModel]
) -> DataFrame:
    """Compare labels, decisions and metrics between two versions of the features, per model and test year.

    Each version is scanned three times, so both inputs should be materialized.
    """
    group_keys = ["model", YEAR_COLUMN]
    versions = {"before": before, "after": after}

    def evaluate(version: str) -> tuple[DataFrame, DataFrame]:
        scored = materialize(score_test_years(versions[version], models))
        metrics = ranking_metrics(
            build_threshold_table(scored, group_keys), group_keys
        ).selectExpr(
            *group_keys,
            f"n_positive + n_negative AS n_{version}",
            f"roc_auc AS roc_auc_{version}",
            f"pr_auc AS pr_auc_{version}",
        )
        return (
            scored.select(
                *group_keys, *ROW_KEY, F.struct("score", "label").alias(version)
            ),
            metrics,
        )

    scores, metrics = zip(
        *run_concurrently(
            before.sparkSession, [partial(evaluate, version) for version in versions]
        ),
        strict=True,
    )
    old_score = F.col("before.score")
    new_score = F.col("after.score")
    changes = (
        scores[0]
        .join(scores[1], [*group_keys, *ROW_KEY])
        .groupBy(*group_keys)
        .agg(
            F.count_if(F.col("before.label") != F.col("after.label")).alias(
                "labels_changed"
            ),
            F.count_if(
                (old_score >= DEFAULT_THRESHOLD) != (new_score >= DEFAULT_THRESHOLD)
            ).alias("decisions_changed"),
            F.max(F.abs(new_score - old_score)).alias("max_proba_change"),
        )
    )
    count_columns = ["n_before", "n_after", "labels_changed", "decisions_changed"]
    auc_columns = [
        f"{metric}_{version}"
        for metric in ("roc_auc", "pr_auc")
        for version in versions
    ]
    comparison = (
        metrics[0]
        .join(metrics[1], group_keys, "full")
        .join(changes, group_keys, "left")
    )
    return comparison.fillna(0, count_columns).select(
        *group_keys, *count_columns, "max_proba_change", *auc_columns
    )


def compute_alert_reasons(
    batch: DataFrame,
    model: FatigueModel,
    catalog: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    n_reasons: int = 3,
) -> DataFrame:
    """For each flagged pitch, return the features that lower its probability most when replaced by the batch median."""
    medians = median_by_column(widen_features(batch), model.scorer.features)
    scored = widen_features(batch, medians).select(
        *ROW_KEY, *FEATURES, model.probability().alias(PROBABILITY_COLUMN)
    )
    flagged = materialize(
        scored.filter(round_for_ranking(PROBABILITY_COLUMN) >= threshold)
    )

    ablations = F.array(
        *(
            F.struct(F.lit(name), F.col(name).alias("value"), F.lit(medians[name]))
            for name in medians
        )
    )
    ablations = F.inline(
        ablations.cast(
            "array<struct<feature: string, feature_value: double, median_value: double>>"
        )
    )
    replacements = {
        name: F.when(F.col("feature") == name, median).otherwise(F.col(name))
        for name, median in medians.items()
    }
    ablated = (
        flagged.select("*", ablations)
        .filter("feature_value != median_value")
        .withColumns(replacements)
    )
    detail_columns = [PROBABILITY_COLUMN, "feature", "feature_value", "median_value"]
    # Wrapping the effect in a generator blocks predicate pushdown, which would evaluate the model's trees twice.
    probability_drop = F.explode(
        F.array(F.col(PROBABILITY_COLUMN) - model.probability())
    )
    effects = ablated.select(
        *ROW_KEY, *detail_columns, probability_drop.alias("effect")
    )
    rounded_effect = round_for_ranking("effect")
    reasons = top_n_per_group(
        effects.filter(rounded_effect > 0),
        ROW_KEY,
        [rounded_effect.desc(), "feature"],
        n_reasons,
    )
    return describe_features(reasons, catalog).select(
        *ROW_KEY,
        "place",
        *detail_columns[:2],
        "category",
        "display_name",
        *detail_columns[2:],
        "effect",
    )


def results_around_alerts(
    pitches: DataFrame,
    model: FatigueModel,
    threshold: float = DEFAULT_THRESHOLD,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Aggregate contact quality and fastball speed by pitch offset from each appearance's first alert.

    For comparison, `usual_xwoba` is the average xwOBA of all scored appearances at the same pitch counts.
    """
    scored = score_as_live(
        pitches, model, settings, ["baseline_xwoba", "baseline_velocity_fb"]
    )
    is_alert = (F.col(POSITION_COLUMN) > settings.baseline_pitches) & (
        round_for_ranking(PROBABILITY_COLUMN) >= threshold
    )
    scored = materialize(
        scored.select(
            *ROW_KEY,
            is_alert.alias("is_alert"),
            "launch_speed",
            F.col("is_hard_contact").alias("hc_rate"),
            F.col("xwoba_fill").alias("mean_xwoba"),
            (F.col("xwoba_fill") - F.col("baseline_xwoba")).alias("xwoba_change"),
            (F.col("fastball_speed") - F.col("baseline_velocity_fb")).alias(
                "fb_speed_change"
            ),
        )
    )
    first_alerts = (
        scored.filter("is_alert")
        .groupBy(*APPEARANCE_KEY)
        .agg(F.min(POSITION_COLUMN).alias("alert"))
    )
    xwoba_by_position = scored.groupBy(POSITION_COLUMN).agg(
        F.avg("mean_xwoba").alias("usual_xwoba")
    )
    metric_columns = (
        "hc_rate",
        "mean_xwoba",
        "xwoba_change",
        "fb_speed_change",
        "usual_xwoba",
    )
    return (
        scored.join(first_alerts, list(APPEARANCE_KEY))
        .join(xwoba_by_position, POSITION_COLUMN)
        .groupBy((F.col(POSITION_COLUMN) - F.col("alert")).alias("pitch_offset"))
        .agg(
            F.count("*").alias("n_pitches"),
            F.count("launch_speed").alias("n_contact"),
            *(F.avg(name).alias(name) for name in metric_columns),
        )
    )
