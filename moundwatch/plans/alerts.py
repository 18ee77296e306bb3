"""Appearance and pitcher reports built from a score log: late-game fatigue, alert episodes and alert lead time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.functions.numbers import replace_nans_with_nulls, round_for_ranking
from moundwatch.operators.ordering import with_row_numbers
from moundwatch.operators.runs import find_consecutive_runs
from moundwatch.schema import APPEARANCE_KEY, POSITION_COLUMN
from moundwatch.settings import DEFAULT_THRESHOLD, FEATURE_DEFAULTS, FeatureSettings

_MODEL_APPEARANCE_KEYS = ("model", *APPEARANCE_KEY)


def late_game_aggregates(
    score_col: str, settings: FeatureSettings = FEATURE_DEFAULTS
) -> list[Column]:
    """Return aggregate expressions for an appearance's pitch count, mean late-game score and overall maximum score."""
    return [
        F.count("*").alias("total_pitches"),
        F.avg(
            F.when(F.col(POSITION_COLUMN) >= settings.late_game_pitch, F.col(score_col))
        ).alias("mean_late_fatigue"),
        F.max(score_col).alias("max_fatigue_proba"),
    ]


def fatigue_ranking_order(*tie_breakers: str) -> list[Column | str]:
    """Return the sort order shared by all fatigue rankings: `mean_late_fatigue` descending, then `tie_breakers`."""
    return [round_for_ranking("mean_late_fatigue").desc(), *tie_breakers]


def late_game_summary(
    score_log: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return one summary row per model and appearance, excluding those with no late-game score."""
    return (
        replace_nans_with_nulls(score_log)
        .groupBy(*_MODEL_APPEARANCE_KEYS)
        .agg(
            F.min_by("game_date", POSITION_COLUMN).alias("game_date"),
            *late_game_aggregates("score", settings),
        )
        .filter(F.isnotnull("mean_late_fatigue"))
    )


def pitcher_leaderboard(
    score_log: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Rank pitchers by mean late-game fatigue for each model and year, weighting all appearances equally."""
    partition_cols = ["model", "game_year"]
    metrics = {
        "n_appearances": F.count("*"),
        "mean_late_fatigue": F.avg("mean_late_fatigue"),
        "worst_late_fatigue": F.max("mean_late_fatigue"),
    }
    pitcher_stats = (
        late_game_summary(score_log, settings)
        .withColumn("game_year", F.year("game_date"))
        .groupBy(*partition_cols, "pitcher")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    ranked = with_row_numbers(
        pitcher_stats, partition_cols, fatigue_ranking_order("pitcher"), "place"
    )
    return ranked.select(*partition_cols, "pitcher", "place", *metrics)


def alert_episodes(
    score_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per run of consecutive alerts. A below-threshold or missing score, or a missing pitch, ends it."""
    alerts = score_log.filter((F.col("score") >= threshold) & ~F.isnan("score"))
    return find_consecutive_runs(
        alerts, _MODEL_APPEARANCE_KEYS, POSITION_COLUMN, "score"
    ).select(
        *_MODEL_APPEARANCE_KEYS,
        F.col("first").alias("first_pitch"),
        F.col("last").alias("last_pitch"),
        F.col("length").cast("int").alias("n_pitches"),
        F.col("peak").alias("peak_score"),
    )


def alert_lead_time(
    score_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute how many pitches the first alert precedes the first positive label by, for each labelled appearance."""
    has_alert = F.isnotnull("first_alert")
    has_fatigue = F.isnotnull("first_fatigued")
    lead_pitches = F.col("lead_pitches")
    outcome = (
        F.when(lead_pitches >= 0, "in_time")
        .when(lead_pitches < 0, "late")
        .when(has_fatigue, "missed")
        .when(has_alert, "false_alarm")
    )
    return (
        replace_nans_with_nulls(score_log)
        .groupBy(*_MODEL_APPEARANCE_KEYS)
        .agg(
            F.min(F.when(F.col("score") >= threshold, F.col(POSITION_COLUMN))).alias(
                "first_alert"
            ),
            F.min(F.when(F.col("label") == 1, F.col(POSITION_COLUMN))).alias(
                "first_fatigued"
            ),
            F.count("label").alias("n_labelled"),
        )
        .filter("n_labelled > 0")
        .drop("n_labelled")
        .withColumn("lead_pitches", F.col("first_fatigued") - F.col("first_alert"))
        .withColumn("outcome", outcome.otherwise("quiet"))
    )
