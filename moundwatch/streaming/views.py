"""Views of the pitch feed for streaming jobs to maintain. Each is batch code, so streaming and batch results match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import has_appearance_key, number_pitches
from moundwatch.features.labels import has_speed_drop, with_label
from moundwatch.features.windows import with_features
from moundwatch.functions.pitch_values import (
    fastball_speed,
    is_fastball,
    is_hard_contact,
)
from moundwatch.models.store import FatigueModel
from moundwatch.operators.arrivals import with_point_in_time_statistics
from moundwatch.operators.decisions import decide
from moundwatch.operators.sequences import LENGTH_COL
from moundwatch.plans.scoring import score_as_live
from moundwatch.schema import (
    APPEARANCE_KEY,
    LABEL_COLUMN,
    PITCH_KEY,
    PITCH_ORDER_COLUMNS,
    POSITION_COLUMN,
    PROBABILITY_COLUMN,
)
from moundwatch.settings import DEFAULT_THRESHOLD, FEATURE_DEFAULTS, FeatureSettings


def status_board(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Summarize each appearance: pitch count, time range, baseline and recent fastball speed, and hard contacts."""
    position = F.col(POSITION_COLUMN)
    speed = fastball_speed(settings)
    return (
        number_pitches(pitches, settings)
        .rows()
        .groupBy(*APPEARANCE_KEY)
        .agg(
            F.count("*").alias("total_pitches"),
            F.min("thrown_at").alias("first_thrown_at"),
            F.max("thrown_at").alias("last_thrown_at"),
            F.avg(F.when(position <= settings.baseline_pitches, speed)).alias(
                "baseline_velocity_fb"
            ),
            F.avg(F.when(position > F.col(LENGTH_COL) - settings.window, speed)).alias(
                "recent_velocity_fb"
            ),
            F.count_if(is_hard_contact(settings) == 1).alias("hard_contacts"),
        )
    )


def arrival_readings(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Compute point-in-time speed and spin statistics as of each pitch's arrival. Later arrivals never change them."""
    value_exprs = ["release_speed AS speed", "release_spin_rate AS spin"]
    arrivals_df = pitches.filter(has_appearance_key()).selectExpr(
        *PITCH_KEY, "received_at", *value_exprs
    )
    return with_point_in_time_statistics(
        arrivals_df,
        APPEARANCE_KEY,
        PITCH_ORDER_COLUMNS,
        "received_at",
        ["speed", "spin"],
        settings.window,
        settings.baseline_pitches,
    ).selectExpr(
        *PITCH_KEY,
        "CAST(n_seen AS int) AS pitches_seen",
        "speed_mean AS roll_velocity_mean",
        "speed_std AS roll_velocity_std",
        "speed_slope AS roll_velocity_slope",
        "speed_mean - speed_head_mean AS velocity_decay",
        "spin_mean AS roll_spin_mean",
        "received_at",
    )


def fatigue_scores(
    pitches: DataFrame,
    model: FatigueModel,
    threshold: float = DEFAULT_THRESHOLD,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Return the fatigue probability and prediction for every pitch in appearances with a complete baseline."""
    is_fatigued = decide(F.col(PROBABILITY_COLUMN), threshold).alias("fatigued")
    return score_as_live(pitches, model, settings).select(
        *PITCH_KEY, POSITION_COLUMN, PROBABILITY_COLUMN, is_fatigued
    )


def first_alerts(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return each appearance's first post-baseline pitch where enough recent fastballs average `speed_drop` slower."""
    baseline_col = "baseline_velocity_fb"
    recent_col = "roll_fb_velocity_mean"
    appearances = number_pitches(pitches, settings)
    fastball_count = F.count_if(is_fastball(settings)).over(
        appearances.trailing(settings.window)
    )
    features_df = with_features(
        appearances.with_columns({"fastballs": fastball_count}),
        settings,
        [baseline_col, recent_col],
    ).rows()
    alerts_df = features_df.filter(
        (F.col(POSITION_COLUMN) > settings.baseline_pitches)
        & (F.col("fastballs") >= settings.min_fastballs)
        & has_speed_drop(F.col(recent_col), F.col(baseline_col), settings)
    )
    first_alert = F.min(
        F.struct(POSITION_COLUMN, "thrown_at", baseline_col, recent_col)
    )
    return (
        alerts_df.groupBy(*APPEARANCE_KEY)
        .agg(first_alert.alias("first"))
        .select(*APPEARANCE_KEY, "first.*")
    )


def known_labels(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return labelled pitches with `known_at`, the latest arrival time of the pitches that the label depends on."""
    appearances = number_pitches(pitches, settings).with_running_max(
        "known_at", F.col("received_at"), settings.horizon
    )
    labelled_df = (
        with_label(appearances, settings).rows().filter(F.isnotnull(LABEL_COLUMN))
    )
    return labelled_df.select(*PITCH_KEY, POSITION_COLUMN, LABEL_COLUMN, "known_at")
