"""Exploratory analyses of the label and features: class balance, parameter sensitivity and in-game trends."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import (
    deduplicate_pitches,
    has_appearance_key,
    number_pitches,
    filter_by_years,
    with_game_year,
)
from moundwatch.features.labels import (
    can_be_labelled,
    is_fatigued,
    label_inputs,
    with_label,
)
from moundwatch.features.windows import with_features
from moundwatch.functions.numbers import round_for_ranking
from moundwatch.functions.pitch_values import fastball_speed
from moundwatch.operators.groups import top_n_rows
from moundwatch.operators.lookups import literal_table
from moundwatch.operators.sequences import LENGTH_COL
from moundwatch.operators.trailing import trailing_mean
from moundwatch.schema import APPEARANCE_KEY, LABEL_COLUMN, POSITION_COLUMN, YEAR_COLUMN
from moundwatch.settings import FEATURE_DEFAULTS, NULL_POLICIES, TOP_N, FeatureSettings


def label_distribution(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return the count and share of pitches with each label, under each null policy."""
    appearances = number_pitches(pitches, settings)
    for policy in NULL_POLICIES:
        appearances = with_label(
            appearances, replace(settings, null_policy=policy), f"label_{policy}"
        )
    class_stats = []
    for policy, label in product(NULL_POLICIES, (0, 1)):
        n_rows = F.count_if(F.col(f"label_{policy}") == label)
        share = F.bround(F.try_divide(n_rows, F.count(f"label_{policy}")), 4)
        class_stats.append(
            F.struct(
                F.lit(policy).alias("null_policy"),
                F.lit(label).alias(LABEL_COLUMN),
                n_rows.alias("n_rows"),
                share.alias("share"),
            )
        )
    return (
        appearances.rows()
        .agg(F.array(*class_stats).alias("classes"))
        .select(F.inline("classes"))
    )


def label_sensitivity(
    pitches: DataFrame,
    horizons: Sequence[int] = (10, 20, 30),
    speed_drops: Sequence[float] = (1.0, 1.5, 2.0),
    contact_rises: Sequence[float] = (0.05, 0.1, 0.15),
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Count fatigued pitches and appearances for every combination of horizon, speed drop and contact rise.

    All combinations share one shuffle and one window pass.
    """
    threshold_pairs = list(product(map(float, speed_drops), map(float, contact_rises)))
    settings_by_horizon = {
        f"next_{horizon}": replace(settings, horizon=horizon) for horizon in horizons
    }
    appearances = number_pitches(pitches, replace(settings, horizon=max(horizons)))
    horizon_structs = [
        F.struct(
            F.lit(horizon_settings.horizon).alias("horizon"),
            F.when(can_be_labelled(F.col(name), horizon_settings), F.col(name)).alias(
                "evidence"
            ),
        )
        for name, horizon_settings in settings_by_horizon.items()
    ]
    labels = [
        is_fatigued(
            F.col("evidence"), replace(settings, speed_drop=drop, contact_rise=rise)
        )
        for drop, rise in threshold_pairs
    ]
    counts_df = (
        appearances.with_columns(
            {
                name: label_inputs(appearances, horizon_settings)
                for name, horizon_settings in settings_by_horizon.items()
            }
        )
        .rows()
        .select(*APPEARANCE_KEY, F.inline(F.array(*horizon_structs)))
        .filter(F.isnotnull("evidence"))
        .groupBy(*APPEARANCE_KEY, "horizon")
        .agg(
            F.count("*").alias("n_labelled"),
            F.array(*map(F.sum, labels)).alias("positives"),
        )
        .select(
            "horizon",
            "n_labelled",
            F.posexplode("positives").alias("rule", "n_positive"),
        )
        .groupBy("horizon", "rule")
        .agg(
            F.sum("n_labelled").alias("n_labelled"),
            F.sum("n_positive").alias("n_positive"),
            F.count_if(F.col("n_positive") > 0).alias("n_appearances"),
        )
    )
    grid_df = literal_table(
        pitches.sparkSession,
        [
            (horizon, index, *thresholds)
            for horizon in horizons
            for index, thresholds in enumerate(threshold_pairs)
        ],
        "horizon int, rule int, speed_drop double, contact_rise double",
    )
    grid_counts_df = (
        grid_df.join(counts_df, ["horizon", "rule"], "left").drop("rule").fillna(0)
    )
    return grid_counts_df.withColumn(
        "positive_rate", F.try_divide("n_positive", "n_labelled")
    )


def decay_by_window_length(
    pitches: DataFrame,
    window_lengths: Sequence[int] = (5, 10, 15, 30),
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Summarize fastball speed decay by window length and label. The label does not vary with the window length."""
    appearances = number_pitches(
        pitches, replace(settings, window=max(settings.window, *window_lengths))
    )
    appearances = with_features(
        with_label(appearances, settings), settings, ["baseline_velocity_fb"]
    )
    speed = fastball_speed(settings)
    baseline = F.col("baseline_velocity_fb")
    decay_structs = [
        F.struct(
            F.lit(length).alias("window_length"),
            (trailing_mean(appearances, speed, length) - baseline).alias("decay"),
        )
        for length in window_lengths
    ]
    return (
        appearances.with_columns({"decays": F.array(*decay_structs)})
        .rows()
        .select(LABEL_COLUMN, F.inline("decays"))
        .filter(F.isnotnull(LABEL_COLUMN) & F.isnotnull("decay"))
        .groupBy("window_length", LABEL_COLUMN)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("decay").alias("mean_decay"),
            F.stddev_samp("decay").alias("std_decay"),
        )
    )


def row_funnel(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return a single row with the counts remaining after each step from raw pitches to labelled pitches."""
    is_first_pitch = F.col(POSITION_COLUMN) == 1
    meets_min_pitches = F.col(LENGTH_COL) >= settings.min_pitches
    labelled_df = with_label(number_pitches(pitches, settings), settings).rows()
    keyed_counts_df = labelled_df.agg(
        F.count("*").alias("distinct_pitches"),
        F.count("*").alias("with_pitcher"),
        F.count_if(is_first_pitch).alias("appearances"),
        F.count_if(is_first_pitch & meets_min_pitches).alias("kept_appearances"),
        F.count_if(meets_min_pitches).alias("kept_pitches"),
        F.count_if(meets_min_pitches & F.isnotnull(LABEL_COLUMN)).alias(
            "labelled_pitches"
        ),
        F.count_if(meets_min_pitches & (F.col(LABEL_COLUMN) == 1)).alias(
            "positive_pitches"
        ),
    )
    null_key_counts_df = deduplicate_pitches(
        pitches.filter(~has_appearance_key()), []
    ).agg(F.count("*").alias("distinct_pitches"))
    step_counts_df = (
        pitches.agg(F.count("*").alias("raw_rows"))
        .unionByName(keyed_counts_df, allowMissingColumns=True)
        .unionByName(null_key_counts_df, allowMissingColumns=True)
    )
    return step_counts_df.agg(
        *(F.sum(name).alias(name) for name in step_counts_df.columns)
    )


def fatigue_by_pitch_count(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return mean fastball speed decay, mean spin decay and fatigue rate by year and pitch count."""
    appearances = number_pitches(pitches, settings).at_least(settings.min_pitches)
    labelled = with_label(
        with_features(appearances, settings, ["fb_velocity_decay", "spin_decay"]),
        settings,
    )
    return (
        with_game_year(labelled.rows())
        .groupBy(YEAR_COLUMN, POSITION_COLUMN)
        .agg(
            F.count("*").alias("n_pitches"),
            F.count(LABEL_COLUMN).alias("n_labelled"),
            F.avg("fb_velocity_decay").alias("mean_fb_decay"),
            F.avg("spin_decay").alias("mean_spin_decay"),
            F.avg(LABEL_COLUMN).alias("positive_rate"),
        )
    )


def largest_fastball_losses(
    pitches: DataFrame,
    year: int,
    top_n: int = TOP_N,
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> DataFrame:
    """Return the `top_n` appearances in `year` with the largest mean late-game drop from baseline fastball speed."""
    appearances = number_pitches(filter_by_years(pitches, [year]), settings)
    decay_df = with_features(
        appearances.at_least(settings.late_game_pitch), settings, ["fb_velocity_decay"]
    ).rows()
    late_decay = F.when(
        F.col(POSITION_COLUMN) >= settings.late_game_pitch, F.col("fb_velocity_decay")
    )
    losses_df = decay_df.groupBy(*APPEARANCE_KEY).agg(
        F.min_by("player_name", POSITION_COLUMN).alias("player_name"),
        F.count("*").alias("total_pitches"),
        F.avg(late_decay).alias("mean_late_decay"),
    )
    non_null_df = losses_df.filter(F.isnotnull("mean_late_decay"))
    return top_n_rows(
        non_null_df, [round_for_ranking("mean_late_decay"), *APPEARANCE_KEY], top_n
    ).select("place", *losses_df.columns)
