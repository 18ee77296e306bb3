"""Early-game baselines and trailing-window features.

Aggregates ignore nulls, but a pitch with a null value still occupies a row in the window frame. Baselines cover the
first `baseline_pitches` pitches of an appearance, so for pitches in that range the baseline includes later pitches.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import HAS_BARREL_FLAGS, number_pitches
from moundwatch.features.catalog import FEATURES
from moundwatch.functions.pitch_values import (
    fallback_barrel,
    fastball_speed,
    offspeed_speed,
    pitch_values,
)
from moundwatch.operators.sequences import Sequences
from moundwatch.operators.trailing import (
    trailing_mean,
    trailing_rate,
    trailing_slope,
    trailing_std,
)
from moundwatch.schema import APPEARANCE_KEY, POSITION_COLUMN
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings

# Each baseline is the mean of a per-pitch column over the first `baseline_pitches` pitches of the appearance.
BASELINE_SOURCE_COLUMNS = {
    "baseline_velocity": "release_speed",
    "baseline_velocity_fb": "fastball_speed",
    "baseline_velocity_os": "offspeed_speed",
    "baseline_spin_rate": "release_spin_rate",
    "baseline_hc_rate": "is_hard_contact",
    "baseline_xwoba": "xwoba_fill",
    "baseline_barrel_rate": "fallback_barrel",
}

# A feature named `roll_<stem>_<statistic>` applies that aggregate to the stem's source column over the trailing window.
_ROLLING_AGGREGATES = {
    "mean": trailing_mean,
    "rate": trailing_rate,
    "std": trailing_std,
    "slope": trailing_slope,
}
_STEM_TO_COLUMN = {
    "velocity": "release_speed",
    "fb_velocity": "fastball_speed",
    "os_velocity": "offspeed_speed",
    "eff_speed": "effective_speed",
    "spin": "release_spin_rate",
    "relx": "release_pos_x",
    "relz": "release_pos_z",
    "ext": "release_extension",
    "pfxx": "pfx_x",
    "pfxz": "pfx_z",
    "move": "movement_mag",
    "platex": "plate_x",
    "platez": "plate_z",
    "in_zone": "in_zone",
    "hc": "is_hard_contact",
    "xwoba": "xwoba_fill",
    "barrel": "is_barrel",
    "ld": "is_line_drive",
    "strike": "is_strike",
}

# Each drift feature is a trailing mean minus its baseline.
_DRIFT_FEATURES = {
    "velocity_decay": ("roll_velocity_mean", "baseline_velocity"),
    "fb_velocity_decay": ("roll_fb_velocity_mean", "baseline_velocity_fb"),
    "os_velocity_decay": ("roll_os_velocity_mean", "baseline_velocity_os"),
    "spin_decay": ("roll_spin_mean", "baseline_spin_rate"),
    "hc_rate_rise": ("roll_hc_rate", "baseline_hc_rate"),
    "xwoba_rise": ("roll_xwoba_mean", "baseline_xwoba"),
}
_FEATURE_DEPENDENCIES = {
    **_DRIFT_FEATURES,
    "velocity_drop_max": ("roll_velocity_mean",),
    "eff_speed_decay": ("roll_eff_speed_mean",),
}


def with_features(
    appearances: Sequences,
    settings: FeatureSettings = FEATURE_DEFAULTS,
    names: Collection[str] = FEATURES,
) -> Sequences:
    """Add the per-pitch columns and the requested features and baselines, in two window passes over the sorted rows."""
    unknown_names = set(names) - {*FEATURES, *BASELINE_SOURCE_COLUMNS}
    if unknown_names:
        raise ValueError(f"Unknown features: {', '.join(sorted(unknown_names))}")
    required_columns = list(
        dict.fromkeys(
            column
            for name in names
            for column in (*_FEATURE_DEPENDENCIES.get(name, ()), name)
        )
    )
    return (
        appearances.with_columns(_per_pitch_columns(settings))
        .with_columns(_first_pass_columns(appearances, settings, required_columns))
        .with_columns(_second_pass_columns(appearances, settings, required_columns))
    )


def compute_appearance_baselines(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return one row per appearance, regardless of its length, with its seven baselines."""
    early_pitches_df = (
        number_pitches(pitches, settings)
        .rows()
        .filter(F.col(POSITION_COLUMN) <= settings.baseline_pitches)
    )
    baseline_aggs = [
        F.avg(source_column).alias(name)
        for name, source_column in BASELINE_SOURCE_COLUMNS.items()
    ]
    return (
        early_pitches_df.withColumns(_per_pitch_columns(settings))
        .groupBy(*APPEARANCE_KEY)
        .agg(*baseline_aggs)
    )


def _per_pitch_columns(settings: FeatureSettings) -> dict[str, Column]:
    # If any pitch in an appearance has a non-null barrel flag, use the source's flags for the whole appearance.
    source_barrel = F.when(F.col(HAS_BARREL_FLAGS), F.coalesce("barrel", F.lit(0.0)))
    return pitch_values(settings) | {
        "fastball_speed": fastball_speed(settings),
        "offspeed_speed": offspeed_speed(settings),
        "is_barrel": source_barrel.otherwise(fallback_barrel(settings)),
        "pitch_count": F.col(POSITION_COLUMN).cast("double"),
    }


def _first_pass_columns(
    appearances: Sequences, settings: FeatureSettings, names: Collection[str]
) -> dict[str, Column]:
    columns = {}
    for name in names:
        if name in BASELINE_SOURCE_COLUMNS:
            columns[name] = appearances.head_mean(
                F.col(BASELINE_SOURCE_COLUMNS[name]), settings.baseline_pitches
            )
        elif name.startswith("roll_"):
            stem, _, statistic = name.removeprefix("roll_").rpartition("_")
            columns[name] = _ROLLING_AGGREGATES[statistic](
                appearances, F.col(_STEM_TO_COLUMN[stem]), settings.window
            )
    return columns


def _second_pass_columns(
    appearances: Sequences, settings: FeatureSettings, names: Collection[str]
) -> dict[str, Column]:
    columns = {
        name: F.col(mean) - F.col(baseline)
        for name, (mean, baseline) in _DRIFT_FEATURES.items()
        if name in names
    }
    if "velocity_drop_max" in names:
        velocity_drop = F.col("roll_velocity_mean") - F.col("release_speed")
        columns["velocity_drop_max"] = F.max(velocity_drop).over(
            appearances.trailing(settings.window)
        )
    if "eff_speed_decay" in names:
        # Unlike the other baselines, this one averages the early trailing means rather than the raw speeds.
        rolling_mean = F.col("roll_eff_speed_mean")
        columns["eff_speed_decay"] = rolling_mean - appearances.head_mean(
            rolling_mean, settings.baseline_pitches
        )
    return columns
