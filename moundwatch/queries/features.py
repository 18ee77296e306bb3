"""Queries on appearances, their window features and the fatigue label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundwatch.features import studies, windows
from moundwatch.features.appearances import (
    build_appearance_headers,
    clean_pitches,
    has_appearance_key,
    number_pitches,
    with_game_year,
)
from moundwatch.features.catalog import CATEGORIES, FEATURES
from moundwatch.features.labels import lookahead_columns, with_label
from moundwatch.functions.numbers import finite_or_null
from moundwatch.functions.pitch_values import pitch_values
from moundwatch.operators.drift import measure_drift
from moundwatch.plans import feature_table
from moundwatch.queries.inputs import open_warehouse
from moundwatch.schema import (
    LABEL_COLUMN,
    PITCH_KEY,
    POSITION_COLUMN,
    ROW_KEY,
    YEAR_COLUMN,
)
from moundwatch.settings import FEATURE_DEFAULTS
from moundwatch.sources.datasets import dataset_path, read_dataset

_PITCH_CLASS = [
    name for name in CATEGORIES["Velocity"] if "fb_" in name or "os_" in name
]
_ALL_PITCHES = [name for name in CATEGORIES["Velocity"] if name not in _PITCH_CLASS]


def pitch_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct pitches of each appearance consecutively, closing gaps in the source's numbering."""
    return (
        number_pitches(_pitches(spark, data_dir))
        .rows()
        .select(*PITCH_KEY, POSITION_COLUMN)
    )


def pitch_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pitch with the flags and values that the window features average."""
    value_columns = [
        column.alias(name) for name, column in pitch_values(FEATURE_DEFAULTS).items()
    ]
    pitches = clean_pitches(_pitches(spark, data_dir)).filter(has_appearance_key())
    return (
        with_game_year(pitches)
        .select(*PITCH_KEY, YEAR_COLUMN, *value_columns)
        .distinct()
    )


def appearance_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appearance's pitcher, date and length, and its eligibility for training and ranking."""
    return build_appearance_headers(_pitches(spark, data_dir))


def appearance_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven baseline means over the first 15 pitches of each appearance."""
    return windows.compute_appearance_baselines(_pitches(spark, data_dir))


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, dispersion, slope, decay and maximum drop of release speed."""
    return _features(spark, data_dir, _ALL_PITCHES)


def pitch_class_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fastball and offspeed velocity features separately, so a change in pitch mix is not mistaken for decay."""
    return _features(spark, data_dir, _PITCH_CLASS)


def spin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, dispersion, slope and decay of spin rate."""
    return _features(spark, data_dir, CATEGORIES["Spin Rate"])


def release_movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling variability of release point and pitch movement."""
    return _features(
        spark, data_dir, CATEGORIES["Release Point"] + CATEGORIES["Movement"]
    )


def location_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling plate location dispersion and in-zone rate."""
    return _features(spark, data_dir, CATEGORIES["Location"])


def contact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling contact quality and its increase since the start of the appearance."""
    return _features(
        spark, data_dir, CATEGORIES["Contact Quality"], leading=["is_barrel"]
    )


def workload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pitch count, strike rate and effective speed decay at each pitch."""
    return _features(spark, data_dir, CATEGORIES["Workload"])


def feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pitch, labelled or not, with its baselines and all 38 features at full precision, as used in scoring."""
    return _features(spark, data_dir, [*windows.BASELINE_SOURCE_COLUMNS, *FEATURES])


def forward_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookahead aggregates over the next 20 pitches, from which each pitch's label is derived."""
    appearances = number_pitches(_pitches(spark, data_dir))
    lookahead = lookahead_columns(appearances)
    return appearances.with_columns(lookahead).rows().select(*ROW_KEY, *lookahead)


def fatigue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitch's fatigue label: 1, 0, or null if the lookahead window has insufficient data."""
    return (
        with_label(number_pitches(_pitches(spark, data_dir)))
        .rows()
        .select(*ROW_KEY, LABEL_COLUMN)
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, force: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled pitches with their baselines and features as the training table, and read it back."""
    table = open_warehouse(spark, out_dir).features
    lineage = {"path": dataset_path(data_dir, "pitches")}
    return feature_table.build_feature_table(
        _pitches(spark, data_dir), table, force=force, source=lineage
    ).drop(YEAR_COLUMN)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class balance when pitches without measured contact are excluded versus treated as soft contact."""
    return studies.label_distribution(_pitches(spark, data_dir))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels for 27 combinations of horizon, speed drop threshold and contact increase threshold."""
    return studies.label_sensitivity(_pitches(spark, data_dir))


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well fastball decay separates the label classes with windows of 5, 10, 15 and 30 pitches."""
    return studies.decay_by_window_length(_pitches(spark, data_dir))


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each step from the stored pitches to the training table."""
    return studies.row_funnel(_pitches(spark, data_dir))


def fatigue_by_pitch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed loss, spin loss and fatigue rate by year and pitch count."""
    return studies.fatigue_by_pitch_count(_pitches(spark, data_dir))


def fastball_loss_ranking(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the 20 appearances in `year` with the largest late-game fastball speed loss; requires no model."""
    return studies.largest_fastball_losses(_pitches(spark, data_dir), year)


def event_drift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same baseline and rolling window statistics to each user's sequence of event values."""
    events = (
        read_dataset(spark, data_dir, "events")
        .filter(F.isnotnull("user_id") & F.isnotnull("ts"))
        .select(
            "user_id", "ts", "event_id", finite_or_null(F.col("value")).alias("value")
        )
    )
    window_size = FEATURE_DEFAULTS.window
    baseline_rows = FEATURE_DEFAULTS.baseline_pitches
    drift = measure_drift(
        events,
        ["user_id"],
        ["ts", "event_id", "value"],
        "value",
        window_size,
        baseline_rows,
    )
    return drift.select(
        "user_id",
        "seq",
        "event_id",
        "roll_mean",
        "roll_std",
        "roll_slope",
        "baseline",
        "drift",
    )


def _pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "pitches")


def _features(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    leading: Sequence[str] = (),
) -> DataFrame:
    appearances = windows.with_features(
        number_pitches(_pitches(spark, data_dir)), names=names
    )
    return appearances.rows().select(*ROW_KEY, *leading, *names)
