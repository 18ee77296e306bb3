"""Group pitches into appearances (one pitcher in one game) and number them in the order they were thrown."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.functions.dates import in_years
from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.operators.lookups import split_by_bloom_filter
from moundwatch.operators.sequences import (
    LENGTH_COL,
    WindowExtent,
    Sequences,
    number_sequences,
)
from moundwatch.schema import (
    APPEARANCE_KEY,
    PITCH_KEY,
    PITCH_ORDER_COLUMNS,
    POSITION_COLUMN,
    YEAR_COLUMN,
)
from moundwatch.session import materialize
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings

HAS_BARREL_FLAGS = "has_barrel_flags"
# Columns that reports take from an appearance's first pitch.
HEADER_COLUMNS = ("player_name", "game_date")


def clean_pitches(pitches: DataFrame) -> DataFrame:
    """Replace NaN with null and add defaults for the optional `player_name` and `barrel` columns if missing."""
    default_exprs = {
        "player_name": "CAST(pitcher AS string)",
        "barrel": "CAST(NULL AS double)",
    }
    missing_columns = {
        name: F.expr(expr)
        for name, expr in default_exprs.items()
        if name not in pitches.columns
    }
    return replace_nans_with_nulls(pitches).withColumns(missing_columns)


def deduplicate_pitches(
    pitches: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate pitches and replace NaN with null. If `columns` is given, return only those and the pitch key.

    Rows that share a pitch key are exact duplicates, so projecting first loses no pitches. Full rows are wide,
    so keys are counted first and only rows with a potentially duplicated key are shuffled.
    """
    if columns is not None:
        return replace_nans_with_nulls(pitches.select(*PITCH_KEY, *columns)).distinct()
    duplicate_keys_df = materialize(
        pitches.groupBy(*PITCH_KEY).count().filter(F.col("count") > 1).drop("count")
    )
    candidates_df, unique_df = split_by_bloom_filter(pitches, duplicate_keys_df)
    return replace_nans_with_nulls(unique_df).unionByName(
        replace_nans_with_nulls(candidates_df).distinct()
    )


def with_game_year(df: DataFrame) -> DataFrame:
    """Add `game_year`, the calendar year of `game_date`."""
    return df.withColumn(YEAR_COLUMN, F.year("game_date"))


def filter_by_years(df: DataFrame, years: Collection[int]) -> DataFrame:
    """Filter to rows with a `game_date` in `years`, pruning partitions if the table is partitioned by `game_year`."""
    filtered_df = df.filter(in_years("game_date", years))
    return (
        filtered_df.filter(F.col(YEAR_COLUMN).isin(list(years)))
        if YEAR_COLUMN in df.columns
        else filtered_df
    )


def has_appearance_key() -> Column:
    """Return whether both `game_pk` and `pitcher` are non-null."""
    return F.isnotnull("game_pk") & F.isnotnull("pitcher")


def number_pitches(
    pitches: DataFrame,
    settings: FeatureSettings = FEATURE_DEFAULTS,
    keys: Sequence[str] = APPEARANCE_KEY,
) -> Sequences:
    """Number the distinct pitches of each appearance in `game_pitch_num`, dropping rows with a null appearance key."""
    # `velocity_drop_max` is a rolling max over rolling means, so it needs a lookback of two windows.
    extent = WindowExtent(
        head=settings.baseline_pitches,
        behind=2 * (settings.window - 1),
        ahead=settings.horizon,
    )
    valid_df = clean_pitches(pitches).filter(has_appearance_key())
    numbered = number_sequences(
        valid_df,
        keys,
        PITCH_ORDER_COLUMNS,
        POSITION_COLUMN,
        extent,
        {HAS_BARREL_FLAGS: F.isnotnull("barrel")},
    )
    return numbered.with_columns({POSITION_COLUMN: F.col(POSITION_COLUMN).cast("int")})


def first_pitch_value(appearances: Sequences, column: str) -> Column:
    """Return the value of `column` on the appearance's first pitch, even if it is null."""
    return F.first(column).over(appearances.so_far())


def build_appearance_headers(
    pitches: DataFrame, settings: FeatureSettings = FEATURE_DEFAULTS
) -> DataFrame:
    """Return one row per appearance with its first pitch's player name and date, pitch count and length flags."""
    first_pitches_df = (
        number_pitches(pitches, settings).rows().filter(F.col(POSITION_COLUMN) == 1)
    )
    return first_pitches_df.select(
        *APPEARANCE_KEY,
        *HEADER_COLUMNS,
        F.col(LENGTH_COL).alias("total_pitches"),
        (F.col(LENGTH_COL) >= settings.min_pitches).alias("long_enough"),
        (F.col(LENGTH_COL) >= settings.late_game_pitch).alias("reaches_late_game"),
    )
