"""Expose the flags, features and label as SQL functions and views for ad hoc analysis.

The functions are SQL UDFs, so Spark inlines them: a query that calls them runs no Python and computes only
the features it references.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from moundwatch.features.appearances import number_pitches, with_game_year
from moundwatch.features.catalog import FEATURES
from moundwatch.features.labels import with_label
from moundwatch.features.windows import BASELINE_SOURCE_COLUMNS, with_features
from moundwatch.functions.pitch_values import Formula, pitch_formulas, string_literal
from moundwatch.operators.sequences import LENGTH_COL
from moundwatch.schema import (
    LABEL_COLUMN,
    PITCH_COLUMNS,
    POSITION_COLUMN,
    YEAR_COLUMN,
    to_ddl,
    pitch_columns_of_type,
)
from moundwatch.settings import FEATURE_DEFAULTS, FeatureSettings

_YEAR_FORMULA = Formula(
    ("game_date",), "year(game_date)", "The calendar year of a game."
)
_MEASUREMENT = re.compile(rf"\b(?:{'|'.join(pitch_columns_of_type('double'))})\b")


def register_flags(
    spark: SparkSession,
    settings: FeatureSettings = FEATURE_DEFAULTS,
    database: str | None = None,
) -> list[str]:
    """Register a SQL UDF for each pitch flag, such as `in_zone(plate_x, plate_z)`, and return the function names.

    The functions accept raw columns and treat NaN as null. They are session-scoped, or persisted in the catalog if
    `database` is given. Calling this again replaces them. `DESCRIBE FUNCTION EXTENDED` shows each one's description.
    """
    function_type, prefix = (
        ("FUNCTION", f"{_validate_identifier(database)}.")
        if database
        else ("TEMPORARY FUNCTION", "")
    )
    formulas = pitch_formulas(settings) | {YEAR_COLUMN: _YEAR_FORMULA}
    for name, formula in formulas.items():
        parameters = to_ddl(
            {column: PITCH_COLUMNS[column] for column in formula.inputs}
        )
        body = _MEASUREMENT.sub(r"nanvl(\g<0>, NULL)", formula.sql)
        comment = string_literal(formula.meaning)
        spark.sql(
            f"CREATE OR REPLACE {function_type} {prefix}{name}({parameters}) COMMENT {comment} RETURN {body}"
        )
    return [prefix + name for name in formulas]


def register_pitches(
    pitches: DataFrame,
    prefix: str = "pitch",
    settings: FeatureSettings = FEATURE_DEFAULTS,
) -> None:
    """Register temporary views and table functions over a pitch table, along with the UDFs from `register_flags`.

    - The view `<prefix>_features` has one row per distinct pitch with a non-null appearance key: the source columns,
      `game_year`, `game_pitch_num`, `total_pitches`, the baselines, the 38 features and the label.
    - The view `<prefix>_baselines` has one row per appearance.
    - The table function `<prefix>_appearance(game, thrower)` returns the features of one appearance, and
      `<prefix>_history(thrower)` those of one pitcher. Their filters are pushed down to the table scan.
    """
    spark = pitches.sparkSession
    prefix = _validate_identifier(prefix)
    register_flags(spark, settings)
    labelled = with_label(number_pitches(pitches, settings), settings)
    enriched_df = with_game_year(
        with_features(labelled, settings, [*BASELINE_SOURCE_COLUMNS, *FEATURES]).rows()
    )
    source_columns = [column for column in PITCH_COLUMNS if column in pitches.columns]
    features_df = enriched_df.selectExpr(
        *source_columns,
        YEAR_COLUMN,
        POSITION_COLUMN,
        f"{LENGTH_COL} AS total_pitches",
        *BASELINE_SOURCE_COLUMNS,
        *FEATURES,
        LABEL_COLUMN,
    )
    features_df.createOrReplaceTempView(f"{prefix}_features")
    baselines_df = features_df.filter(f"{POSITION_COLUMN} = 1").select(
        "game_pk", "pitcher", "total_pitches", *BASELINE_SOURCE_COLUMNS
    )
    baselines_df.createOrReplaceTempView(f"{prefix}_baselines")

    table_functions = {
        "appearance(game BIGINT, thrower BIGINT)": "game_pk = game AND pitcher = thrower",
        "history(thrower BIGINT)": "pitcher = thrower",
    }
    for signature, condition in table_functions.items():
        query = f"SELECT * FROM {prefix}_features WHERE {condition}"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}_{signature} RETURNS TABLE RETURN {query}"
        )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} cannot be used as a name in SQL.")
    return name
