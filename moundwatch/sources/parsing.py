"""Parse raw extract lines and columnar extracts into typed pitch records."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.functions import csv_text
from moundwatch.functions.numbers import finite_or_null
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.schema import PITCH_COLUMNS, pitch_columns_of_type

log = logging.getLogger(__name__)

# The source of an accepted line. Deduplication keeps the first record of each pitch in this sort order.
LINEAGE_COLUMNS = ("season", "file_id", "line_id")
_REQUIRED_COLUMNS = ("game_pk", "game_date", "at_bat_number", "pitch_number")
_PARSERS_BY_TYPE: dict[str, Callable[[Column], Column]] = {
    "bigint": csv_text.to_integer,
    "double": csv_text.to_double,
    "date": csv_text.to_date,
    "string": lambda text: text,
}


def header_names() -> Column:
    """Return the column names in a file's `header`."""
    return F.split("header", ",")


def missing_columns() -> Column:
    """Return the pitch columns missing from a file's `header`, in schema order."""
    return F.array_except(_column_names_array(PITCH_COLUMNS), header_names())


def extra_columns() -> Column:
    """Return the names in a file's `header` that are not pitch columns, in header order."""
    return F.array_except(header_names(), _column_names_array(PITCH_COLUMNS))


def build_file_layouts(files_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Build per-file parsing metadata: the season's dates, the field count and the index of each pitch column."""

    def get_index(name: Column) -> Column:
        return F.array_position(header_names(), name).cast("int") - 1

    index_cols = [
        F.transform(_column_names_array(pitch_columns_of_type(dtype)), get_index).alias(
            f"{dtype}_places"
        )
        for dtype in _PARSERS_BY_TYPE
    ]
    layouts_df = files_df.select(
        "file_id", "season", F.size(header_names()).alias("n_fields"), *index_cols
    )
    return broadcast_if_small(
        layouts_df.join(
            calendar_df.select("season", "start_date", "end_date"), "season", "left"
        )
    )


def parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse each line into lineage columns and 41 typed columns. Rejected rows get a `reason` and keep their `line`.

    The reason is the first match among `malformed`, `missing_key` and `out_of_season`. Unparseable values in
    optional columns become null. No shuffle is needed if `layouts_df` is broadcast.
    """
    max_fields = layouts_df.agg(F.max("n_fields")).first()[0] or 0
    exprs = [
        f"{dtype}_values[{pitch_columns_of_type(dtype).index(name)}] AS {name}"
        for name, dtype in PITCH_COLUMNS.items()
    ]
    typed_df = (
        lines_df.join(layouts_df, "file_id", "left")
        .withColumn(
            "record",
            csv_text.parse_csv_line(F.col("line"), F.col("n_fields"), max_fields),
        )
        .withColumn("fields", F.array("record.*"))
        .withColumns(
            {
                f"{dtype}_values": _parse_values_of_type(dtype)
                for dtype in _PARSERS_BY_TYPE
            }
        )
        .selectExpr("*", *exprs)
    )
    well_formed = csv_text.is_complete_record(F.col("fields"), F.col("n_fields"))
    in_season = F.col("game_date").between(F.col("start_date"), F.col("end_date"))
    reason = (
        F.when(~well_formed.eqNullSafe(True), "malformed")
        .when(has_missing_key(), "missing_key")
        .when(~in_season.eqNullSafe(True), "out_of_season")
    )
    # Emit the reason from a generator to block predicate pushdown, which would parse the lines again.
    validated_df = typed_df.withColumn("reason", F.explode(F.array(reason)))
    rejected_line = "if(reason IS NULL, NULL, line) AS line"
    return validated_df.selectExpr(
        "line_id", "file_id", "season", "reason", rejected_line, *PITCH_COLUMNS
    )


def has_missing_key() -> Column:
    """Return whether any column required to identify a pitch is null. The pitcher is not required."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS))


def select_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid pitches with their lineage columns."""
    return parsed_df.filter(F.isnull("reason")).drop("reason", "line")


def select_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their lineage columns and rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        "line_id", "file_id", "season", "reason", "line"
    )


def conform_pitches(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Conform a columnar extract to the 41-column pitch schema and append `extra_cols`.

    Other columns are dropped, missing ones are logged and set to null, and strings are parsed as in `parse_lines`.
    """
    dtypes = dict(df.dtypes)
    missing = [name for name in PITCH_COLUMNS if name not in dtypes]
    if missing:
        log.warning("An extract lacks these columns: %s", ", ".join(missing))

    def cast_column(name: str, dtype: str) -> Column:
        if name in missing:
            return F.lit(None).cast(dtype)
        value = (
            _PARSERS_BY_TYPE[dtype](F.col(name))
            if dtypes[name] == "string"
            else F.col(name).try_cast(dtype)
        )
        if dtype == "bigint" and dtypes[name] != "string":
            return F.when(value == F.col(name), value)
        return finite_or_null(value) if dtype == "double" else value

    return df.select(
        *(
            cast_column(name, dtype).alias(name)
            for name, dtype in PITCH_COLUMNS.items()
        ),
        *extra_cols,
    )


def _parse_values_of_type(dtype: str) -> Column:
    """Parse all columns of one type into an array. Looping keeps the generated code small enough to JIT-compile."""
    raw_values = F.transform(f"{dtype}_places", lambda index: F.get("fields", index))
    values = F.transform(raw_values, _PARSERS_BY_TYPE[dtype])
    return F.transform(values, finite_or_null) if dtype == "double" else values


def _column_names_array(columns: Iterable[str]) -> Column:
    return F.split(F.lit(",".join(columns)), ",")
