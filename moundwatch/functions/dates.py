"""Date and timestamp helpers that are independent of the session time zone."""

import operator
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_years(date_col: str, years: Collection[int]) -> Column:
    """Check whether a date column falls in one of `years`, using range predicates to allow Parquet filter pushdown."""
    start_years = sorted({year for year in years if year - 1 not in years})
    end_years = sorted({year for year in years if year + 1 not in years})
    year_ranges = zip(start_years, end_years, strict=True)
    predicates = (
        F.col(date_col).between(date(start, 1, 1), date(end, 12, 31))
        for start, end in year_ranges
    )
    return reduce(operator.or_, predicates, F.lit(False))


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a `timestamp_ntz` column to the hour."""
    return F.expr(
        f"CAST(CAST(`{ts_col}` AS date) AS timestamp_ntz) + make_dt_interval(0, hour(`{ts_col}`))"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` for two `timestamp_ntz` columns as an exact decimal number of seconds."""
    return (end - start).cast("decimal(20, 6)")


def to_epoch_micros(ts_col: str) -> Column:
    """Convert a `timestamp_ntz` column to microseconds since the Unix epoch."""
    return (
        seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col(ts_col)) * 1_000_000
    ).cast("bigint")


def from_epoch_micros(micros_col: str) -> Column:
    """Convert microseconds since the Unix epoch to `timestamp_ntz`. Inverse of `to_epoch_micros`."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * `{micros_col}`"
    )
