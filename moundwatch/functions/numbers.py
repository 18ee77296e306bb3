"""Numeric helpers for missing values, ratios and floating-point precision.

Spark sorts NaN above every number and propagates it through sums, so NaN is converted to null on input.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Return `value`, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step` without floating-point arithmetic."""
    return value - F.pmod(value, F.lit(step))


def round_for_ranking(value: Column | str) -> Column:
    """Round `value` to 9 decimal places so that floating-point summation order cannot affect a ranking."""
    return F.round(value, 9)


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return _transform_columns_by_type(
        df, ("float", "double"), "nanvl({column}, CAST(NULL AS {kind}))"
    )


def cast_doubles_to_floats(df: DataFrame) -> DataFrame:
    """Cast all double columns to 32-bit floats, halving their storage size."""
    return _transform_columns_by_type(df, ("double",), "CAST({column} AS float)")


def _transform_columns_by_type(
    df: DataFrame, dtypes: tuple[str, ...], template: str
) -> DataFrame:
    def build_expr(column: str, dtype: str) -> str:
        return (
            f"{template.format(column=column, kind=dtype)} AS {column}"
            if dtype in dtypes
            else column
        )

    return df.selectExpr(*(build_expr(f"`{name}`", dtype) for name, dtype in df.dtypes))
