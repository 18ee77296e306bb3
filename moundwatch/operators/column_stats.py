"""Statistics of many numeric columns at once: moments, quantile sketches and exact medians.

Each result has one row per group and column, with the column's name in `feature`. Values are cast to double,
and NaN counts as missing. Group columns must not be null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.functions.numbers import finite_or_null
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.operators.ordering import running_totals

_COLUMN_INDEX_COL = "_column_no"
# Ranks from a KLL sketch of this size have a standard error below 0.0003, so the margin exceeds eight standard errors.
_BRACKET_SKETCH_SIZE = 4096
_BRACKET_MARGIN = 0.0025


def column_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `mean_value`, sample `std_value`, `population_std`, `min_value` and `max_value` for each column."""
    moments_df = (
        _unpivot_columns(df, columns, group_cols)
        .groupBy(*group_cols, _COLUMN_INDEX_COL)
        .agg(
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.stddev_pop("value").alias("population_std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return _with_feature_names(moments_df, columns)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Compute `n_values`, `n_missing` and approximate `quantiles` per column; rank error is at most 1 / `accuracy`."""
    quantiles = F.percentile_approx("value", list(probabilities), accuracy).alias(
        "quantiles"
    )
    return _with_feature_names(
        _unpivot_columns(df, columns, ())
        .groupBy(_COLUMN_INDEX_COL)
        .agg(*_counts(), quantiles),
        columns,
    )


def column_medians(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_values`, `n_missing` and the exact `median_value` for each column.

    Spark's `median` collects all distinct values of a column in one task. Instead, a first scan uses a quantile sketch
    to find a narrow bracket around the median. A second scan only counts the values outside the bracket, so about
    0.5% of the values are shuffled and ranked.
    """
    keys = [*group_cols, _COLUMN_INDEX_COL]
    values_df = _unpivot_columns(df, columns, group_cols)
    brackets_df = broadcast_if_small(_estimate_median_brackets(values_df, keys))
    max_n_values = brackets_df.agg(F.max("n_values")).first()[0] or 0

    value, bracket = F.col("value"), F.col("bracket")
    collapsed = (
        F.when(value < bracket[0], -math.inf)
        .when(value > bracket[1], math.inf)
        .otherwise(value)
    )
    counts_df = (
        values_df.join(brackets_df, keys)
        .groupBy(*keys, "n_values", "n_missing", collapsed.alias("value"))
        .count()
    )
    ranked_df = running_totals(
        counts_df,
        keys,
        [F.asc_nulls_last("value")],
        {"last_rank": F.col("count")},
        largest_group=math.ceil(3 * _BRACKET_MARGIN * max_n_values) + 5,
    )

    doubled_rank = 2 * F.col("last_rank")
    lower_median = F.min(F.when(doubled_rank >= F.col("n_values"), value))
    upper_median = F.min(F.when(doubled_rank > F.col("n_values"), value))
    median = _assert_within_bracket(lower_median / 2 + upper_median / 2).alias(
        "median_value"
    )
    return _with_feature_names(
        ranked_df.groupBy(*keys, "n_values", "n_missing").agg(median), columns
    )


def median_by_column(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact medians keyed by column name, omitting columns that have no values."""
    medians = (
        dict(column_medians(df, columns).select("feature", "median_value").collect())
        if columns
        else {}
    )
    return {name: medians[name] for name in columns if medians.get(name) is not None}


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    casts_sql = ", ".join(f"CAST(`{name}` AS double)" for name in columns)
    unpivoted_df = df.select(
        *group_cols,
        F.posexplode(F.expr(f"array({casts_sql})")).alias(_COLUMN_INDEX_COL, "value"),
    )
    return unpivoted_df.withColumn("value", finite_or_null(F.col("value")))


def _counts() -> list[Column]:
    return [
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_missing"),
    ]


def _estimate_median_brackets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sketch = F.kll_sketch_agg_double("value", _BRACKET_SKETCH_SIZE).alias("sketch")
    bounds = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([0.5 - _BRACKET_MARGIN, 0.5 + _BRACKET_MARGIN])
    )
    sketches_df = values_df.groupBy(*keys).agg(*_counts(), sketch)
    return sketches_df.withColumn(
        "bracket", F.when(F.col("n_values") > 0, bounds)
    ).drop("sketch")


def _assert_within_bracket(median: Column) -> Column:
    """Raise an error instead of returning a wrong median if the sketch exceeds its error bound."""
    error = F.raise_error(F.lit("A quantile sketch failed to bracket the median."))
    return F.when(F.abs(median) >= math.inf, error).otherwise(median)


def _with_feature_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stats_df.withColumn(
        "feature", F.get(F.lit(list(columns)), F.col(_COLUMN_INDEX_COL))
    ).drop(_COLUMN_INDEX_COL)
