"""Find runs of consecutive positions (the gaps-and-islands problem)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.session import max_group_rows


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Return each key's maximal runs, with their `first` and `last` position, `length` and `peak` of `value_col`.

    Positions must be unique within a key. Runs are first found within blocks of positions, so no task processes more
    than one block of a key. Only runs that touch a block boundary are then considered for merging across blocks.
    """
    block_size = max_group_rows(df.sparkSession)
    unit_runs = df.select(
        *keys,
        F.col(position_col).alias("first"),
        F.col(position_col).alias("last"),
        F.lit(1).alias("length"),
        F.col(value_col).alias("peak"),
    )
    block_runs = _merge_adjacent_runs(
        unit_runs, keys, F.floor(F.col("first") / block_size)
    )
    is_interior = (F.pmod("first", block_size) != 0) & (
        F.pmod("last", block_size) != block_size - 1
    )
    return _merge_adjacent_runs(block_runs, keys, F.when(is_interior, F.col("first")))


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], scope: Column
) -> DataFrame:
    """Merge adjacent runs within each key and scope. Adjacent runs have the same number of missing positions before them."""
    running_window = (
        Window.partitionBy(*keys, "_scope")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs.withColumn("_scope", scope)
        .withColumn("_gaps", F.col("last") - F.sum("length").over(running_window))
        .groupBy(*keys, "_scope", "_gaps")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            F.max("peak").alias("peak"),
        )
        .drop("_scope", "_gaps")
    )
