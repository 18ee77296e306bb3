"""Impute missing values with the exact median of their group.

Groups that fit in one task use a window function; larger groups use a distributed median computation and a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.operators.column_stats import column_medians
from moundwatch.operators.groups import find_oversized_groups
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.operators.sequences import Sequences
from moundwatch.session import materialize


def fill_with_group_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in each double column with its group median. Nulls remain if the group has no values."""
    oversized_keys = find_oversized_groups(df, keys)
    if oversized_keys is None:
        return _fill_using_window(df, keys, columns)
    small_df, large_df = (
        df.join(oversized_keys, list(keys), how).select(*df.columns)
        for how in ("anti", "semi")
    )
    return _fill_using_window(small_df, keys, columns).unionByName(
        _fill_using_join(large_df, keys, columns)
    )


def fill_with_sequence_medians(
    sequences: Sequences, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return the keys, `keep_cols` and median-imputed `columns`. Unsplit sequences need no additional shuffle."""
    keys = sequences.keys
    output_cols = [*sequences.keys, *keep_cols, *columns]
    if sequences.oversized is None or not columns:
        return _fill_using_window(sequences.rows().select(output_cols), keys, columns)
    small_df, large_df = (
        sequences.only(is_split).rows().select(output_cols)
        for is_split in (False, True)
    )
    return _fill_using_window(small_df, keys, columns).unionByName(
        _fill_using_join(large_df, keys, columns)
    )


def _fill_using_window(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: F.coalesce(name, F.median(name).over(group_window)) for name in columns}
    )


def _fill_using_join(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    df = materialize(df)
    median_map = F.map_from_entries(
        F.collect_list(F.struct("feature", "median_value"))
    ).alias("_medians")
    medians_df = column_medians(df, columns, keys).groupBy(*keys).agg(median_map)
    joined_df = df.join(broadcast_if_small(medians_df), list(keys))
    return joined_df.withColumns(
        {name: F.coalesce(name, F.col("_medians")[name]) for name in columns}
    ).drop("_medians")
