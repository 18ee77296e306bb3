"""Running totals and row numbers over groups of any size, including the whole table.

A plain window sends each group to a single task. These functions range-partition the rows into evenly sized slices,
accumulate within each slice, and then add the totals of the preceding slices as offsets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.session import materialize, max_group_rows, shuffle_partitions

_SLICE_COL = "_slice"
_GROUP_COL = "_group"
_SERIAL_COL = "_serial"
_GROUP_HASH_COL = "_group_hash"
_VALUE_COL = "_value"
_SAMPLES_PER_SLICE = 100


def total_column_name(name: str) -> str:
    """Return the name of the group total column for the running total column `name`."""
    return f"{name}_total"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    largest_group: int | None = None,
) -> DataFrame:
    """Add each measure's running total within its group, and its group total in `total_column_name(name)`.

    `order_by` must be unique within a group. `largest_group` is an optional upper bound on the group size; if that
    many rows fit in one task, a plain window is used.
    """
    if _groups_fit_in_task(df, group_cols, largest_group):
        return df.withColumns(_window_sums(group_cols, order_by, measures))

    # Every action resamples the range boundaries, so materialize the slices before reading them twice.
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    sliced = materialize(
        partitioned.withColumns(
            {_SLICE_COL: F.spark_partition_id(), _GROUP_COL: F.struct(*group_cols)}
        )
    )
    return _accumulate_with_offsets(
        sliced,
        _compute_slice_offsets(sliced, measures),
        group_cols,
        order_by,
        measures,
        df.columns,
    )


def running_totals_by_value(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    measures: Mapping[str, Column],
    largest_group: int | None = None,
) -> DataFrame:
    """`running_totals` in the ascending order of one numeric `value`, with one shuffle of the rows instead of two.

    Spark's own range partitioning tells a row's slice only after moving it, and a window then moves it again. Here the
    edges of the slices come from a sample of about 100 rows per task, so each row is sent straight to its slice.
    """
    if _groups_fit_in_task(df, group_cols, largest_group):
        return df.withColumns(_window_sums(group_cols, [value], measures))

    # Nulls sort before all numbers.
    sort_key = {
        _GROUP_HASH_COL: F.xxhash64(F.lit(0), *group_cols),
        _VALUE_COL: F.coalesce(value.cast("double"), F.lit(-math.inf)),
    }
    keyed = materialize(df).withColumns(sort_key | {_GROUP_COL: F.struct(*group_cols)})
    boundaries = _compute_slice_boundaries(keyed)
    sliced = _assign_slices(keyed, boundaries).drop(*sort_key)
    shuffled = sliced.repartitionById(len(boundaries) + 1, _SLICE_COL)
    return _accumulate_with_offsets(
        shuffled,
        _compute_slice_offsets(sliced, measures),
        group_cols,
        [value],
        measures,
        df.columns,
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add the 1-based row number within each group as `name`, and the group size as `total_column_name(name)`."""
    return (
        running_totals(df, group_cols, order_by, {name: F.lit(1)})
        if group_cols
        else _with_global_row_numbers(df, order_by, name)
    )


def _with_global_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows within each sorted slice and add a per-slice offset, avoiding a window and a second shuffle."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COL: F.spark_partition_id(),
                _SERIAL_COL: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, n_rows = {}, 0
    for slice_id, first_serial, size in sorted(
        sliced.groupBy(_SLICE_COL).agg(F.min(_SERIAL_COL), F.count("*")).collect()
    ):
        offsets[slice_id], n_rows = n_rows + 1 - first_serial, n_rows + size
    offsets_sql = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    row_number = F.col(_SERIAL_COL) + F.get(F.expr(f"array({offsets_sql})"), _SLICE_COL)
    return sliced.select(
        *df.columns,
        row_number.alias(name),
        F.lit(n_rows).cast("long").alias(total_column_name(name)),
    )


def _groups_fit_in_task(
    df: DataFrame, group_cols: Sequence[str], largest_group: int | None
) -> bool:
    return (
        bool(group_cols)
        and largest_group is not None
        and largest_group <= max_group_rows(df.sparkSession)
    )


def _compute_slice_boundaries(df: DataFrame) -> list[tuple[int, float]]:
    """Return the sorted (group hash, value) lower bounds of every slice after the first, estimated from a sample."""
    spark, n_rows = df.sparkSession, df.count()
    n_slices = max(
        2, min(shuffle_partitions(spark), math.ceil(n_rows / max_group_rows(spark)))
    )
    fraction = min(1.0, _SAMPLES_PER_SLICE * n_slices / max(n_rows, 1))
    sample = sorted(
        df.select(_GROUP_HASH_COL, _VALUE_COL)
        .sample(fraction, seed=0)
        .filter(~F.isnan(_VALUE_COL))
        .collect()
    )
    return (
        sorted(
            {
                sample[len(sample) * slice_id // n_slices]
                for slice_id in range(1, n_slices)
            }
        )
        if sample
        else []
    )


def _assign_slices(df: DataFrame, boundaries: Sequence[tuple[int, float]]) -> DataFrame:
    """Add the slice ID, the number of boundaries at or below a row's sort key, using a codegen-friendly binary search."""
    hashes = F.expr(
        f"array({', '.join(f'{group_hash}L' for group_hash, _ in boundaries)})"
    )
    values = F.split(F.lit(",".join(repr(value) for _, value in boundaries)), ",").cast(
        "array<double>"
    )
    row_hash = F.col(_GROUP_HASH_COL)
    sliced = df.withColumn(_SLICE_COL, F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        candidate = F.col(_SLICE_COL) + 2**power
        boundary_hash = F.get(hashes, candidate - 1)
        boundary_value = F.get(values, candidate - 1)
        is_at_or_above = (row_hash > boundary_hash) | (
            (row_hash == boundary_hash) & (F.col(_VALUE_COL) >= boundary_value)
        )
        sliced = sliced.withColumn(
            _SLICE_COL, F.when(is_at_or_above, candidate).otherwise(F.col(_SLICE_COL))
        )
    return sliced


def _accumulate_with_offsets(
    sliced: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    columns: Sequence[str],
) -> DataFrame:
    """Select `columns`, followed by the per-slice window sums with the `offsets` from other slices added."""
    local_sums = _window_sums((_SLICE_COL, *group_cols), order_by, measures)
    # Only one group can span each boundary, so the broadcast side has at most two rows per shuffle partition.
    joined = sliced.withColumns(local_sums).join(
        F.broadcast(offsets), [_SLICE_COL, _GROUP_COL], "left"
    )
    global_sums = [
        (F.col(name) + F.coalesce(f"_other_{name}", F.lit(0))).alias(name)
        for name in local_sums
    ]
    return joined.select(*columns, *global_sums)


def _window_sums(
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }
    return running_sums | {
        total_column_name(name): F.sum(measure).over(full_window)
        for name, measure in measures.items()
    }


def _compute_slice_offsets(
    sliced: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """For each slice of a multi-slice group, return the group's sums over preceding slices and over all other slices."""
    subtotals = sliced.groupBy(_SLICE_COL, _GROUP_COL).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    sums = _window_sums(
        [_GROUP_COL], [_SLICE_COL], {name: F.col(name) for name in measures}
    )
    offsets = [
        (sums[column] - F.col(name)).alias(f"_other_{column}")
        for name in measures
        for column in (name, total_column_name(name))
    ]
    n_slices = F.count("*").over(Window.partitionBy(_GROUP_COL)).alias("_pieces")
    return (
        subtotals.select(_SLICE_COL, _GROUP_COL, n_slices, *offsets)
        .filter("_pieces > 1")
        .drop("_pieces")
    )
