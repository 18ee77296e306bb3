"""Prefix and suffix scans over ordered rows, such as the previous or next non-null value.

A group that fits in one task costs one shuffle and one sort. Larger groups are range-partitioned into slices that are
scanned independently. The same scan over one summary row per slice then supplies the carry from the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moundwatch.operators.groups import find_oversized_groups
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.session import materialize, shuffle_partitions

_GROUP_COL = "_scan_group"
_SLICE_COL = "_scan_slice"
_CARRY_COL = "_scan_beyond"


@dataclass(frozen=True)
class Scan:
    """Specification of a scan over `value` that can be computed slice by slice.

    `along` builds the window expression. `summary` aggregates a slice, given each row's value and sort key. `extend`
    combines the result within a slice with the carry from the other slices.
    """

    value: Column
    along: Callable[[str, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    extend: Callable[[Column, Column], Column]


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null `value` in the preceding rows."""
    return Scan(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        lambda col, sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
        F.coalesce,
    )


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null `value` in the following rows."""
    # Spark recomputes an unbounded-following frame for every row, but evaluates `lead` in a single pass.
    return Scan(
        value,
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda col, sort_key: F.min_by(col, F.when(col.isNotNull(), sort_key)),
        F.coalesce,
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum `value` in the preceding rows."""
    return Scan(
        value,
        lambda name, window: F.max(name).over(_preceding_rows_window(window)),
        lambda col, _: F.max(col),
        F.greatest,
    )


def count_before(condition: Column) -> Scan:
    """Build a scan that counts the preceding rows that satisfy `condition`."""
    return Scan(
        condition.cast("bigint"),
        lambda name, window: F.zeroifnull(
            F.sum(name).over(_preceding_rows_window(window))
        ),
        lambda col, _: F.sum(col),
        lambda local, carry: local + F.zeroifnull(carry),
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Add a column for each scan, computed per key in ascending `order_by` with nulls first. Null keys compare equal."""
    columns = list(dict.fromkeys([*df.columns, *scans]))
    df = df.withColumns(
        {name: spec.value for name, spec in scans.items()}
        | {_GROUP_COL: F.struct(*keys)}
    )
    oversized = find_oversized_groups(df, [_GROUP_COL])
    if oversized is None:
        return _apply_window_scans(df, keys, order_by, scans).select(*columns)

    # Every action resamples the range boundaries, so materialize the slices before reading them twice.
    partitioned = df.join(oversized, _GROUP_COL, "semi").repartitionByRange(
        *keys, *order_by
    )
    sliced = materialize(partitioned.withColumn(_SLICE_COL, F.spark_partition_id()))
    summaries = [
        spec.summary(F.col(name), F.struct(*order_by)).alias(name)
        for name, spec in scans.items()
    ]
    carries = _apply_window_scans(
        sliced.groupBy(_GROUP_COL, _SLICE_COL).agg(*summaries),
        [_GROUP_COL],
        [_SLICE_COL],
        scans,
    )
    carries = broadcast_if_small(
        carries.select(_GROUP_COL, _SLICE_COL, F.struct(*scans).alias(_CARRY_COL))
    )

    # Partition by slice ID so that each slice gets its own task, which hash partitioning would not guarantee.
    n_tasks = shuffle_partitions(df.sparkSession)
    unsplit = df.join(oversized, _GROUP_COL, "anti").withColumn(
        _SLICE_COL, F.pmod(F.hash(_GROUP_COL), F.lit(n_tasks))
    )
    # The always-true filter hides the checkpoint's stale constraints, which otherwise make Spark fail to plan the union.
    combined = unsplit.unionByName(
        sliced.filter(F.col(_SLICE_COL) >= 0)
    ).repartitionById(n_tasks, _SLICE_COL)
    scanned = _apply_window_scans(combined, [*keys, _SLICE_COL], order_by, scans).join(
        carries, [_GROUP_COL, _SLICE_COL], "left"
    )
    result_exprs = {
        name: spec.extend(F.col(name), F.col(_CARRY_COL)[name])
        for name, spec in scans.items()
    }
    return scanned.withColumns(result_exprs).select(*columns)


def _apply_window_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: spec.along(name, window) for name, spec in scans.items()}
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
