"""Batch queries over integer ranges that avoid joining each range to every point it contains.

As in a segment tree, bin `b` at level `l` holds the integers `x` with `x >> l == b`. A point falls in one bin per level
and a range decomposes into at most two bins per level, so points are aggregated by bin and ranges use only those
aggregates. Ranges are rows with inclusive `first` and `last` bounds, and all positions lie between 1 and `max_position`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.operators.ordering import running_totals

RANGE_COLUMNS = ["first", "last"]
_BIN_COLUMNS = ["level", "bin"]


def range_maxima(points: DataFrame, ranges: DataFrame, max_position: int) -> DataFrame:
    """Return each distinct range with the `maximum` of `value` over the points whose `place` falls within it.

    Ranges that contain no points are omitted.
    """
    binned = points.select("place", "value", _levels(max_position)).withColumn(
        "bin", F.expr("shiftright(place, level)")
    )
    bin_maxima = binned.groupBy(_BIN_COLUMNS).agg(F.max("value").alias("value"))
    # Of the bins fully inside a range, only the outermost can lack a sibling. The rest are covered by their parent bins.
    low = F.expr("shiftright(first - 1, level) + 1")
    high = F.expr("shiftright(last + 1, level) - 1")
    unpaired = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 0, high))
    )
    range_bins = (
        ranges.select(*RANGE_COLUMNS, _levels(max_position))
        .filter(low <= high)
        .withColumn("bin", F.explode(unpaired))
    )
    return (
        range_bins.join(bin_maxima, _BIN_COLUMNS)
        .groupBy(RANGE_COLUMNS)
        .agg(F.max("value").alias("maximum"))
    )


def count_range_overlaps(
    points: DataFrame, ranges: DataFrame, max_position: int
) -> DataFrame:
    """Return each distinct range with `n_reaching`, the number of points that have `high >= first` and `low <= last`.

    A point's `low` may exceed its `high`. Each point is counted at the level of the most significant bit in which
    `high` exceeds `first - 1`, using a running count ordered by `low`.
    """
    binned_points = points.select("low", "high", _levels(max_position)).selectExpr(
        "level",
        "shiftright(high, level) AS bin",
        "low AS last",
        "false AS asks",
        "high AS first",
    )
    queries = (
        ranges.select(RANGE_COLUMNS)
        .distinct()
        .select(*RANGE_COLUMNS, _levels(max_position))
    )
    queries = queries.selectExpr(
        "level",
        "shiftright(first - 1, level) + 1 AS bin",
        "last",
        "true AS asks",
        "first",
    )
    combined = binned_points.union(queries).filter("bin % 2 = 1")
    running_counts = running_totals(
        combined,
        _BIN_COLUMNS,
        ["last", "asks", "first"],
        {"n_points": F.expr("int(NOT asks)")},
    )
    return (
        running_counts.filter("asks")
        .groupBy(RANGE_COLUMNS)
        .agg(F.sum("n_points").alias("n_reaching"))
    )


def _levels(max_position: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.lit(max(max_position.bit_length(), 1) - 1))
    ).alias("level")
