"""Merge, join and count overlaps of integer intervals, such as time ranges in microseconds.

An interval is a row with inclusive `start` and `end` bounds, so it may cover a single point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.functions.numbers import floor_to_multiple
from moundwatch.operators.groups import fan_out_join
from moundwatch.operators.ordering import running_totals
from moundwatch.operators.ranges import (
    RANGE_COLUMNS,
    count_range_overlaps,
    range_maxima,
)
from moundwatch.operators.scans import max_before, scan
from moundwatch.session import materialize

_EXACT_DECIMAL_TYPE = "decimal(19, 0)"


def is_valid_interval() -> Column:
    """Return a condition that is true when both bounds are non-null and `start <= end`."""
    return (F.col("start") <= F.col("end")).eqNullSafe(True)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap` apart.

    Returns the keys, `start`, `end`, the summed `sum_cols` and `previous_end`. Intervals that start in the same
    gap-sized bucket always merge, so they are pre-aggregated before the shuffle. The rows a key sends to one task are
    therefore bounded by its time span rather than its row count.
    """
    agg_exprs = [
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    bucket = floor_to_multiple(F.col("start"), max_gap + 1).alias("_cell")
    bucketed = (
        intervals.filter(is_valid_interval())
        .groupBy(*keys, bucket)
        .agg(F.min("start").alias("start"), *agg_exprs)
    )
    window = Window.partitionBy(*keys).orderBy("start")
    with_prev_end = bucketed.withColumn(
        "previous_end",
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    is_group_start = F.isnull("previous_end") | (
        F.col("start") - F.col("previous_end") > max_gap
    )
    group_start = F.max(F.when(is_group_start, F.struct("start", "previous_end"))).over(
        window
    )
    merged = (
        with_prev_end.withColumn("_opening", group_start)
        .groupBy(*keys, "_opening")
        .agg(*agg_exprs)
    )
    return merged.select(
        *keys, "_opening.start", "end", *sum_cols, "_opening.previous_end"
    )


def overlap_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join overlapping intervals with equal `keys`, returning one row per pair.

    The result has the structs `left` and `right` and the overlap length `shared`.

    Each interval is assigned to one or two bins of a width just above its length, and replicated to the bins of every
    larger width used by the other side. This limits replication to a few dozen copies and leaves no bin width to tune.
    A pair is joined at the bin width of its longer interval and kept only in the bin where the overlap starts. Skewed
    bins are salted. Null keys and rows that fail `is_valid_interval` never match. Each side is read more than once.
    """
    shift = F.expr("int(2 * ceil(length(bin(end - start)) / 2))").alias("_own_shift")
    sides = {
        name: df.filter(is_valid_interval())
        .dropna(subset=list(keys))
        .select(*keys, F.struct("*").alias(name), shift)
        for name, df in (("left", left), ("right", right))
    }
    shifts = {
        name: df.agg(F.collect_set("_own_shift")).first()[0]
        for name, df in sides.items()
    }
    binned_left = _explode_into_bins(
        sides["left"], "left", "right", shifts["right"], visits_own_width=True
    )
    binned_right = _explode_into_bins(
        sides["right"], "right", "left", shifts["left"], visits_own_width=False
    )

    candidates = fan_out_join(
        binned_left, binned_right, [*keys, "_host", "_shift", "_bin"]
    )
    overlap_start = F.greatest("left.start", "right.start")
    overlap_end = F.least("left.end", "right.end")
    overlapping = candidates.filter(
        (overlap_start <= overlap_end) & (_bin_index(overlap_start) == F.col("_bin"))
    )
    return overlapping.select(
        "left", "right", (overlap_end - overlap_start).alias("shared")
    )


def with_overlap_counts(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add overlap statistics to each interval without a self-join, whose output can grow quadratically.

    `n_overlapping` counts the other intervals that overlap it, `n_other_groups` counts their distinct `group_cols`
    values excluding its own, and `shared` sums the overlap lengths as an exact decimal. `peak` is the maximum number of
    concurrent intervals at any point within it, including itself. Rows that fail `is_valid_interval` are dropped.
    """
    df = materialize(
        intervals.filter(is_valid_interval()).select(
            F.struct("*").alias("row"), "start", "end"
        )
    )
    timeline = materialize(_build_endpoint_timeline(df))
    for endpoint in ("start", "end"):
        df = df.join(
            timeline.select(
                F.col("instant").alias(endpoint), F.struct("*").alias(f"at_{endpoint}")
            ),
            endpoint,
        )
    ranges = materialize(
        df.selectExpr(
            "row",
            "at_start.place AS first",
            "at_end.place AS last",
            "at_end.n_started - at_start.n_over - 1 AS n_overlapping",
            "at_end.area - at_start.area - (end - start) AS shared",
        )
    )
    n_instants = timeline.count()
    peaks = range_maxima(
        timeline.selectExpr("place", "n_started - n_over AS value"), ranges, n_instants
    )

    # An overlapping interval adds no distinct group if an earlier interval of the same group also overlaps the range.
    members = ranges.select(
        F.struct(*(F.col("row")[name] for name in group_cols)).alias("group"),
        *RANGE_COLUMNS,
    )
    successors = scan(
        members, ["group"], RANGE_COLUMNS, {"reach": max_before(F.col("last"))}
    ).filter(F.isnotnull("reach"))
    duplicates = count_range_overlaps(
        successors.selectExpr("first AS low", "least(reach, last) AS high"),
        ranges,
        n_instants,
    )
    return (
        ranges.join(peaks, RANGE_COLUMNS)
        .join(duplicates, RANGE_COLUMNS)
        .selectExpr(
            "row.*",
            "n_overlapping",
            "n_overlapping - n_reaching AS n_other_groups",
            "shared",
            "maximum AS peak",
        )
    )


def _build_endpoint_timeline(intervals: DataFrame) -> DataFrame:
    """Return one row per distinct interval endpoint (`instant`), with its 1-based rank in `place`.

    `n_started` counts the intervals that start at or before the instant, `n_over` counts those that end strictly
    before it, and `area` is the cumulative duration of all intervals up to it.
    """
    endpoints = intervals.selectExpr(
        "stack(2, start, 1, 0, end, 0, 1) AS (instant, starts, ends)"
    )
    instants = endpoints.groupBy("instant").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    instant = F.col("instant").cast(_EXACT_DECIMAL_TYPE)
    starts = F.col("starts")
    ends = F.col("ends")
    measures = {
        "place": F.lit(1),
        "n_started": starts,
        "n_ended": ends,
        "moment": instant * (ends - starts),
    }
    return running_totals(materialize(instants), [], ["instant"], measures).select(
        "instant",
        "place",
        "n_started",
        (F.col("n_ended") - ends).alias("n_over"),
        (instant * (F.col("n_started") - F.col("n_ended")) + F.col("moment")).alias(
            "area"
        ),
    )


def _explode_into_bins(
    df: DataFrame,
    side: str,
    other_side: str,
    other_shifts: Sequence[int],
    visits_own_width: bool,
) -> DataFrame:
    def make_level(host_side: str, shift: Column) -> Column:
        return F.struct(F.lit(host_side).alias("_host"), shift.alias("_shift"))

    own_shift = F.col("_own_shift")
    candidate_shifts = F.lit(sorted(other_shifts)).cast("array<int>")
    probe_shifts = F.filter(
        candidate_shifts,
        lambda shift: shift >= own_shift if visits_own_width else shift > own_shift,
    )
    levels = F.array_append(
        F.transform(probe_shifts, lambda shift: make_level(other_side, shift)),
        make_level(side, own_shift),
    )
    bins = F.sequence(_bin_index(F.col(side)["start"]), _bin_index(F.col(side)["end"]))
    return (
        df.select("*", F.inline(levels))
        .withColumn("_bin", F.explode(bins))
        .drop("_own_shift")
    )


def _bin_index(instant: Column) -> Column:
    return F.call_function(
        "shiftright", instant.cast("bigint"), F.least("_shift", F.lit(63))
    )
