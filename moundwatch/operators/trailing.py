"""Rolling statistics over the last `length` rows of a sequence. Null values are ignored but still occupy a position.

Spark recomputes a sliding window aggregate for every row. Integer sums and counts are therefore derived from running
totals instead, which is exact and costs the same for any window length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moundwatch.operators.sequences import Sequences


def trailing_mean(sequences: Sequences, value: Column, length: int) -> Column:
    """Return the rolling mean, or null if the window has no non-null values."""
    return F.avg(value).over(sequences.trailing(length))


def trailing_std(sequences: Sequences, value: Column, length: int) -> Column:
    """Return the rolling sample standard deviation, or null if the window has fewer than two non-null values."""
    return F.stddev_samp(value).over(sequences.trailing(length))


def trailing_rate(sequences: Sequences, flag: Column, length: int) -> Column:
    """Return the rolling mean of a 0/1 flag, or null if the window has no non-null values."""
    return frame_rate(sequences, flag, 1 - length, 0)


def trailing_slope(sequences: Sequences, value: Column, length: int) -> Column:
    """Return the rolling least-squares slope (null with fewer than two values); a much cheaper `regr_slope`."""
    window = sequences.trailing(length)
    x = F.when(value.isNotNull(), sequences.step)
    aggs = (F.count(value), F.sum(x), F.sum(x * x))
    n, sum_x, sum_x_squared = (
        sequences.whole_number_total(agg, 1 - length, 0) for agg in aggs
    )
    numerator = n * F.sum(x * value).over(window) - sum_x * F.sum(value).over(window)
    return F.try_divide(numerator, n * sum_x_squared - F.pow(sum_x, 2))


def frame_rate(sequences: Sequences, flag: Column, start: int, end: int) -> Column:
    """Return the mean of a 0/1 flag from row offset `start` to `end`, or null if there are no non-null values."""
    return F.try_divide(
        *(
            sequences.whole_number_total(agg, start, end)
            for agg in (F.sum(flag), F.count(flag))
        )
    )
