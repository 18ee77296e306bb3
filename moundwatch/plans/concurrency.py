"""Find appearances in the live feed that overlap in time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import has_appearance_key
from moundwatch.functions.dates import to_epoch_micros
from moundwatch.operators.intervals import with_overlap_counts, overlap_join
from moundwatch.schema import APPEARANCE_KEY
from moundwatch.session import materialize


def appearance_times(feed: DataFrame) -> DataFrame:
    """Return each appearance's time interval, from `first_thrown_at` to `last_thrown_at`, including any pauses."""
    bounds = [
        F.min("thrown_at").alias("first_thrown_at"),
        F.max("thrown_at").alias("last_thrown_at"),
    ]
    intervals = feed.filter(has_appearance_key()).groupBy(*APPEARANCE_KEY).agg(*bounds)
    return intervals.withColumns(
        {
            "start": to_epoch_micros("first_thrown_at"),
            "end": to_epoch_micros("last_thrown_at"),
        }
    )


def concurrency_profile(feed: DataFrame) -> DataFrame:
    """Count the other appearances and games each appearance overlaps, with total overlap time and peak concurrency."""
    return with_overlap_counts(appearance_times(feed), ["game_pk"]).select(
        *APPEARANCE_KEY,
        "first_thrown_at",
        "last_thrown_at",
        "n_overlapping",
        F.col("n_other_groups").alias("n_other_games"),
        _micros_to_seconds("shared").alias("overlap_seconds"),
        F.col("peak").alias("peak_concurrent"),
    )


def pitching_duels(feed: DataFrame) -> DataFrame:
    """Return each pair of overlapping appearances in a game, lower pitcher ID first, with the overlap interval."""
    intervals = materialize(appearance_times(feed))
    return (
        overlap_join(intervals, intervals, ["game_pk"])
        .filter(F.col("left.pitcher") < F.col("right.pitcher"))
        .select(
            "left.game_pk",
            "left.pitcher",
            F.col("right.pitcher").alias("other_pitcher"),
            F.greatest("left.first_thrown_at", "right.first_thrown_at").alias(
                "together_from"
            ),
            F.least("left.last_thrown_at", "right.last_thrown_at").alias(
                "together_until"
            ),
            _micros_to_seconds("shared").alias("overlap_seconds"),
        )
    )


def _micros_to_seconds(micros_col: str) -> Column:
    return F.col(micros_col).cast("double") / 1e6
