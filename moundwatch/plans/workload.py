"""Pitcher workload across games, measured over calendar-day windows rather than pitch-count windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.features.appearances import has_appearance_key
from moundwatch.operators.scans import last_before, scan
from moundwatch.operators.time_frames import TimeFrame, with_time_frames
from moundwatch.schema import PITCH_ORDER_COLUMNS
from moundwatch.session import materialize

# Short and long rolling window lengths, in calendar days.
WORKLOAD_SPANS = (7, 28)
_PITCHER_DAY_KEYS = ("pitcher", "game_date")


def daily_totals(pitches: DataFrame) -> DataFrame:
    """Return `n_pitches` and `n_games` per pitcher and date, counting each distinct pitch on its own `game_date`."""
    by_game = pitches.filter(has_appearance_key()).groupBy(
        *_PITCHER_DAY_KEYS, "game_pk"
    )
    by_day = by_game.agg(
        F.count_distinct(*PITCH_ORDER_COLUMNS).alias("n_pitches")
    ).groupBy(*_PITCHER_DAY_KEYS)
    return by_day.agg(
        F.sum("n_pitches").alias("n_pitches"), F.count("*").alias("n_games")
    )


def with_rolling_workload(
    daily_df: DataFrame, spans: Sequence[int] = WORKLOAD_SPANS
) -> DataFrame:
    """Add trailing `pitches_<n>d` and `days_<n>d` totals for each span, plus `rest_days`, to the `daily_totals` output.

    `rest_days` counts full days since the pitcher's previous game date, with no lookback limit; it is null on their first.
    """
    aggregates = {"pitches": F.sum("n_pitches"), "days": F.count("*")}
    frames = {
        f"{name}_{span}d": TimeFrame(aggregate, span)
        for name, aggregate in aggregates.items()
        for span in spans
    }
    lagged_df = scan(
        materialize(daily_df),
        ["pitcher"],
        ["game_date"],
        {"previous_date": last_before(F.col("game_date"))},
    )
    return with_time_frames(
        lagged_df, ["pitcher"], F.unix_date("game_date"), frames
    ).select(
        *daily_df.columns,
        *(
            F.col(name).cast("int") if name.startswith("days") else name
            for name in frames
        ),
        (F.datediff("game_date", "previous_date") - 1).alias("rest_days"),
    )
