"""Range-based window aggregates over the preceding or following N ticks (integer time steps, such as days).

Time is split into blocks, and each row is replicated to an adjacent block if a frame there can include it. The input
should be pre-aggregated to one row per key and tick. This bounds each window partition to one block of one key, with
no need to compute group sizes first.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.functions.numbers import floor_to_multiple
from moundwatch.session import max_group_rows

_TICK_COL = "_frame_tick"
_BLOCK_COL = "_frame_block"


class TimeFrame(NamedTuple):
    """An `aggregate` over a window frame of `length` ticks that ends `lag` ticks before the current tick.

    A lag of 1 includes only earlier ticks, and a negative lag looks ahead.
    """

    aggregate: Column
    length: int
    lag: int = 0

    @property
    def offsets(self) -> tuple[int, int]:
        """The frame's inclusive start and end offsets, relative to the current tick."""
        return 1 - self.length - self.lag, -self.lag


def with_time_frames(
    df: DataFrame, keys: Sequence[str], tick: Column, frames: Mapping[str, TimeFrame]
) -> DataFrame:
    """Add one column per named frame, partitioned by `keys`. `tick` is an integer, such as a date's `unix_date`.

    Null keys are treated as equal. A row with a null tick is excluded from all frames, and its own results are null.
    """
    if min((frame.length for frame in frames.values()), default=0) < 1:
        raise ValueError(
            "Give at least one frame, and each a length of at least one tick."
        )
    offsets = [0, *(offset for frame in frames.values() for offset in frame.offsets)]
    block_size = max(max_group_rows(df.sparkSession), *map(abs, offsets))
    tick_col = F.col(_TICK_COL)
    own_block, *replica_blocks = (
        floor_to_multiple(tick_col - offset, block_size)
        for offset in dict.fromkeys((0, min(offsets), max(offsets)))
    )
    window = Window.partitionBy(*keys, _BLOCK_COL).orderBy(_TICK_COL)
    frame_cols = {
        name: F.when(
            tick_col.isNotNull(),
            frame.aggregate.over(window.rangeBetween(*frame.offsets)),
        )
        for name, frame in frames.items()
    }
    return (
        df.withColumn(_TICK_COL, tick.cast("bigint"))
        .withColumn(
            _BLOCK_COL, F.explode(F.array_distinct(F.array(own_block, *replica_blocks)))
        )
        .withColumns(frame_cols)
        .filter(F.col(_BLOCK_COL).eqNullSafe(own_block))
        .drop(_TICK_COL, _BLOCK_COL)
    )
