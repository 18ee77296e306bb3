"""Ordered row sequences with window frames over their preceding, following and first rows.

Sequences that fit in one task cost one shuffle and one sort, regardless of how many windows are applied. Longer ones
are numbered with a distributed sort and split into overlapping blocks. Each block includes copies of the few outside
rows that its frames need, so the same window expressions give the same results on split sequences.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moundwatch.operators.groups import find_oversized_groups
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.operators.ordering import with_row_numbers, total_column_name
from moundwatch.session import max_group_rows

LENGTH_COL = "sequence_length"
_BLOCK_COL = "_block"
_IS_OVERLAP_COL = "_borrowed"
_IS_FIRST_COPY_COL = "_first_copy"
_STEP_COL = "_step"


@dataclass(frozen=True)
class WindowExtent:
    """The rows a result may depend on: the first `head` rows, `behind` preceding rows and `ahead` following rows."""

    head: int = 0
    behind: int = 0
    ahead: int = 0


@dataclass(frozen=True)
class Sequences:
    """Numbered sequences that support window expressions within the extent declared in `reach`."""

    working_rows: DataFrame
    keys: tuple[str, ...]
    position: str
    ordered: WindowSpec
    oversized: DataFrame | None
    reach: WindowExtent

    @property
    def step(self) -> Column:
        """A row index that increments by one like the position, but stays small however long the sequence is."""
        return F.col(self.position if self.oversized is None else _STEP_COL).cast(
            "double"
        )

    def trailing(self, length: int) -> WindowSpec:
        """Return a window over the current row and up to `length - 1` preceding rows."""
        self._require_reach(behind=length - 1)
        return self.ordered.rowsBetween(1 - length, Window.currentRow)

    def following(self, length: int) -> WindowSpec:
        """Return a window over up to `length` rows after the current row."""
        self._require_reach(ahead=length)
        return self.ordered.rowsBetween(1, length)

    def so_far(self) -> WindowSpec:
        """Return an expanding window over the head rows and the rows available in the block, through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def whole_number_total(self, aggregate: Column, start: int, end: int) -> Column:
        """Compute a count or integer sum over the rows from offset `start` to `end`, inclusive.

        Uses a difference of running totals, which is exact for integers and whose cost does not grow with the frame.
        """
        self._require_reach(behind=-start, ahead=end)
        total_through_end = aggregate.over(
            self.ordered.rowsBetween(Window.unboundedPreceding, end)
        )
        total_before_start = aggregate.over(
            self.ordered.rowsBetween(Window.unboundedPreceding, start - 1)
        )
        return total_through_end - F.zeroifnull(total_before_start)

    def head_mean(self, value: Column, length: int) -> Column:
        """Return the mean of `value` over the first `length` rows of the sequence, repeated on every row."""
        self._require_reach(head=length)
        return F.avg(F.when(F.col(self.position) <= length, value)).over(
            _unbounded_window(self.ordered)
        )

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add columns in a single projection, so that all of their windows are evaluated in one pass."""
        return (
            replace(self, working_rows=self.working_rows.withColumns(dict(columns)))
            if columns
            else self
        )

    def with_running_max(self, name: str, value: Column, ahead: int = 0) -> Self:
        """Add the maximum of `value` from the start of the sequence through `ahead` rows after the current row."""
        self._require_reach(ahead=ahead)
        local_max = F.max(value).over(
            self.ordered.rowsBetween(Window.unboundedPreceding, ahead)
        )
        if self.oversized is None:
            return self.with_columns({name: local_max})
        block_keys = [*self.keys, _BLOCK_COL]
        non_overlap_rows = self.working_rows.filter(
            F.isnotnull(_BLOCK_COL) & ~F.col(_IS_OVERLAP_COL)
        )
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(_BLOCK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_maxima = non_overlap_rows.groupBy(*block_keys).agg(
            F.max(F.max(value)).over(preceding_blocks).alias(name)
        )
        joined = self.working_rows.join(
            broadcast_if_small(preceding_maxima), block_keys, "left"
        )
        return replace(
            self, working_rows=joined.withColumn(name, F.greatest(name, local_max))
        )

    def at_least(self, length: int) -> Self:
        """Keep the sequences that have at least `length` rows."""
        return replace(
            self, working_rows=self.working_rows.filter(F.col(LENGTH_COL) >= length)
        )

    def up_to(self, last_position: Column) -> Self:
        """Truncate each sequence after `last_position`. Trailing windows and `LENGTH_COL` are unaffected."""
        return replace(
            self,
            working_rows=self.working_rows.filter(
                F.col(self.position) <= last_position
            ),
        )

    def only(self, split: bool) -> Self:
        """Keep the split sequences if `split` is true, otherwise the unsplit ones. The rest are never computed."""
        is_split = F.lit(False) if self.oversized is None else F.isnotnull(_BLOCK_COL)
        return replace(
            self,
            working_rows=self.working_rows.filter(is_split if split else ~is_split),
        )

    def rows(self) -> DataFrame:
        """Return each row once, with its position, its sequence length in `LENGTH_COL` and any added columns."""
        if self.oversized is None:
            return self.working_rows
        return self.working_rows.filter(~F.col(_IS_OVERLAP_COL)).drop(
            _BLOCK_COL, _IS_OVERLAP_COL, _STEP_COL
        )

    def _require_reach(self, head: int = 0, behind: int = 0, ahead: int = 0) -> None:
        """Raise if a frame exceeds `reach`, even on unsplit data, rather than return wrong results once a split occurs."""
        if (
            head > self.reach.head
            or behind > self.reach.behind
            or ahead > self.reach.ahead
        ):
            raise ValueError(
                f"This frame goes beyond the reach that the sequences were built for: {self.reach}"
            )


def number_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position_col: str,
    extent: WindowExtent,
    maxima: Mapping[str, Column] | None = None,
) -> Sequences:
    """Number each key's rows from 1, sorted by `order_by` with nulls last. Keys must not be null.

    Rows are deduplicated on `keys` and `order_by`. Each entry in `maxima` adds a column that holds the maximum of its
    expression over the whole sequence.
    """
    maxima = dict(maxima or {})
    sort_exprs = [F.asc_nulls_last(name) for name in order_by]
    oversized = find_oversized_groups(df, keys)
    df = df.withColumns(maxima)

    if oversized is None:
        window = Window.partitionBy(*keys).orderBy(*sort_exprs)
        index_exprs = {position_col: F.dense_rank().over(window).cast("bigint")}
        length = F.col(position_col)
    else:
        blocks = _split_into_overlapping_blocks(
            df.join(oversized, list(keys), "semi"),
            keys,
            order_by,
            position_col,
            extent,
            list(maxima),
        )
        unsplit = df.join(oversized, list(keys), "anti").select(
            *df.columns, F.lit(False).alias(_IS_OVERLAP_COL)
        )
        df = unsplit.unionByName(blocks, allowMissingColumns=True)
        window = Window.partitionBy(*keys, _BLOCK_COL).orderBy(*sort_exprs)
        step = F.dense_rank().over(window)
        index_exprs = {position_col: F.coalesce(position_col, step), _STEP_COL: step}
        length = F.coalesce(LENGTH_COL, position_col)

    is_first_copy = F.row_number().over(window) == F.rank().over(window)
    numbered = df.withColumns(index_exprs | {_IS_FIRST_COPY_COL: is_first_copy})
    max_exprs = {LENGTH_COL: length} | {name: F.col(name) for name in maxima}
    numbered = (
        numbered.filter(_IS_FIRST_COPY_COL)
        .drop(_IS_FIRST_COPY_COL)
        .withColumns(
            {
                name: F.max(value).over(_unbounded_window(window))
                for name, value in max_exprs.items()
            }
        )
    )
    return Sequences(numbered, tuple(keys), position_col, window, oversized, extent)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _split_into_overlapping_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position_col: str,
    extent: WindowExtent,
    max_cols: Sequence[str],
) -> DataFrame:
    """Number long sequences, assign each row to a block, and replicate it to the other blocks whose frames need it.

    Only the key and ordering columns go through the distributed sort, so Spark can still prune unused columns.
    """
    row_key = [*keys, *order_by]
    positions = with_row_numbers(
        df.select(row_key).distinct(),
        keys,
        [F.asc_nulls_last(name) for name in order_by],
        position_col,
    )
    positions = positions.select(
        F.struct(*row_key).alias("_row"),
        position_col,
        F.col(total_column_name(position_col)).alias(LENGTH_COL),
    )
    deduplicated = df.withColumn("_row", F.struct(*row_key)).dropDuplicates(["_row"])
    numbered = deduplicated.join(positions, "_row").drop("_row")
    if max_cols:
        sequence_maxima = df.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in max_cols)
        )
        numbered = numbered.drop(*max_cols).join(
            broadcast_if_small(sequence_maxima), list(keys)
        )

    block_size = max_group_rows(df.sparkSession)

    def get_block_id(position: Column) -> Column:
        return F.floor(
            (F.least(F.greatest(position, F.lit(1)), F.col(LENGTH_COL)) - 1)
            / block_size
        )

    position = F.col(position_col)
    first_dependent = F.when(position <= extent.head, 1).otherwise(
        position - extent.ahead
    )
    last_dependent = F.when(position <= extent.head, F.col(LENGTH_COL)).otherwise(
        position + extent.behind
    )
    block_ids = F.sequence(get_block_id(first_dependent), get_block_id(last_dependent))
    return numbered.withColumn(_BLOCK_COL, F.explode(block_ids)).withColumn(
        _IS_OVERLAP_COL, F.col(_BLOCK_COL) != get_block_id(position)
    )
