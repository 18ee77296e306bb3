"""A one-sided CUSUM test that detects a sustained drop in a sequence's values below their initial baseline.

The test follows Page, "Continuous Inspection Schemes" (1954). Each step depends on the previous one, so it runs row by
row with a small, fixed-size state per sequence. Batch and streaming inputs share the same update logic: a stream
restores the state in every micro-batch, and a batch job in every block of a key that is too large for one task.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from moundwatch.functions.numbers import replace_nans_with_nulls
from moundwatch.operators.groups import find_oversized_groups
from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.operators.resetting_sums import (
    INITIAL_SUM_COL,
    compute_block_initial_sums,
)
from moundwatch.operators.scans import count_before, last_before, scan
from moundwatch.session import materialize, max_group_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CUSUM_RESULT_COLUMNS = {
    "n_seen": "bigint",
    "baseline": "double",
    "cusum": "double",
    "change_point": "boolean",
}
_STATE_SCHEMA = "place array<bigint>, n_seen bigint, early_total double, n_early bigint, cusum double"
# Sums this close to the limit count as reaching it, so floating-point rounding cannot change the result.
_TOLERANCE = 1e-9
# Clamp the watermark's event time: Spark treats times before 1970 as late, and pandas cannot represent any after 2262.
_CLOCK_RANGE = (1_000, 9 * 10**15)
# Rows are numbered from 0 per key. The ID of a sequence or block is the row number of its first row.
_NUMBER = "_number"
_SEQUENCE = "_sequence"
_BLOCK = "_block"
_RESUMED_STATE_COL = "_resumed"
_RESUMED_STATE_TYPE = (
    "struct<n_seen bigint, early_total double, n_early bigint, cusum double>"
)


@dataclass(frozen=True)
class CusumTest:
    """CUSUM parameters. Each value adds `baseline - value - allowance` to a cumulative sum that is floored at 0.

    The baseline is the mean value of a sequence's first `baseline_rows` rows. A sum of `limit` or more is a change
    point and resets the sum to 0. A gap of more than `gap_seconds` between rows ends a sequence.
    """

    baseline_rows: int
    allowance: float
    limit: float
    gap_seconds: float

    def __post_init__(self) -> None:
        if self.baseline_rows < 1 or self.limit <= 0 or self.gap_seconds < 0:
            raise ValueError(
                "The test needs at least one baseline row, a positive limit and a gap of 0 or more."
            )

    @property
    def gap_micros(self) -> int:
        """The gap threshold in microseconds."""
        return round(self.gap_seconds * 1_000_000)


@dataclass
class _CusumState:
    place: Sequence[int] = ()
    n_seen: int = 0
    early_total: float = 0.0
    n_early: int = 0
    cusum: float = 0.0

    def step(
        self, sort_key: tuple[int, ...], value: float, test: CusumTest
    ) -> tuple | None:
        """Update the state with the next row and return its `CUSUM_RESULT_COLUMNS`, or None if it has no result."""
        if sort_key <= tuple(self.place):
            return None
        if self.place and sort_key[0] - self.place[0] > test.gap_micros:
            self.n_seen, self.early_total, self.n_early, self.cusum = 0, 0.0, 0, 0.0
        self.place, self.n_seen = sort_key, self.n_seen + 1
        if math.isnan(value):
            return None
        if self.n_seen <= test.baseline_rows:
            self.early_total, self.n_early = self.early_total + value, self.n_early + 1
            return None
        if not self.n_early:
            return None
        baseline = self.early_total / self.n_early
        cusum = max(0.0, self.cusum + baseline - value - test.allowance)
        is_change_point = cusum >= test.limit - _TOLERANCE
        self.cusum = 0.0 if is_change_point else cusum
        return self.n_seen, baseline, cusum, is_change_point


def detect_change_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    test: CusumTest,
    watermark_seconds: int = 600,
) -> DataFrame:
    """Return `keys`, `order_by` and `CUSUM_RESULT_COLUMNS` for each row that has a value and follows a baseline.

    Key and order columns are integers, and rows with a null in any of them are dropped. The first `order_by` column is
    the time of first arrival in microseconds. Rows are deduplicated on the key and order columns.

    `df` may be a stream that delivers each key in order, so a row at or before the last one seen is a duplicate.
    Keys may lag each other by `watermark_seconds`. A sequence's state expires that long after its gap has elapsed.
    """
    sort_cols = [*keys, *order_by]
    input_df = df.select(
        *(F.col(name).cast("bigint") for name in sort_cols),
        F.col(value_col).cast("double"),
    )
    input_df = input_df.dropna(subset=sort_cols)
    output_types = dict.fromkeys(sort_cols, "bigint") | CUSUM_RESULT_COLUMNS
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in output_types.items())

    def iter_records(batch: pd.DataFrame) -> Iterable[tuple]:
        tuples = (
            zip(*(batch[name].tolist() for name in cols), strict=True)
            for cols in (keys, order_by)
        )
        return zip(*tuples, batch[value_col].tolist(), strict=True)

    def to_frames(results: list[tuple]) -> list[pd.DataFrame]:
        return [pd.DataFrame(results, columns=list(output_types))] if results else []

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, cusum_state = None, _CusumState()
        for batch in batches:
            results = []
            for (key, sort_key, value), resumed_state in zip(
                iter_records(batch), batch[_RESUMED_STATE_COL].tolist(), strict=True
            ):
                if resumed_state or key != current_key:
                    current_key = key
                    cusum_state = _CusumState(**(resumed_state or {}))
                if result := cusum_state.step(sort_key, value, test):
                    results.append((*key, *sort_key, *result))
            yield from to_frames(results)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        cusum_state = _CusumState(*state.get) if state.exists else _CusumState()
        results = []
        for key, sort_key, value in sorted(
            record for batch in batches for record in iter_records(batch)
        ):
            if result := cusum_state.step(sort_key, value, test):
                results.append((*key, *sort_key, *result))
        state.update((list(cusum_state.place), *astuple(cusum_state)[1:]))
        timeout_ms = math.ceil((cusum_state.place[0] + test.gap_micros) / 1000)
        state.setTimeoutTimestamp(max(timeout_ms, state.getCurrentWatermarkMs() + 1))
        yield from to_frames(results)

    if not df.isStreaming:
        blocks_df = _assign_blocks(
            replace_nans_with_nulls(input_df), list(keys), order_by, value_col, test
        )
        return (
            blocks_df.repartition(*keys, _BLOCK)
            .sortWithinPartitions(*sort_cols)
            .mapInPandas(process_partition, schema)
        )
    min_time, max_time = map(F.lit, _CLOCK_RANGE)
    timestamped_df = input_df.withColumn(
        "_clock",
        F.timestamp_micros(F.least(F.greatest(order_by[0], min_time), max_time)),
    )
    by_key = timestamped_df.withWatermark(
        "_clock", f"{max(watermark_seconds, 1):d} seconds"
    ).groupBy(*keys)
    return by_key.applyInPandasWithState(
        update_state,
        schema,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _assign_blocks(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    value_col: str,
    test: CusumTest,
) -> DataFrame:
    """Add a block ID to each row. Only oversized keys are split, with each block's initial state on its first row."""
    unsplit_df = df.withColumns(
        {
            _BLOCK: F.lit(0).cast("bigint"),
            _RESUMED_STATE_COL: F.lit(None).cast(_RESUMED_STATE_TYPE),
        }
    )
    oversized_keys = find_oversized_groups(df, keys)
    if oversized_keys is None:
        return unsplit_df

    # The baseline rows always fit in a sequence's first block, so that block starts from an empty state.
    block_rows = max(max_group_rows(df.sparkSession), test.baseline_rows)
    sequence_keys = [*keys, _SEQUENCE]
    offset = F.col(_NUMBER) - F.col(_SEQUENCE)
    numbered_df = _with_sequence_numbers(
        df.join(oversized_keys, keys, "semi"), keys, order_by, test.gap_micros
    )
    split_df = numbered_df.withColumn(_BLOCK, F.col(_NUMBER) - offset % block_rows)

    baseline_value = F.when(offset < test.baseline_rows, F.col(value_col))
    aggs = [
        F.sum(baseline_value).alias("_early_total"),
        F.count(baseline_value).alias("_n_early"),
        F.count("*").alias("_length"),
    ]
    baselines_df = broadcast_if_small(
        split_df.groupBy(sequence_keys).agg(*aggs).where(F.col("_length") > block_rows)
    )
    shortfall = (
        F.try_divide("_early_total", "_n_early") - F.col(value_col) - test.allowance
    )
    increment = F.when(offset >= test.baseline_rows, shortfall)
    sums_df = compute_block_initial_sums(
        split_df.join(baselines_df, sequence_keys),
        sequence_keys,
        _BLOCK,
        _NUMBER,
        increment,
        test.limit - _TOLERANCE,
    )
    states_df = broadcast_if_small(
        sums_df.where(F.col(_BLOCK) > F.col(_SEQUENCE)).join(
            baselines_df, sequence_keys
        )
    )

    state = F.struct(
        offset, *map(F.zeroifnull, ("_early_total", "_n_early", INITIAL_SUM_COL))
    ).cast(_RESUMED_STATE_TYPE)
    resumed_state = F.when(F.col(_NUMBER) == F.col(_BLOCK), state).alias(
        _RESUMED_STATE_COL
    )
    blocks_df = split_df.join(states_df, [*sequence_keys, _BLOCK], "left").select(
        *df.columns, _BLOCK, resumed_state
    )
    return unsplit_df.join(oversized_keys, keys, "anti").unionByName(blocks_df)


def _with_sequence_numbers(
    df: DataFrame, keys: list[str], order_by: Sequence[str], gap_micros: int
) -> DataFrame:
    """Deduplicate rows and add a row number and a sequence ID, starting a new sequence after each gap."""
    arrival_time = F.col(order_by[0])
    scans = {_NUMBER: count_before(F.lit(True)), "_previous": last_before(arrival_time)}
    numbered_df = materialize(
        scan(materialize(df.dropDuplicates([*keys, *order_by])), keys, order_by, scans)
    )
    sequence_start = F.when(
        F.isnull("_previous") | (arrival_time - F.col("_previous") > gap_micros),
        F.col(_NUMBER),
    )
    filled_df = scan(
        numbered_df, keys, order_by, {_SEQUENCE: last_before(sequence_start)}
    )
    return materialize(
        filled_df.withColumn(_SEQUENCE, F.coalesce(sequence_start, _SEQUENCE)).drop(
            "_previous"
        )
    )
