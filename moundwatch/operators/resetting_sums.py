"""Running sums that are floored at 0 and reset at a limit, propagated across the blocks of a long sequence.

Such a sum cannot be derived from block totals alone. However, a block's initial sum is either shifted by the block
total or reset at one of a few rows, after which the result no longer depends on it. Each block computes this transfer
function independently, and a single pass over the transfer functions then yields the initial sum of every block.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_SUM_COL = "_entering_sum"
_INCREMENT_COL = "_sum_step"
_TRANSFER_FUNCTION_TYPES = dict.fromkeys(
    ("_lows", "_highs", "_exits"), "array<double>"
) | {"_total": "double"}


@dataclass(frozen=True)
class BlockTransferFunction:
    """Maps a block's initial sum, from 0 up to the limit, to its final sum.

    `lows`, `highs` and `exits` have one entry per row that could reset the sum. No reset occurs at a row if the initial
    sum lies strictly between its low and high. The first row that does reset it determines the final sum, given in
    `exits`. If there is no reset, the final sum is the initial sum plus `total`.
    """

    lows: list[float]
    highs: list[float]
    exits: list[float]
    total: float

    @classmethod
    def of(cls, increments: np.ndarray, limit: float) -> Self:
        """Build the transfer function of a block that adds `increments` in order."""
        increments = np.append(0.0, increments)
        sums = np.cumsum(increments)
        lows = np.maximum.accumulate(-sums)
        highs = np.minimum.accumulate(limit - sums)
        tightens_bounds = (np.diff(lows, prepend=-math.inf) > 0) | (
            np.diff(highs, prepend=math.inf) < 0
        )
        reset_indices = np.flatnonzero(
            tightens_bounds & np.append(True, lows[:-1] < highs[:-1])
        )
        exits = np.zeros(len(reset_indices))
        for increment, n_prior_resets in zip(
            increments,
            np.searchsorted(reset_indices, np.arange(len(increments))),
            strict=True,
        ):
            running = exits[:n_prior_resets]
            running += increment
            running[(running < 0) | (running >= limit)] = 0
        return cls(
            lows[reset_indices].tolist(),
            highs[reset_indices].tolist(),
            exits.tolist(),
            float(sums[-1]),
        )

    def leaving(self, initial_sum: float) -> float:
        """Return the block's final sum for the given initial sum."""
        resets = zip(self.lows, self.highs, self.exits, strict=True)
        return next(
            (
                final_sum
                for low, high, final_sum in resets
                if not low < initial_sum < high
            ),
            initial_sum + self.total,
        )


def compute_block_initial_sums(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    position_col: str,
    increment: Column,
    limit: float,
) -> DataFrame:
    """Return one row per block with its `keys`, `block_col` and initial sum in `INITIAL_SUM_COL`.

    Each key's rows are ordered by `block_col`, then `position_col`, and null increments are skipped. A block must fit
    in one task. The pass over a whole key reads only one summary row per block.
    """
    keys, block_keys = list(keys), [*keys, block_col]

    def build_schema(extra_fields: dict[str, str]) -> str:
        return ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in [*df.select(block_keys).dtypes, *extra_fields.items()]
        )

    def summarise_block(block: pa.Table) -> pa.Table:
        transfer = BlockTransferFunction.of(
            block.sort_by(position_col)[_INCREMENT_COL].drop_null().to_numpy(), limit
        )
        fields = {f"_{name}": [value] for name, value in vars(transfer).items()}
        return pa.table({name: block[name][:1] for name in block_keys} | fields)

    def propagate_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, final_sum = None, 0.0
        for batch in batches:
            initial_sums = []
            for row in batch.to_pylist():
                key = [row[name] for name in keys]
                transfer = BlockTransferFunction(
                    *(row[name] for name in _TRANSFER_FUNCTION_TYPES)
                )
                initial_sums.append(final_sum if key == current_key else 0.0)
                current_key = key
                final_sum = transfer.leaving(initial_sums[-1])
            yield batch.select(block_keys).append_column(
                INITIAL_SUM_COL, pa.array(initial_sums, pa.float64())
            )

    blocks = df.select(
        *block_keys, position_col, increment.cast("double").alias(_INCREMENT_COL)
    ).groupBy(block_keys)
    transfers = blocks.applyInArrow(
        summarise_block, build_schema(_TRANSFER_FUNCTION_TYPES)
    )
    sorted_transfers = transfers.repartition(*keys).sortWithinPartitions(block_keys)
    return sorted_transfers.mapInArrow(
        propagate_sums, build_schema({INITIAL_SUM_COL: "double"})
    )
