"""Confidence intervals for ROC-AUC using a Poisson cluster bootstrap.

Resamples are never materialized. A cluster's weight is a Poisson count derived from a hash of its key, so tasks compute
it independently and retries are deterministic. The rows are sorted by score once, and each task reduces its partition
to one row per group and resample.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 128
_DRAW_BITS = 16


def auc_interval(
    scored_df: DataFrame,
    group_col: str,
    cluster_cols: Sequence[str],
    n_resamples: int = 500,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute the exact `roc_auc` of each group and its percentile interval, `auc_low` to `auc_high`.

    `scored_df` must have a `score` and a 0/1 `label` column. Resamples that lack a class are ignored.
    """
    # Emit each positive both before and after the negatives with the same score, so tied pairs count half.
    sides = F.when(F.col("label") == 1, F.lit([-1, 1])).otherwise(F.lit([0]))
    order_by = [F.desc("score"), "side", "cluster"]
    sorted_df = (
        scored_df.select(
            group_col,
            "score",
            F.explode(sides).alias("side"),
            F.xxhash64(*cluster_cols).alias("cluster"),
        )
        .repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
    )
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=n_resamples, dtype=np.uint64
    ) | np.uint64(1)
    partition_totals_df = sorted_df.mapInArrow(
        partial(_summarize_partition_groups, multipliers=multipliers),
        f"{sorted_df.schema.toNullable().toDDL()}, resample int, pos double, neg double, pairs double",
    )

    preceding = (
        Window.partitionBy(group_col, "resample")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_partition_pairs = F.col("neg") * F.coalesce(
        F.sum("pos").over(preceding), F.lit(0.0)
    )
    auc_df = (
        partition_totals_df.withColumn("pairs", F.col("pairs") + cross_partition_pairs)
        .groupBy(group_col, "resample")
        .agg(F.try_divide(F.sum("pairs"), F.sum("pos") * F.sum("neg")).alias("auc"))
    )

    is_original = F.col("resample") == 0
    tail_prob = (1 - confidence_level) / 2
    resampled_auc = F.when(~is_original, F.col("auc"))
    return auc_df.groupBy(group_col).agg(
        F.max(F.when(is_original, F.col("auc"))).alias("roc_auc"),
        F.percentile(resampled_auc, tail_prob).alias("auc_low"),
        F.percentile(resampled_auc, 1 - tail_prob).alias("auc_high"),
    )


def _summarize_partition_groups(
    batches: Iterator[pa.RecordBatch], multipliers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted positives, negatives and concordant pairs per group and resample of a sorted partition."""
    poisson_table = _poisson_lookup_table()
    for _, group_slices in groupby(
        _iter_group_slices(batches), key=lambda batch: batch.column(0)[0].as_py()
    ):
        pos, neg, pairs = np.zeros((3, len(multipliers) + 1))
        for batch in group_slices:
            weights = _resample_weights(
                batch["cluster"].to_numpy(), multipliers, poisson_table
            )
            is_positive = batch["side"].to_numpy() != 0
            cumulative_pos = np.vstack([pos, weights[is_positive]]).cumsum(axis=0)
            pos_ranked_higher = cumulative_pos[is_positive.cumsum()[~is_positive]]
            neg_weights = weights[~is_positive]
            pairs += np.einsum("ij,ij->j", neg_weights, pos_ranked_higher)
            pos = cumulative_pos[-1]
            neg = neg + neg_weights.sum(axis=0)
        sort_keys = batch.take(np.zeros(len(pos), dtype=np.int64))
        yield pa.record_batch(
            [*sort_keys.columns, np.arange(len(pos), dtype=np.int32), pos, neg, pairs],
            names=[*batch.schema.names, "resample", "pos", "neg", "pairs"],
        )


def _iter_group_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of the sorted batches that each contain a single group and fit in the CPU cache."""
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch.column(0)).run_ends.to_pylist():
            for offset in range(start, end, _ROWS_PER_BATCH):
                yield batch.slice(offset, min(_ROWS_PER_BATCH, end - offset))
            start = end


def _poisson_lookup_table() -> np.ndarray:
    """Build an inverse CDF table that maps each uniform `_DRAW_BITS`-bit integer to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(
        cdf, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    ).astype(np.uint8)


def _resample_weights(
    cluster_hashes: np.ndarray, multipliers: np.ndarray, poisson_table: np.ndarray
) -> np.ndarray:
    """Return the weight of each row in each resample. Resample 0 is the original data."""
    uniform = (cluster_hashes.view(np.uint64)[:, None] * multipliers) >> np.uint64(
        64 - _DRAW_BITS
    )
    weights = np.ones((len(cluster_hashes), len(multipliers) + 1))
    weights[:, 1:] = poisson_table[uniform.view(np.int64)]
    return weights
