"""Fixed-size threshold tables for score logs that are too large to sort.

Bin edges are quantiles of the positive-class scores. Each edge gets its own bin, so ties add no error, and a bin
between two edges holds at most about 1/2048 of the positives. That fraction bounds the error: at most half of it for
ROC-AUC, twice it for the best F1, and 15 times it for average precision on a trillion rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.operators.thresholds import accumulate_counts, label_counts

_SEARCH_STEPS = 11
_NUM_EDGES = 2**_SEARCH_STEPS - 1
_ACCURACY = 20_000


def binned_threshold_table(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a threshold table from the minimum score of each bin. `tp` and `fp` are exact at those thresholds.

    Scans the input twice and shuffles only quantile sketches and bin counts. Group columns must not be null.
    """
    percentiles = F.expr(
        "array({})".format(
            ", ".join(f"{k / (_NUM_EDGES - 1)}D" for k in range(_NUM_EDGES))
        )
    )
    edges = (
        scored.filter(F.col("label") == 1)
        .groupBy(*group_cols)
        .agg(F.percentile_approx("score", percentiles, _ACCURACY).alias("edges"))
    )
    binned = _assign_score_bins(
        scored.join(broadcast_if_small(edges), list(group_cols), "left")
    )
    on_edge = F.get("edges", F.col("passed") - 1) == F.col("score")
    bins = binned.groupBy(*group_cols, "passed", on_edge.alias("on_edge")).agg(
        F.min("score").alias("score"), *label_counts()
    )
    return accumulate_counts(
        bins.drop("passed", "on_edge"), group_cols, largest_group=2 * _NUM_EDGES + 1
    )


def _assign_score_bins(df: DataFrame) -> DataFrame:
    """Add `passed`, the number of sorted `edges` at or below `score`, using a codegen-friendly binary search."""
    df = df.withColumn("passed", F.lit(0))
    for step in reversed(range(_SEARCH_STEPS)):
        candidate = F.col("passed") + 2**step
        is_at_or_above = F.get("edges", candidate - 1) <= F.col("score")
        df = df.withColumn(
            "passed", F.when(is_at_or_above, candidate).otherwise(F.col("passed"))
        )
    return df
