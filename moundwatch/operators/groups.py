"""Top-N selection per group, and detection and salting of groups that are too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.operators.lookups import broadcast_if_small
from moundwatch.session import max_group_rows


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `place`. Null keys are grouped together.

    Spark pushes a row number limit down to every map task, so a group of any size adds at most `n` rows
    per task to the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def keep_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows, with their row number in `place`. The limit is applied before the global window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame | None:
    """Return the keys of groups with more than `max_rows` rows, or None if there are none.

    `max_rows` defaults to the per-task row limit. Only the key columns are read, and one count per key and task is
    shuffled.
    """
    counts_df = df.groupBy(*keys).count()
    oversized_keys = counts_df.filter(
        F.col("count") > (max_rows or max_group_rows(df.sparkSession))
    ).select(*keys)
    return None if oversized_keys.isEmpty() else broadcast_if_small(oversized_keys)


def fan_out_join(
    lookup_df: DataFrame,
    query_df: DataFrame,
    keys: Sequence[str],
    n_queries: float = math.inf,
) -> DataFrame:
    """Inner join each query row to all lookup rows with the same key, salting hot keys.

    The output of a hot key is far larger than its input, which hides the skew from adaptive query execution. Its query
    rows are salted, and its lookup rows are replicated for each salt value. Passing `n_queries`, the row count of
    `query_df`, can skip the scan for hot keys.
    """
    keys, spark = list(keys), query_df.sparkSession
    if (
        n_queries <= max_group_rows(spark)
        or find_oversized_groups(query_df, keys) is None
    ):
        return lookup_df.join(query_df, keys)
    n_salts = F.ceil(F.count("*") / max_group_rows(spark)).alias("_shares")
    salt_counts_df = broadcast_if_small(query_df.groupBy(keys).agg(n_salts))
    salted_df = query_df.join(salt_counts_df, keys).withColumn(
        "_share", F.pmod(F.xxhash64(*query_df.columns), "_shares")
    )
    replicated_df = lookup_df.join(salt_counts_df, keys).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    salted_keys = [*keys, "_shares", "_share"]
    repartitioned_df = replicated_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *salted_keys
    )
    return repartitioned_df.join(salted_df, salted_keys).drop("_shares", "_share")
