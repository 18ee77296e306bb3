"""Helpers for building small lookup tables and broadcasting them only after checking their size."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moundwatch.session import materialize, max_broadcast_rows

MAX_BROADCAST_BYTES = 32 * 2**20
# A Bloom filter has at most this many blocks of four 64-bit words (8 MB in total), regardless of the number of keys.
_BLOOM_BLOCKS = 2**18
_BLOOM_WORDS = 4


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants, embedded in the query plan so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input to shared storage and add a broadcast hint if it is within the row and byte limits.

    A larger input falls back to a shuffle join, where adaptive query execution splits skewed keys.
    """
    return broadcast_if_small_with_stats(df)[0]


def broadcast_if_small_with_stats(df: DataFrame, *aggregates: Column) -> tuple:
    """Return `broadcast_if_small(df)` followed by the `aggregates`, computed in the same scan as the size check."""
    materialized = materialize(df)
    total_bytes = F.zeroifnull(F.sum(F.octet_length(F.struct("*").cast("string"))))
    n_rows, n_bytes, *stats = materialized.agg(
        F.count("*"), total_bytes, *aggregates
    ).first()
    is_small = (
        n_rows <= max_broadcast_rows(df.sparkSession) and n_bytes <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(materialized) if is_small else materialized, *stats


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys_df` and rows that definitely do not. Matching is null-safe.

    Rows are probed against a broadcast Bloom filter without a shuffle, so a later exact join or aggregation only needs
    to shuffle the possible matches. The false positive rate grows with the number of keys.
    """
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast(`{name}` AS {dtypes[name]})' for name in keys_df.columns)})"
    block = F.expr(f"pmod({key_hash}, {_BLOOM_BLOCKS})")
    masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright({key_hash}, {32 + 6 * n}) & 63))"
        for n in range(_BLOOM_WORDS)
    }
    words = [F.expr(f"bit_or({mask})").alias(word) for word, mask in masks.items()]
    bloom = keys_df.groupBy(block.alias("_bloom_block")).agg(*words)
    probed = df.join(F.broadcast(bloom), block == F.col("_bloom_block"), "left")
    may_match = F.expr(
        " AND ".join(
            f"(coalesce({word}, 0L) & {mask}) != 0" for word, mask in masks.items()
        )
    )
    return probed.where(may_match).drop(*bloom.columns), probed.where(~may_match).drop(
        *bloom.columns
    )


@dataclass(frozen=True)
class KeySet:
    """Distinct keys for semi and anti joins, with the min and max of the first key column. Null keys never match.

    If there are too many keys to broadcast, a Bloom filter is applied first so that only possible matches are shuffled.
    """

    keys: DataFrame
    low: Any
    high: Any
    is_large: bool = False

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Build a key set from the distinct values of `columns` in `df`."""
        aggregates = (
            F.min(columns[0]),
            F.max(columns[0]),
            F.count("*") > max_broadcast_rows(df.sparkSession),
        )
        return cls(
            *broadcast_if_small_with_stats(df.select(*columns).distinct(), *aggregates)
        )

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key. The min/max filter is pushed down to the scan to skip row groups."""
        in_range = df.where(F.col(self.keys.columns[0]).between(self.low, self.high))
        candidates = (
            split_by_bloom_filter(in_range, self.keys)[0] if self.is_large else in_range
        )
        return candidates.join(self.keys, self.keys.columns, "semi").to(df.schema)

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not match any key."""
        if not self.is_large:
            return df.join(self.keys, self.keys.columns, "anti").to(df.schema)
        candidates, unmatched = split_by_bloom_filter(df, self.keys)
        return unmatched.unionByName(
            candidates.join(self.keys, self.keys.columns, "anti")
        )
