"""Diff two versions of a table as multisets of rows, at a cost that scales with the amount of change.

A first scan sums row hashes per bucket and shuffles only those checksums. Buckets with matching checksums are treated
as equal, with a collision probability of about 2^-128. The others are flagged in a bitmap of bounded size, and only
their rows are shuffled and compared by value. More changes fill more of the bitmap but do not affect correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.session import materialize, max_broadcast_rows

_WORD_BITS = 64
_SEEDS = (1, 2)


class TableComparison:
    """A null-safe comparison of `old_df` and `new_df`, which must have the same columns, in any order.

    Rows are bucketed by the `near` columns. Passing the tables' clustering columns lets tasks aggregate most checksums
    before the shuffle; by default rows are bucketed by a hash of all columns.
    """

    def __init__(
        self, old_df: DataFrame, new_df: DataFrame, near: Sequence[str] | None = None
    ) -> None:
        _require_same_columns(old_df, new_df)
        self.columns = old_df.columns
        row = F.struct(*(F.col(f"`{name}`") for name in self.columns)).alias("row")
        # Cap the number of bitmap words at the broadcast row limit.
        n_buckets = _WORD_BITS * max_broadcast_rows(old_df.sparkSession)
        union_df = old_df.select(row, F.lit(-1).alias("sign")).union(
            new_df.select(row, F.lit(1))
        )
        bucketed_df = union_df.withColumn(
            "bucket", F.pmod(_null_safe_hash(near or self.columns, 0), F.lit(n_buckets))
        )

        terms = [
            F.lit(1),
            *(
                half
                for seed in _SEEDS
                for half in _split_high_low_bits(_null_safe_hash(self.columns, seed))
            ),
        ]
        checksum_deltas = F.array(
            *(F.sum(F.col("sign") * term.cast("decimal(10)")) for term in terms)
        ).alias("balances")
        mismatched_df = (
            bucketed_df.groupBy("bucket")
            .agg(checksum_deltas)
            .filter(F.exists("balances", lambda delta: delta != 0))
        )
        word = F.expr(f"bucket div {_WORD_BITS}")
        bit = F.expr(f"shiftleft(1L, int(bucket % {_WORD_BITS}))")
        bitmap_df = materialize(
            mismatched_df.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
        )
        flagged_df = bucketed_df.withColumn("word", word).join(
            F.broadcast(bitmap_df), "word", "left"
        )
        self._rows = flagged_df.select(
            "row", "sign", (F.zeroifnull("bits").bitwiseAND(bit) != 0).alias("suspect")
        )

    def changes(self) -> DataFrame:
        """Return each distinct row whose count differs between versions, with `change_type`, `n_old` and `n_new`."""
        change_type = "if(n_new > n_old, 'added', 'removed') AS change_type"
        return (
            self._counts()
            .filter("n_old != n_new")
            .selectExpr(change_type, "n_old", "n_new", "row.*")
        )

    def added(self) -> DataFrame:
        """Return `new_df EXCEPT ALL old_df`."""
        return self._copies("n_new - n_old")

    def removed(self) -> DataFrame:
        """Return `old_df EXCEPT ALL new_df`."""
        return self._copies("n_old - n_new")

    def common(self) -> DataFrame:
        """Return `old_df INTERSECT ALL new_df`. Rows in buckets with matching checksums are not shuffled."""
        unchanged_df = self._rows.filter("sign = 1 AND NOT suspect").select("row.*")
        return unchanged_df.union(self._copies("least(n_old, n_new)"))

    def n_rows_compared(self) -> int:
        """Count the rows of both versions that are in buckets with mismatched checksums."""
        return self._rows.filter("suspect").count()

    def _counts(self) -> DataFrame:
        counts = [
            F.count_if(F.col("sign") == sign).alias(name)
            for name, sign in (("n_old", -1), ("n_new", 1))
        ]
        return self._rows.filter("suspect").groupBy("row").agg(*counts)

    def _copies(self, count_expr: str, chunk_size: int = 1000) -> DataFrame:
        """Replicate each row `count_expr` times, exploding twice to keep arrays small for heavily duplicated rows."""
        counts_df = (
            self._counts().selectExpr("row", f"{count_expr} AS n").filter("n > 0")
        )
        chunks_df = counts_df.selectExpr(
            "row", f"explode(sequence(n, 1, {-chunk_size})) AS n"
        )
        return chunks_df.selectExpr(
            "row", f"explode(sequence(1, least(n, {chunk_size})))"
        ).select("row.*")


def _null_safe_hash(columns: Sequence[str], seed: int) -> Column:
    """Hash each value together with a null flag, because Spark's hash skips nulls."""
    values = [F.col("row")[name] for name in columns]
    return F.xxhash64(
        F.lit(seed), *(part for value in values for part in (value, value.isNull()))
    )


def _split_high_low_bits(value: Column) -> tuple[Column, Column]:
    return F.shiftright(value, 32), value.bitwiseAND(2**32 - 1)


def _require_same_columns(old_df: DataFrame, new_df: DataFrame) -> None:
    old_columns, new_columns = (
        {f"{name} {dtype}" for name, dtype in df.dtypes} for df in (old_df, new_df)
    )
    if old_columns != new_columns:
        only_old = sorted(old_columns - new_columns)
        only_new = sorted(new_columns - old_columns)
        raise ValueError(
            f"The versions have different columns. Only in the old: {only_old}; in the new: {only_new}."
        )
