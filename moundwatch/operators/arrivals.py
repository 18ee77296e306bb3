"""Point-in-time window statistics for sequences whose rows arrive out of order.

A row's history is itself and the earlier rows of its sequence that arrived no later. A window frame cannot express
that, so each row filters an array of its preceding rows. To keep those arrays short, a long sequence is processed in
blocks of consecutive arrivals. Each block copies from earlier blocks only the rows that its windows can reach, and
tracks all others as a count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundwatch.operators.groups import find_oversized_groups
from moundwatch.operators.ordering import with_row_numbers, total_column_name
from moundwatch.session import max_group_rows

_MAX_ARRIVAL_BLOCK_ROWS = 512
_SHIFT = "_shift"
_REPLAYED_IN = "_replayed_in"
_N_VISIBLE = "_n_visible"


def with_point_in_time_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    arrival_col: str,
    value_cols: Sequence[str],
    window_size: int,
    head_size: int,
) -> DataFrame:
    """Deduplicate rows and add `n_seen`, the size of each row's history, and four statistics per value column.

    `<value>_mean`, `_std` and `_slope` cover the last `window_size` rows of the history, and `_head_mean` the first
    `head_size`. Null and NaN values are skipped but keep their position. Key, order and arrival columns must not be
    null.
    """
    block_rows = min(_MAX_ARRIVAL_BLOCK_ROWS, max_group_rows(df.sparkSession))
    oversized_keys = find_oversized_groups(df, keys, block_rows)
    deduped_df = df.dropDuplicates([*keys, *order_by])
    blocks_df = deduped_df.withColumns(
        dict.fromkeys((_SHIFT, _REPLAYED_IN, _N_VISIBLE), F.lit(None).cast("bigint"))
    )
    if oversized_keys is not None:
        large_df = deduped_df.join(oversized_keys, list(keys), "semi")
        large_df = _split_into_arrival_blocks(
            large_df,
            keys,
            order_by,
            arrival_col,
            max(window_size, head_size),
            block_rows,
        )
        blocks_df = blocks_df.join(oversized_keys, list(keys), "anti").unionByName(
            large_df.select(*blocks_df.columns)
        )

    entry = F.struct(
        arrival_col, *(F.nanvl(name, F.lit(None)).alias(name) for name in value_cols)
    )
    running_entries = F.collect_list(entry).over(
        Window.partitionBy(*keys, _REPLAYED_IN).orderBy(*order_by)
    )
    history_df = blocks_df.withColumn("_so_far", running_entries).filter(
        F.col(_SHIFT).eqNullSafe(F.col(_REPLAYED_IN))
    )
    history_df = history_df.withColumn(
        "_history", F.filter("_so_far", lambda x: x[arrival_col] <= F.col(arrival_col))
    )
    n_omitted = F.zeroifnull(F.col(_N_VISIBLE) - F.size("_so_far"))
    stats_df = history_df.select(
        *df.columns, (F.size("_history") + n_omitted).alias("n_seen"), "_history"
    )
    for name in value_cols:
        stats_df = _with_statistics(
            stats_df, name, F.col("_history")[name], window_size, head_size
        )
    return stats_df.drop("_history")


def _with_statistics(
    df: DataFrame, name: str, history: Column, window_size: int, head_size: int
) -> DataFrame:
    def array_sum(
        items: Column, term: Callable[[Column], Column] = lambda x: x
    ) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + term(x))

    def array_mean(items: Column) -> Column:
        return F.try_divide(array_sum(items), F.size(items))

    def comoment(left: str, right: str) -> Column:
        return array_sum(
            points,
            lambda point: (point[left] - centroid[left])
            * (point[right] - centroid[right]),
        )

    recent = F.slice(
        history, -F.least(F.size(history), F.lit(window_size)), window_size
    )
    indexed = F.transform(
        recent, lambda value, index: F.struct(index.alias("x"), value.alias("y"))
    )
    points = F.col("_points")
    centroid = F.col("_center")
    df = df.withColumn(
        "_points", F.filter(indexed, lambda point: point["y"].isNotNull())
    )
    df = df.withColumn(
        "_center",
        F.struct(
            array_mean(points["x"]).alias("x"), array_mean(points["y"]).alias("y")
        ),
    )
    statistics = {
        f"{name}_mean": centroid["y"],
        f"{name}_std": F.when(
            F.size(points) > 1, F.sqrt(comoment("y", "y") / (F.size(points) - 1))
        ),
        f"{name}_slope": F.try_divide(comoment("x", "y"), comoment("x", "x")),
        f"{name}_head_mean": array_mean(
            F.array_compact(F.slice(history, 1, head_size))
        ),
    }
    return df.withColumns(statistics).drop("_points", "_center")


def _split_into_arrival_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    arrival_col: str,
    overlap: int,
    block_rows: int,
) -> DataFrame:
    """Assign rows to arrival blocks, and copy in the rows of earlier blocks that each block's windows need.

    A block needs the rows within `overlap` positions of its own rows or of the start of the sequence. A row is visible
    to a block if it arrived by the end of that block, and `_N_VISIBLE` is its position among all visible rows. The
    sequence is also split into chunks by position. Each chunk sends an arrival block only its first and last `overlap`
    visible rows, plus that block's own rows and their neighbors.
    """
    numbered_df = with_row_numbers(
        with_row_numbers(df, keys, order_by, "_place"),
        keys,
        [arrival_col, *order_by],
        "_turn",
    )
    # Every chunk sends rows to every arrival block, so for very long sequences both are sized at sqrt(length).
    length = F.col(total_column_name("_place"))
    size = F.greatest(F.lit(block_rows), F.ceil(F.sqrt(length)))
    payload_cols = [name for name in df.columns if name not in keys]
    entry = F.struct(
        "_place", F.floor((F.col("_turn") - 1) / size).alias(_SHIFT), *payload_cols
    )
    chunks_df = numbered_df.groupBy(
        *keys, F.floor((F.col("_place") - 1) / size).alias("_block")
    ).agg(
        F.sort_array(F.collect_list(entry)).alias("_members"),
        F.max(F.floor((length - 1) / size)).alias("_last_shift"),
    )

    target_block = F.col(_REPLAYED_IN)
    visible = F.col("_visible")
    block_entries = F.col("_own_places")
    pairs_df = chunks_df.withColumn(
        _REPLAYED_IN,
        F.explode(F.sequence(F.array_min(f"_members.{_SHIFT}"), "_last_shift")),
    )
    arrived = F.filter("_members", lambda row: row[_SHIFT] <= target_block)
    pairs_df = pairs_df.withColumn(
        "_visible",
        F.transform(arrived, lambda row, index: row.withField("_index", index)),
    )
    pairs_df = pairs_df.withColumn(
        "_own_places",
        F.explode(F.array(F.filter(visible, lambda row: row[_SHIFT] == target_block))),
    )

    def is_needed(row: Column, index: Column) -> Column:
        is_near_block_row = F.exists(
            block_entries, lambda x: F.abs(x["_index"] - index) <= overlap
        )
        return (
            (index < overlap) | (index >= F.size(visible) - overlap) | is_near_block_row
        )

    candidates_df = pairs_df.select(
        *keys, _REPLAYED_IN, F.inline(F.filter(visible, is_needed))
    )
    block_window = Window.partitionBy(*keys, _REPLAYED_IN).orderBy("_place")
    step = F.when(F.col("_index") == 0, 1).otherwise(
        F.col("_index") - F.lag("_index").over(block_window)
    )
    candidates_df = candidates_df.withColumn("_step", step).withColumn(
        _N_VISIBLE, F.sum("_step").over(block_window)
    )
    is_near_block_row = F.max(F.col(_SHIFT) == target_block).over(
        block_window.rowsBetween(-overlap, overlap)
    )
    return candidates_df.withColumn(
        "_needed", is_near_block_row | (F.col(_N_VISIBLE) <= overlap)
    ).filter("_needed")
