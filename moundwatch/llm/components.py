"""Distributed connected components for graphs too large for one machine and groups too large for one task."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.llm.arrays import concat_ranges, run_start_mask, slice_batches_by_key
from moundwatch.llm.frames import stored

# Vectorized predicate that takes two arrays of row indices and returns whether each pair of rows is linked.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MAX_PIVOTS = 32
_PAIRS_PER_TEST = 2**13
_BATCH_BYTES = 2**21


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`node`, `root`) with a `component`: a representative node reachable from it.

    Each level contracts every node into its lowest-ranked neighbor. Ranks are hashes, so even a path graph needs only
    O(log n) levels. Converged components are removed from the graph, and each level is materialized to truncate lineage.
    """
    levels = []
    while (n_edges := edges.count()) or not levels:
        min_node = (
            F.when(_node_rank("node") < _node_rank("root"), F.col("node"))
            .otherwise(F.col("root"))
            .alias("lower")
        )
        endpoints = edges.select(
            F.explode(F.array("node", "root")).alias("node"), min_node
        )
        min_neighbor = F.min_by("lower", _node_rank("lower")).alias("component")
        merges = stored(endpoints.groupBy("node").agg(min_neighbor), "merges", n_edges)
        contracted = (
            edges.join(merges, "node")
            .join(merges.toDF("root", "other"), "root")
            .filter("component != other")
        )
        edges = stored(
            contracted.select("component", "other").toDF("node", "root").distinct(),
            "edges",
            n_edges,
        )
        levels.append(merges)
    labels = levels.pop()
    for merges in reversed(levels):
        joined = merges.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_test: Callable[[pa.RecordBatch], PairTest],
    block_bytes: int,
    find_independent_set: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connectivity as the pairwise links within each group.

    `members` has `group`, `node` and `n_bytes`, and is scanned several times. `payloads` has `node` and the columns
    that `make_test` needs, with the largest column last. Pairs are never materialized as rows: each task searches a
    tile of about two blocks of `block_bytes` and returns a spanning forest.

    For larger groups, the first block (a random sample) is compared with every other block. This attaches most members
    of a dense group to one main component at linear cost. Only the remaining members are then compared with all blocks.
    `find_independent_set` receives their `group` and `node`, and may return a subset in which no two are linked.
    Comparisons within that subset are skipped.
    """
    members = members.withColumn(
        "share", F.least(F.col("n_bytes") / block_bytes, F.lit(1.0))
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("share")).alias("n_blocks")
    )
    large_groups = stored(
        block_counts.filter("n_blocks > 2"), "crowded-groups", members.count()
    )

    # The first block holds the lowest ranks, so tiles that share it choose the same roots.
    n_blocks = F.col("n_blocks")
    block = F.col("block")
    block_by_rank = F.least(
        F.floor((_node_rank("node") / 2.0**64 + 0.5) * n_blocks), n_blocks - 1
    )
    with_blocks = members.join(large_groups, "group", "left").withColumn(
        "block", block_by_rank
    )
    tile_index = F.explode(
        F.when(block == 0, F.sequence(F.lit(1), n_blocks - 1)).otherwise(F.array(block))
    )
    large_group_id = F.when(n_blocks.isNotNull(), F.col("group")).alias("crowd")
    assignments = with_blocks.withColumn("meets", tile_index).select(
        "node", large_group_id, F.xxhash64("group", "meets").alias("tile")
    )
    forests = stored(
        _search_tiles(assignments, payloads, make_test).distinct(), "forests"
    )
    if large_groups.isEmpty():
        return forests.drop("crowd")

    large_group_forests = forests.withColumnRenamed("crowd", "group").dropna()
    assignments = _assign_remaining_tiles(
        with_blocks.filter(block > 0), large_group_forests, find_independent_set
    )
    return stored(
        forests.union(_search_tiles(assignments, payloads, make_test))
        .drop("crowd")
        .distinct(),
        "forests",
    )


def find_tile_roots(tiles: np.ndarray, is_linked: PairTest) -> np.ndarray:
    """Return the index of the first row in each row's component, searching all tiles at once.

    Rows must be sorted by tile. Each is compared only until visited, so near-duplicates cost about one test per row.
    """
    tiles = np.cumsum(run_start_mask(tiles))
    roots = np.arange(len(tiles))
    unvisited = np.arange(len(tiles))
    frontier = np.arange(0)
    for step in count(1):
        is_seed = run_start_mask(tiles[unvisited])
        is_seed[is_seed] = ~np.isin(tiles[unvisited[is_seed]], tiles[frontier])
        unvisited, frontier = unvisited[~is_seed], np.sort(
            np.concatenate((frontier, unvisited[is_seed]))
        )
        if not len(unvisited):
            break
        is_pivot = np.arange(len(frontier)) - np.searchsorted(
            tiles[frontier], tiles[frontier]
        ) < min(step, _MAX_PIVOTS)
        pivots = frontier[is_pivot]
        frontier = frontier[~is_pivot]
        low, high = np.searchsorted(
            tiles[unvisited], [tiles[pivots], tiles[pivots] + 1]
        )
        sources = np.repeat(pivots, high - low)
        targets = concat_ranges(low, high - low)
        visited = np.zeros(len(unvisited), dtype=bool)
        for start in range(0, len(sources), _PAIRS_PER_TEST):
            left = sources[start : start + _PAIRS_PER_TEST]
            right = targets[start : start + _PAIRS_PER_TEST]
            matches = is_linked(left, unvisited[right])
            roots[unvisited[right[matches]]], visited[right[matches]] = (
                roots[left[matches]],
                True,
            )
        unvisited, frontier = unvisited[~visited], np.concatenate(
            (frontier, unvisited[visited])
        )
    return roots


def _node_rank(node: str) -> Column:
    return F.xxhash64(node)


def _assign_remaining_tiles(
    members: DataFrame,
    forests: DataFrame,
    find_independent_set: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Assign tiles covering all pairs in a group, except pairs within its main component or its independent set."""
    main_roots = (
        forests.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max_by("root", "count").alias("root"))
    )
    attached = forests.join(main_roots, ["group", "root"], "semi")
    category = F.when(F.isnull("root"), "loose").otherwise("attached").alias("party")
    n_members = members.count()
    members = members.join(attached, ["group", "node"], "left").select(
        "group", "node", "share", category
    )
    members = stored(members, "crowds", n_members)
    if find_independent_set:
        independent = find_independent_set(
            members.filter("party = 'loose'")
        ).withColumn("found", F.lit("stranger"))
        labeled = members.join(independent, ["group", "node"], "left").withColumn(
            "party", F.coalesce("found", "party")
        )
        members = stored(labeled.drop("found"), "crowds", n_members)
    category, categories = F.col("party"), ("loose", "attached", "stranger")
    count_exprs = [
        F.ceil(F.sum(F.when(category == name, F.col("share")).otherwise(0))).alias(name)
        for name in categories
    ]
    block_counts = (
        members.groupBy("group")
        .agg(*count_exprs)
        .filter("loose > 0 OR least(attached, stranger) > 0")
    )
    with_block_counts = members.join(
        stored(block_counts, "crowd-blocks", n_members), "group"
    )

    # Blocks are numbered consecutively across the three categories. Only `loose` members are paired with blocks of
    # their own category.
    n_loose, n_attached, n_independent = map(F.col, categories)
    first_block = (
        F.when(category == "loose", 0)
        .when(category == "attached", n_loose)
        .otherwise(n_loose + n_attached)
    )
    n_category_blocks = (
        F.when(category == "loose", n_loose)
        .when(category == "attached", n_attached)
        .otherwise(n_independent)
    )
    n_skipped = F.when(category == "loose", 0).otherwise(n_category_blocks)
    pair_indices = F.explode(
        F.sequence(F.lit(0), n_loose + n_attached + n_independent - n_skipped - 1)
    )
    block = first_block + F.pmod(_node_rank("node"), n_category_blocks)
    pair_index = F.col("turn")
    other_block = F.when(pair_index < first_block, pair_index).otherwise(
        pair_index + n_skipped
    )
    tile = F.xxhash64(
        "group", F.least(block, other_block), F.greatest(block, other_block)
    )
    return with_block_counts.withColumn("turn", pair_indices).select(
        "node", F.col("group").alias("crowd"), tile.alias("tile")
    )


def _search_tiles(
    seats: DataFrame,
    payloads: DataFrame,
    make_test: Callable[[pa.RecordBatch], PairTest],
) -> DataFrame:
    largest_column = payloads.columns[-1]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(
            batches, "tile", largest_column, _BATCH_BYTES
        ):
            roots = find_tile_roots(batch["tile"].to_numpy(), make_test(batch))
            edges = pa.record_batch(
                {
                    "crowd": batch["crowd"],
                    "node": batch["node"],
                    "root": batch["node"].take(roots),
                }
            )
            yield edges.filter(roots != np.arange(len(roots)))

    partitioned = (
        seats.join(payloads, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", _node_rank("node"))
    )
    return partitioned.mapInArrow(search_partition, "crowd long, node long, root long")
