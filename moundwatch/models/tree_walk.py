"""Executor-side tree scoring: vectorized traversal of many trees for a batch of rows, one level at a time."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlatTree(NamedTuple):
    """A tree as node arrays, root first. A leaf is its own child, so every traversal takes `depth` steps."""

    inputs: np.ndarray
    values: np.ndarray
    children: np.ndarray
    depth: int


def cumulative_tree_predictions(
    inputs: Column, trees: Sequence[FlatTree], tree_counts: Sequence[int]
) -> Column:
    """Return the sum of the leaf values of the first n trees, for each n in the ascending `tree_counts`.

    `inputs` is an array column of feature values. Rows with a null array are skipped and get sums of 0.
    """

    @F.arrow_udf("array<double>")
    def walk_trees(rows: pa.Array) -> pa.Array:
        valid_rows = rows.drop_null()
        is_valid = rows.is_valid().to_numpy(zero_copy_only=False)
        feature_values = valid_rows.flatten().to_numpy(zero_copy_only=False)
        lengths = valid_rows.value_lengths().to_numpy()
        row_offsets = np.cumsum(lengths, dtype=np.intp) - lengths
        sums = np.zeros((len(rows), len(tree_counts)))
        total = np.zeros(len(valid_rows))
        prev_count = 0
        for stage, count in enumerate(tree_counts):
            for tree in trees[prev_count:count]:
                total += _traverse_tree(tree, feature_values, row_offsets)
            sums[is_valid, stage], prev_count = total, count
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * len(tree_counts), sums.ravel()
        )

    return walk_trees(inputs)


def _traverse_tree(
    tree: FlatTree, feature_values: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    """Return each row's leaf value. Null inputs arrive as NaN, which compares false and takes the left branch."""
    nodes = np.zeros(len(row_offsets), dtype=np.intp)
    for _ in range(tree.depth):
        goes_right = (
            feature_values[row_offsets + tree.inputs[nodes]] >= tree.values[nodes]
        )
        nodes = tree.children[2 * nodes + goes_right]
    return tree.values[nodes]
