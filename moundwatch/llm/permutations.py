"""Executor-side code for a permutation index, which stores each vector's nearest pivots in an inverted index.

Based on Amato, Gennaro and Savino, "MI-File: Using Inverted Files for Scalable Approximate Similarity
Search" (2014).
"""

from typing import NamedTuple, Self

import numpy as np

from moundwatch.llm.arrays import lengths_to_offsets, concat_ranges

_ROWS_PER_BATCH = 512


class InvertedIndex(NamedTuple):
    """Posting lists by pivot.

    For pivot `p`, the slice `bounds[p]:bounds[p + 1]` of `members` holds the vectors whose permutation prefix contains
    `p`, and the same slice of `ranks` holds its rank in each prefix.
    """

    bounds: np.ndarray
    members: np.ndarray
    ranks: np.ndarray

    @classmethod
    def post(cls, prefixes: np.ndarray, n_pivots: int) -> Self:
        """Build the index from permutation prefixes, given as one row of nearest pivots per vector."""
        members, ranks = np.divmod(
            np.argsort(prefixes, axis=None, kind="stable"), prefixes.shape[1]
        )
        offsets = lengths_to_offsets(np.bincount(prefixes.ravel(), minlength=n_pivots))
        return cls(
            offsets.astype(np.int32), members.astype(np.int32), ranks.astype(np.int16)
        )

    def footrule(self, prefix: np.ndarray, n_members: int) -> np.ndarray:
        """Return Spearman's footrule distance from `prefix` to each member's prefix.

        A missing pivot is ranked just past the end. Prefixes with no pivot in common are at the maximum distance, so
        only the posting lists of the given pivots are read.
        """
        length = len(prefix)
        posting_counts = self.bounds[prefix + 1] - self.bounds[prefix]
        postings = concat_ranges(self.bounds[prefix], posting_counts)
        max_ranks = np.maximum(
            np.repeat(np.arange(length, dtype=np.int16), posting_counts),
            self.ranks[postings],
        )
        overlap_scores = np.bincount(
            self.members[postings], length - max_ranks, n_members
        )
        return length * (length + 1) - 2 * overlap_scores.astype(np.int64)


def select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct vectors by farthest-first traversal, so dense clusters get few pivots."""
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    sq_norms = (sample**2).sum(axis=1)
    min_sq_dists = np.full(len(sample), np.inf)
    selected = []
    while len(selected) < count and min_sq_dists.max(initial=0) > 0:
        selected.append(farthest := min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists,
            sq_norms + sq_norms[farthest] - 2 * (sample @ sample[farthest]),
        )
        min_sq_dists[farthest] = 0
    return sample[selected]


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of each vector's `length` nearest pivots, nearest first."""
    length = min(length, len(pivots))
    half_sq_norms = (pivots**2).sum(axis=1) / 2
    prefixes = np.empty((len(vectors), length), dtype=np.int16)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        distance_scores = (
            half_sq_norms - vectors[start : start + _ROWS_PER_BATCH] @ pivots.T
        )
        nearest = np.argpartition(distance_scores, length - 1, axis=1)[:, :length]
        order = np.argsort(np.take_along_axis(distance_scores, nearest, axis=1), axis=1)
        prefixes[start : start + _ROWS_PER_BATCH] = np.take_along_axis(
            nearest, order, axis=1
        )
    return prefixes


def smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest values in ascending index order, breaking ties by lowest index."""
    if k >= len(values):
        return np.arange(len(values))
    kth_value = np.partition(values, k - 1)[k - 1]
    below = np.flatnonzero(values < kth_value)
    return np.sort(
        np.concatenate((below, np.flatnonzero(values == kth_value)[: k - len(below)]))
    )
