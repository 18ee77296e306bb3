"""Executor-side vector quantization: exact nearest codebook entry search, with candidates cached per grid cell.

An entry is pruned from a cell if its minimum distance to the cell's bounding box exceeds another entry's maximum
distance, since it cannot be nearest to any point in that cell. The remaining candidates are computed the first time a
cell is seen, and points are compared only against those.
"""

import numpy as np

from moundwatch.llm.arrays import run_start_mask

_ROWS_PER_BATCH = 2048
_OUT_OF_GRID_CELL = -1


class GridCellCache:
    """Nearest-entry lookup for one integer codebook, using a uniform grid of at most `n_cells` cells around it.

    Points outside the grid share one cell in which every entry is a candidate. Pruning removes most entries when
    subvectors are low-dimensional or clustered, and few when they are spread uniformly over many dimensions. Results
    are exact in either case.
    """

    def __init__(self, entries: np.ndarray, n_cells: int) -> None:
        self.entries = entries
        self.n_measured = 0
        margin = np.ptp(entries, axis=0) // 4
        self._origin = entries.min(axis=0) - margin
        extent = np.ptp(entries, axis=0) + 2 * margin + 1
        self._slabs = np.ones_like(extent)
        for _ in range(n_cells.bit_length() - 1):
            self._slabs[(extent / self._slabs).argmax()] *= 2
        self._side = -(-extent // self._slabs)
        self._strides = self._slabs.prod() // self._slabs.cumprod()
        self._list_of_cell = {_OUT_OF_GRID_CELL: 0}
        self._list_numbers = {np.ones(len(entries), dtype=bool).tobytes(): 0}
        self._lists = [np.arange(len(entries))]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and the squared distance to it. Ties go to the lower index."""
        list_ids = self._candidate_lists(points)
        nearest = np.empty(len(points), dtype=np.int64)
        order = np.argsort(list_ids, kind="stable")
        is_batch_start = run_start_mask(list_ids[order]) | (
            np.arange(len(order)) % _ROWS_PER_BATCH == 0
        )
        for rows in np.split(order, np.flatnonzero(is_batch_start))[1:]:
            candidates = self._lists[list_ids[rows[0]]]
            nearest[rows] = candidates[
                _find_nearest_entries(points[rows], self.entries[candidates])
            ]
            self.n_measured += len(rows) * len(candidates)
        return nearest, ((points - self.entries[nearest]) ** 2).sum(axis=1)

    def _candidate_lists(self, points: np.ndarray) -> np.ndarray:
        """Return each point's candidate list id. Cells with identical lists share an id and are batched together."""
        coords = (points - self._origin) // self._side
        in_grid = ((coords >= 0) & (coords < self._slabs)).all(axis=1)
        # A cell id is the mixed-radix encoding of its grid coordinates, so ids never collide.
        cells, cell_indices = np.unique(
            np.where(in_grid, coords @ self._strides, _OUT_OF_GRID_CELL),
            return_inverse=True,
        )
        uncached_cells = np.array(
            [cell for cell in cells.tolist() if cell not in self._list_of_cell]
        )
        for start in range(0, len(uncached_cells), _ROWS_PER_BATCH):
            self._memoise(uncached_cells[start : start + _ROWS_PER_BATCH])
        return np.array(
            [self._list_of_cell[cell] for cell in cells.tolist()], dtype=np.int64
        )[cell_indices]

    def _box_distances(self, boxes: np.ndarray, axes: range) -> np.ndarray:
        """Return the minimum and maximum squared distance from each box to each entry along `axes`.

        Squared distances are additive across axes, and many boxes share coordinates on half of the axes, so each
        distinct half is computed only once.
        """
        if len(axes) == 1:
            cell_width = self._side[axes[0]]
            components = self.entries[:, axes[0]]
            below = self._origin[axes[0]] + boxes[:, None] * cell_width - components
            above = 1 - cell_width - below
            return (
                np.stack(
                    [np.maximum(np.maximum(below, above), 0), np.minimum(below, above)],
                    axis=1,
                )
                ** 2
            )
        left_axes = axes[: len(axes) // 2]
        right_axes = axes[len(axes) // 2 :]
        halves = np.divmod(boxes, self._slabs[right_axes].prod())
        (left_boxes, left_inverse), (right_boxes, right_inverse) = (
            np.unique(half, return_inverse=True) for half in halves
        )
        distances = self._box_distances(left_boxes, left_axes)[left_inverse]
        distances += self._box_distances(right_boxes, right_axes)[right_inverse]
        return distances

    def _memoise(self, cells: np.ndarray) -> None:
        min_dists, max_dists = self._box_distances(
            cells, range(len(self._slabs))
        ).swapaxes(0, 1)
        for cell, is_candidate in zip(
            cells.tolist(),
            min_dists <= max_dists.min(axis=1, keepdims=True),
            strict=True,
        ):
            self._list_of_cell[cell] = self._list_numbers.setdefault(
                is_candidate.tobytes(), len(self._lists)
            )
            if len(self._lists) < len(self._list_numbers):
                self._lists.append(np.flatnonzero(is_candidate))


def _find_nearest_entries(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest entry by brute force.

    Uses float64 where possible: it multiplies much faster than integers and is exact while every sum stays below 2^53.
    """
    max_abs = int(max(np.abs(points).max(), np.abs(entries).max()))
    if 3 * points.shape[1] * max_abs**2 < 2**53:
        points = points.astype(np.float64)
        entries = entries.astype(np.float64)
    relative_distances = points @ (-2 * entries.T)
    relative_distances += (entries**2).sum(axis=1)
    return relative_distances.argmin(axis=1)
