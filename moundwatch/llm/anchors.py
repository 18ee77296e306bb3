"""Content-defined chunking of texts, so that identical windows can be grouped without processing each individually.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. Identical windows therefore
have the same anchor at the same offset. A segment is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from moundwatch.llm.arrays import run_start_mask
from moundwatch.llm.run_length_index import sliding_uint64_words

MAX_WINDOW = 2**14
_BLOCK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Per-segment arrays: text index, first window position, window count, anchor offset in that window, anchor hash."""

    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray


def anchor_length(window_size: int) -> int:
    """Return the largest power of two up to half the window size: long enough to be rare, yet shared by many windows."""
    if not 16 <= window_size <= MAX_WINDOW:
        raise ValueError(
            f"A window must have 16 to {MAX_WINDOW} bytes, not {window_size}."
        )
    return 1 << (window_size.bit_length() - 2)


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[Segments]:
    """Yield the segments of concatenated texts in cache-sized blocks. Each window belongs to exactly one segment."""
    max_anchor_offset = window_size - anchor_length(window_size)
    for block_start in range(0, len(data), _BLOCK_WINDOWS):
        # Pad by one segment length so that segments starting in this block do not depend on block boundaries.
        base = max(block_start - 1, 0)
        block = data[
            base : block_start + _BLOCK_WINDOWS + max_anchor_offset + window_size
        ]
        if len(block) < window_size:
            return
        hashes = _compute_anchor_hashes(block, anchor_length(window_size))
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(sort_keys, max_anchor_offset + 1)
        run_starts = run_start_mask(minimizers)
        run_starts[
            offsets[slice(*np.searchsorted(offsets, [base, base + len(minimizers)]))]
            - base
        ] = True

        run_starts = np.flatnonzero(run_starts)
        starts = run_starts + base
        stops = np.append(run_starts[1:], len(minimizers)) + base
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        stops = np.minimum(stops, offsets[text_ids + 1] - window_size + 1)
        valid = np.flatnonzero(
            (starts < stops)
            & (starts >= block_start)
            & (starts < block_start + _BLOCK_WINDOWS)
        )
        run_starts = run_starts[valid]
        starts = starts[valid]
        stops = stops[valid]
        text_ids = text_ids[valid]
        anchor_pos = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        yield Segments(
            text_ids,
            starts - offsets[text_ids],
            stops - starts,
            anchor_pos - run_starts,
            hashes[anchor_pos].view(np.int64),
        )


def _compute_anchor_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position, by repeatedly doubling the span from 8 bytes."""
    hashes = sliding_uint64_words(data)[: len(data) - 7] * _ODD_MULTIPLIER
    span = 8
    while span < length:
        left = hashes[:-span]
        mixed = left >> np.uint64(29)
        mixed ^= left
        mixed *= _ODD_MULTIPLIER
        mixed += hashes[span:]
        hashes, span = mixed, 2 * span
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
