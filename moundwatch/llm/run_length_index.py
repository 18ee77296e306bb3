"""A run-length compressed Burrows-Wheeler transform (BWT) of one text shard, with suffix array samples at run ends.

The index follows Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space" (2020), and the streamed matching statistics follow Boucher et al., "PHONI" (2021).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from moundwatch.llm.arrays import lengths_to_offsets, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_SYMBOLS = 2**_RANK_BITS - 1
# UTF-8 never uses this byte.
SEPARATOR = 0xFF


@dataclass(frozen=True)
class RunLengthIndex:
    """An index over `SEPARATOR`-terminated strings. Its size scales with the number of BWT runs, not the text length.

    Rows are the suffixes in sorted order. For each run of equal symbols in the BWT, `run_starts` holds its first row
    and `lf_shifts` the offset that applies the LF mapping (one symbol backwards) to any of its rows. `samples` holds
    the text position reached by an LF step from the end of the same symbol's previous run. `overlaps` holds the longest
    common prefix (LCP) length of that suffix and the one reached by an LF step from the start of this run.
    """

    run_starts: np.ndarray
    lf_shifts: np.ndarray
    samples: np.ndarray
    overlaps: np.ndarray
    string_ends: np.ndarray
    end_rows: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> Self:
        """Build the index from the bytes of one or more `SEPARATOR`-terminated strings."""
        suffix_array, inverse_suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        run_starts = np.flatnonzero(run_start_mask(bwt))
        run_lengths = np.diff(run_starts, append=len(text))
        symbol_order = np.argsort(bwt[run_starts], kind="stable")

        lf_shifts = np.empty_like(run_starts)
        samples = np.empty_like(run_starts)
        lf_shifts[symbol_order] = (
            lengths_to_offsets(run_lengths[symbol_order])[:-1]
            - run_starts[symbol_order]
        )
        samples[symbol_order] = np.roll(
            suffix_array[(run_starts + run_lengths - 1)[symbol_order]] - 1, 1
        ) % len(text)
        string_ends = np.flatnonzero(text == SEPARATOR)
        run_positions = (suffix_array[run_starts] - 1) % len(text)
        max_lengths = (
            np.repeat(string_ends, np.diff(string_ends, prepend=-1))[run_positions]
            - run_positions
        )
        lcp_lengths = _common_prefix_lengths(text, run_positions, samples, max_lengths)
        return cls(
            run_starts,
            lf_shifts,
            samples,
            lcp_lengths,
            string_ends,
            inverse_suffix_array[string_ends],
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each text position's longest match among the suffixes that sort before it.

        All strings are traversed backwards through the index in lockstep, without accessing the text. Within a run the
        match extends by one symbol. At the start of a run it restarts from the sample at the end of the previous run.
        """
        n_symbols = int(self.string_ends[-1]) + 1
        match_starts = np.zeros(n_symbols, dtype=np.int64)
        match_lengths = np.zeros(n_symbols, dtype=np.int64)
        row_to_run = np.repeat(
            np.arange(len(self.run_starts)), np.diff(self.run_starts, append=n_symbols)
        )
        string_lengths = np.diff(self.string_ends, prepend=-1) - 1
        longest_first = np.argsort(-string_lengths)
        position = self.string_ends[longest_first]
        row = self.end_rows[longest_first]
        match_start = self._suffix_above_ends()[longest_first]
        match_length = np.zeros(len(string_lengths), dtype=np.int64)
        for n_active in (
            len(string_lengths) - np.cumsum(np.bincount(string_lengths))[:-1]
        ):
            row = row[:n_active]
            run = row_to_run[row]
            is_run_start = self.run_starts[run] == row
            match_start = np.where(
                is_run_start, self.samples[run], match_start[:n_active] - 1
            )
            match_length = np.where(
                is_run_start, self.overlaps[run], match_length[:n_active] + 1
            )
            position = position[:n_active] - 1
            row = row + self.lf_shifts[run]
            match_starts[position], match_lengths[position] = match_start, match_length
        return match_starts, match_lengths

    def _suffix_above_ends(self) -> np.ndarray:
        """Return the position of each string's initial zero-length match: the suffix sorted just before its separator.

        Separators occupy the last rows, so all but the first are preceded by another separator.
        """
        row_order = np.argsort(self.end_rows)
        predecessors = np.empty_like(self.string_ends)
        predecessors[row_order[1:]] = self.string_ends[row_order[:-1]]
        predecessors[row_order[0]] = self.samples[
            np.argmax(self.run_starts + self.lf_shifts == self.end_rows[row_order[0]])
        ]
        return predecessors


def mark_repeated_positions(text: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions whose next `length` symbols contain no separator and also start earlier in `text`."""
    match_starts, match_lengths = RunLengthIndex.build(text).matching_statistics()
    # Long matches link all occurrences of a substring into a chain. Pointer jumping finds the root of each chain.
    matched = np.flatnonzero(match_lengths >= length)
    roots = np.arange(len(text))
    roots[matched] = match_starts[matched]
    active = matched
    while len(active):
        next_roots = roots[roots[active]]
        changed = next_roots != roots[active]
        roots[active] = next_roots
        active = active[changed]
    earliest = np.arange(len(text))
    np.minimum.at(earliest, roots[matched], matched)
    return earliest[roots] < np.arange(len(text))


def build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, using prefix doubling and re-sorting only the rows that remain tied."""
    n_symbols, prefix_length = len(text), 5
    if n_symbols > MAX_SYMBOLS:
        raise ValueError(f"A shard may hold {MAX_SYMBOLS} symbols, not {n_symbols}.")
    keys = (sliding_uint64_words(text, ">u8") >> (64 - 8 * prefix_length)).astype(
        np.int64
    )
    tied_rows = np.arange(n_symbols)
    starts = np.arange(n_symbols)
    # Rank 0 is the end-of-text sentinel.
    suffix_array = np.empty(n_symbols, dtype=np.int64)
    ranks = np.zeros(n_symbols + 1, dtype=np.int32)
    while len(tied_rows):
        keys = np.sort(keys << _RANK_BITS | starts)
        starts = keys & MAX_SYMBOLS
        is_group_start = run_start_mask(keys >> _RANK_BITS)
        group_ranks = np.maximum.accumulate(tied_rows * is_group_start) + 1
        suffix_array[tied_rows], ranks[starts] = starts, group_ranks
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_rows = tied_rows[unresolved]
        starts = starts[unresolved]
        keys = group_ranks[unresolved] << _RANK_BITS | ranks.take(
            starts + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array, ranks[:-1].astype(np.int64) - 1


def sliding_uint64_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end of `data`."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    return np.ndarray(len(data), dtype, padded, strides=1).astype(np.uint64)


def _common_prefix_lengths(
    text: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length of each pair of suffixes, capped at `limits`."""
    words = sliding_uint64_words(text)
    lengths = np.zeros(len(left_starts), dtype=np.int64)
    pending = np.arange(len(left_starts))
    while len(pending):
        n_matched = lengths[pending]
        differences = (
            words[left_starts[pending] + n_matched]
            ^ words[right_starts[pending] + n_matched]
        )
        trailing_zeros = np.bitwise_count(~differences & (differences - 1))
        lengths[pending] = n_matched + (trailing_zeros >> 3)
        pending = pending[(differences == 0) & (n_matched + 8 < limits[pending])]
    return np.minimum(lengths, limits)
