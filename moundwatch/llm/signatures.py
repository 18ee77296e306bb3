"""b-bit MinHash signatures and multi-index hashing keys for finding all signatures within a Hamming distance.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with
Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from moundwatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASHES_PER_BLOCK = 2**15


@dataclass(frozen=True)
class SignatureScheme:
    """A signature layout of `n_chunks` chunks of `chunk_size` symbols, each holding `bits` bits of one MinHash value.

    By the pigeonhole principle, two signatures that differ in at most `max_distance` symbols have a chunk with at most
    `chunk_errors` mismatches. Each chunk is therefore indexed once per combination of that many omitted symbols.
    With the defaults, the probability that a pair exceeds this distance is about 4 in a million at Jaccard similarity
    0.75, and about 1 in 10 billion at 0.8.
    """

    shingle_words: int = 5
    n_chunks: int = 38
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_size):
            raise ValueError(
                "A symbol has 1 to 16 bits, and a chunk has more symbols than errors."
            )

    @property
    def n_symbols(self) -> int:
        """The number of MinHash values."""
        return self.n_chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance, in symbols, at which a pair is guaranteed to share an index key."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @property
    def plane_bytes(self) -> int:
        """The size of one bit plane in bytes. A signature is stored as `bits` planes, each with one bit of every symbol.

        The leading planes therefore form a signature with fewer bits, whose distances are a lower bound on the full ones.
        """
        return 8 * -(-self.n_symbols // 64)

    def distinct_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and the text index of each hash."""
        hashes, shingle_counts = self._shingle_hashes(texts)
        unique_hashes = [
            np.unique(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(shingle_counts))
        ]
        return np.concatenate(unique_hashes), np.repeat(
            np.arange(len(texts)), list(map(len, unique_hashes))
        )

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its signature as a row of bytes."""
        hashes, shingle_counts = self._shingle_hashes(texts)
        non_empty = shingle_counts > 0
        offsets = lengths_to_offsets(shingle_counts[shingle_counts > 0])
        distinct_counts = np.zeros(len(texts), dtype=np.int64)
        distinct_counts[non_empty] = [
            np.count_nonzero(run_start_mask(np.sort(hashes[start:end])))
            for start, end in pairwise(offsets)
        ]
        symbols = np.zeros((len(texts), 8 * self.plane_bytes), dtype=np.uint16)
        symbols[non_empty, : self.n_symbols] = _mix_bits(
            self._minima(hashes, offsets).astype(np.uint64)
        ) >> np.uint64(48)
        planes = [
            np.packbits(symbols & (1 << bit) > 0, axis=1) for bit in range(self.bits)
        ]
        return distinct_counts, np.hstack(planes)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit index keys for each signature."""
        planes = np.unpackbits(
            signatures.reshape(len(signatures), self.bits, self.plane_bytes), axis=2
        )
        symbols = sum(
            planes[:, bit].astype(np.uint16) << bit for bit in range(self.bits)
        )
        chunks = np.arange(self.n_symbols).reshape(self.n_chunks, self.chunk_size)
        key_positions = np.array(
            [
                subset
                for chunk in chunks
                for subset in combinations(chunk, len(chunk) - self.chunk_errors)
            ]
        )
        keys = _mix_bits(np.arange(1, len(key_positions) + 1, dtype=np.uint64))
        for positions in key_positions.T:
            keys = _mix_bits(keys + symbols[:, positions])
        return np.ascontiguousarray(keys).view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check row by row whether two signatures, or their leading bit planes, are within `max_distance`."""
        diff_planes = (left.view(np.uint64) ^ right.view(np.uint64)).T.reshape(
            -1, self.plane_bytes // 8, len(left)
        )
        return (
            np.bitwise_count(
                np.bitwise_or.reduce(np.ascontiguousarray(diff_planes))
            ).sum(axis=0)
            <= self.max_distance
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set that the text's signature approximates."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(width)), strict=False),
            )
        )

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, concatenated in text order, and the shingle count of each text."""
        words, text_indices = split_words(pc.ascii_lower(texts))
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero-pad each text so that one shorter than `shingle_words` still produces a single shingle.
        padding = self.shingle_words - 1
        n_words = np.bincount(text_indices, minlength=len(texts))
        padded = np.zeros(
            len(text_indices) + padding * (len(texts) + 1), dtype=np.uint64
        )
        padded[np.arange(len(text_indices)) + padding * text_indices] = word_hashes[
            words.indices.to_numpy()
        ]
        hashes = np.zeros(len(padded) - padding, dtype=np.uint64)
        for offset in range(self.shingle_words):
            hashes *= _ODD_MULTIPLIER
            hashes += padded[offset : offset + len(hashes)]
        shingle_counts = np.where(n_words > 0, np.maximum(n_words - padding, 1), 0)
        return (
            _mix_bits(
                hashes[
                    concat_ranges(
                        lengths_to_offsets(n_words + padding)[:-1], shingle_counts
                    )
                ]
            ),
            shingle_counts,
        )

    def _minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values under `n_symbols` permutations, processing one cache-sized block at a time."""
        random_values = [
            xxhash.xxh32_intdigest(str(i), self.seed) for i in range(self.n_symbols)
        ]
        multipliers = np.array(random_values, dtype=np.uint32) | 1
        values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
        block_starts = np.arange(0, len(values), _HASHES_PER_BLOCK)
        segment_starts = np.union1d(offsets[:-1], block_starts)
        minima = np.empty((self.n_symbols, len(segment_starts)), dtype=np.uint32)
        for start in block_starts:
            block_segments = slice(
                *np.searchsorted(segment_starts, [start, start + _HASHES_PER_BLOCK])
            )
            block = values[start : start + _HASHES_PER_BLOCK]
            local_offsets = segment_starts[block_segments] - start
            permuted = np.empty_like(block)
            for multiplier, row in zip(
                multipliers, minima[:, block_segments], strict=True
            ):
                np.minimum.reduceat(
                    np.multiply(block, multiplier, out=permuted), local_offsets, out=row
                )
        return np.minimum.reduceat(
            minima.T, np.searchsorted(segment_starts, offsets[:-1])
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively so that every input bit affects the high bits."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIER
    return values
