"""Upper bounds on the intersection size of two sets, at a cost of a few machine words per pair.

The first bound excludes elements that occur in only one set. The second is from Sandes, Teodoro and Melo, "Bitmap
Filter" (2017): each element is XORed into one bit of its set's bitmap, so shared elements cancel out and the Hamming
distance between two bitmaps never exceeds the size of the sets' symmetric difference.
"""

import numpy as np

_BITS_PER_ELEMENT = 4
_WORDS_PER_BATCH = 2**18


class OverlapBounds:
    """Overlap bounds for sets given as 64-bit `hashes` of their distinct elements and the matching `set_indices`."""

    def __init__(
        self, hashes: np.ndarray, set_indices: np.ndarray, n_sets: int
    ) -> None:
        _, inverse, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_common = frequencies[inverse] > 1
        self.sizes = np.bincount(set_indices, minlength=n_sets)
        hashes = hashes[is_common]
        set_indices = set_indices[is_common]
        self._n_common = np.bincount(set_indices, minlength=n_sets)

        n_words = 1 + _BITS_PER_ELEMENT * len(hashes) // (64 * max(n_sets, 1))
        words, bits = np.divmod(
            (hashes >> np.uint64(32)) % np.uint64(64 * n_words), np.uint64(64)
        )
        self._bitmaps = np.zeros((n_sets, n_words), dtype=np.uint64)
        np.bitwise_xor.at(
            self._bitmaps.ravel(),
            set_indices * n_words + words.astype(np.int64),
            np.uint64(1) << bits,
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return a mask over pairs of set indices, False where Jaccard similarity is provably below `min_percent`."""
        threshold = min_percent * (self.sizes[left] + self.sizes[right])
        is_candidate = (100 + min_percent) * np.minimum(
            self._n_common[left], self._n_common[right]
        ) >= threshold
        candidates = np.flatnonzero(is_candidate)
        batch_size = max(1, _WORDS_PER_BATCH // self._bitmaps.shape[1])
        for batch in (
            candidates[start : start + batch_size]
            for start in range(0, len(candidates), batch_size)
        ):
            is_candidate[batch] = (100 + min_percent) * self._most_shared(
                left[batch], right[batch]
            ) >= threshold[batch]
        return is_candidate

    def _most_shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hamming_distance = np.bitwise_count(
            self._bitmaps[left] ^ self._bitmaps[right]
        ).sum(axis=1, dtype=np.int64)
        return (self._n_common[left] + self._n_common[right] - hamming_distance) // 2
