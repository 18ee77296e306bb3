"""Lossless counting quotient filters for n-grams of word ids.

The layout follows Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter" (2017), at full load. N-grams
are bit-packed and permuted instead of hashed, and the full remainder is stored, so there are no collisions and every
n-gram can be decoded. The high bits of a key are implied by its position in the filter and are not stored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from moundwatch.llm.arrays import run_start_mask

# The odd multipliers of SplitMix64.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Keys are stored column-wise, one array per limb. The first limb holds the high bits and is uniformly distributed.
Keys = Sequence[np.ndarray]


@dataclass(frozen=True)
class NgramCodec:
    """Reversibly encodes n-grams of `length` ids below `2 ** id_bits` as keys of one or more 64-bit limbs."""

    length: int
    id_bits: int

    @property
    def widths(self) -> tuple[int, ...]:
        """The number of bits used in each limb."""
        ids_per_limb = 64 // self.id_bits
        return tuple(
            self.id_bits * min(ids_per_limb, self.length - start)
            for start in range(0, self.length, ids_per_limb)
        )

    def permute(self, ids: Sequence[np.ndarray]) -> Keys:
        """Encode n-grams, given as one id array per word position, into keys."""
        id_columns, limbs = iter(ids), []
        for width in self.widths:
            limbs.append(
                sum(
                    next(id_columns).astype(np.uint64) << shift
                    for shift in range(0, width, self.id_bits)
                )
            )
        bits = self.widths[0]
        high_limb = limbs[0] ^ self._tweak(limbs[1:])
        for multiplier in _MULTIPLIERS:
            high_limb = _xor_fold(
                high_limb * np.uint64(multiplier) & _bit_mask(bits), bits
            )
        return [high_limb, *limbs[1:]]

    def restore(self, keys: Keys) -> list[np.ndarray]:
        """Decode keys into one id array per word position. This is the inverse of `permute`."""
        bits, high_limb = self.widths[0], keys[0]
        for multiplier in reversed(_MULTIPLIERS):
            high_limb = _xor_fold(high_limb, bits) * np.uint64(
                pow(multiplier, -1, 2**64)
            ) & _bit_mask(bits)
        limbs = zip(
            [high_limb ^ self._tweak(keys[1:]), *keys[1:]], self.widths, strict=True
        )
        shifted = (
            limb >> shift
            for limb, width in limbs
            for shift in range(0, width, self.id_bits)
        )
        return [(ids & _bit_mask(self.id_bits)).astype(np.int64) for ids in shifted]

    def _tweak(self, lower_limbs: Keys) -> np.ndarray:
        """Hash the lower limbs into an XOR mask that makes the high limb depend on every word."""
        tweak = np.uint64(0)
        for limb in lower_limbs:
            tweak = _xor_fold((tweak ^ limb) * np.uint64(_MULTIPLIERS[0]), 64)
        return tweak & _bit_mask(self.widths[0])


class KeyCounts(NamedTuple):
    """The decoded contents of a filter: distinct keys in ascending order, with their counts."""

    keys: Keys
    counts: np.ndarray

    @classmethod
    def of(cls, keys: Keys, counts: np.ndarray | None = None) -> Self:
        """Sum the counts by key. If `counts` is omitted, each occurrence counts as 1."""
        if counts is None and len(keys) == 1:
            high_limb, counts = np.unique(keys[0], return_counts=True)
            return cls([high_limb], counts)
        order = np.argsort(keys[0])
        is_group_start = run_start_mask(keys[0][order])
        if any(
            (run_start_mask(limb[order]) & ~is_group_start).any() for limb in keys[1:]
        ):
            order = np.lexsort(keys[::-1])
            is_group_start = np.logical_or.reduce(
                [run_start_mask(limb[order]) for limb in keys]
            )
        group_starts = np.flatnonzero(is_group_start)
        weights = np.ones_like(order) if counts is None else counts[order]
        return cls(
            [limb[order[group_starts]] for limb in keys],
            np.add.reduceat(weights, group_starts),
        )

    def shards(self, high_limb_width: int, n_bits: int) -> Iterator[tuple[int, Self]]:
        """Partition the counts by the leading `n_bits` of each key, which are stripped and used as the shard id."""
        high_limb = self.keys[0]
        remaining_bits = high_limb_width - n_bits
        offsets = np.append(
            np.flatnonzero(run_start_mask(high_limb >> remaining_bits)), len(high_limb)
        )
        for rows in map(slice, offsets[:-1], offsets[1:]):
            keys = [
                high_limb[rows] & _bit_mask(remaining_bits),
                *(limb[rows] for limb in self.keys[1:]),
            ]
            yield int(high_limb[rows.start]) >> remaining_bits, type(self)(
                keys, self.counts[rows]
            )


class QuotientFilter(NamedTuple):
    """A counting quotient filter with one slot per key, in key order. Slots that share a quotient form a run.

    The `occupieds` bitmap marks quotients that have a run, and `runends` marks the last slot of each run. `repeated`
    marks slots with a count above 1. Only those slots store a counter, sized to fit the largest count.
    """

    n_slots: int
    occupieds: bytes
    runends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def build(cls, key_counts: KeyCounts, widths: Sequence[int]) -> Self:
        """Build a filter from non-empty `key_counts` whose limbs have the given bit `widths`."""
        (high_limb, *lower_limbs), n_slots = key_counts.keys, len(key_counts.counts)
        quotient_bits, remainder_widths = _split_key_bits(n_slots, widths)
        quotients = high_limb >> remainder_widths[0]
        occupieds = np.zeros(2**quotient_bits, dtype=bool)
        occupieds[quotients.view(np.int64)] = True
        remainders = np.hstack(
            list(
                map(
                    _to_byte_columns,
                    [high_limb & _bit_mask(remainder_widths[0]), *lower_limbs],
                    remainder_widths,
                )
            )
        )
        repeated = key_counts.counts > 1
        counters = _to_byte_columns(
            key_counts.counts[repeated], int(key_counts.counts.max()).bit_length()
        )
        runends = np.roll(run_start_mask(quotients), -1)
        return cls(
            n_slots,
            _pack_bits(occupieds),
            _pack_bits(runends),
            remainders.tobytes(),
            _pack_bits(repeated),
            counters.tobytes(),
        )

    def read(self, widths: Sequence[int]) -> KeyCounts:
        """Decode the keys and counts, inverting `build`. The k-th run belongs to the k-th occupied quotient."""
        _, remainder_widths = _split_key_bits(self.n_slots, widths)
        run_lengths = np.diff(_set_bit_indices(self.runends), prepend=-1)
        quotients = np.repeat(
            _set_bit_indices(self.occupieds).astype(np.uint64), run_lengths
        )
        limb_ends = np.cumsum([-(-width // 8) for width in remainder_widths])
        slots = np.frombuffer(self.remainders, np.uint8).reshape(
            self.n_slots, limb_ends[-1]
        )
        high_remainders, *lower_limbs = map(
            _from_byte_columns, np.hsplit(slots, limb_ends[:-1])
        )
        counts = np.ones(self.n_slots, dtype=np.int64)
        repeated = _set_bit_indices(self.repeated)
        if len(repeated):
            counts[repeated] = _from_byte_columns(
                np.frombuffer(self.counters, np.uint8).reshape(len(repeated), -1)
            )
        return KeyCounts(
            [quotients << remainder_widths[0] | high_remainders, *lower_limbs], counts
        )


def merge_filters(
    filters: Sequence[QuotientFilter], widths: Sequence[int]
) -> KeyCounts:
    """Sum the counts by key across filters. The filters may differ in size but must share a key encoding."""
    keys, counts = zip(
        *(quotient_filter.read(widths) for quotient_filter in filters), strict=True
    )
    return KeyCounts.of(
        [np.concatenate(limbs) for limbs in zip(*keys, strict=True)],
        np.concatenate(counts),
    )


def _split_key_bits(n_slots: int, widths: Sequence[int]) -> tuple[int, list[int]]:
    """Return the quotient width, sized for about one quotient per slot, and the remainder width of each limb."""
    quotient_bits = min(n_slots.bit_length(), widths[0])
    return quotient_bits, [widths[0] - quotient_bits, *widths[1:]]


def _bit_mask(bits: int) -> np.uint64:
    return np.uint64(2**bits - 1)


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    """XOR the upper half of each value into its lower half. This operation is its own inverse."""
    return values ^ (values >> (bits + 1) // 2)


def _to_byte_columns(values: np.ndarray, bits: int) -> np.ndarray:
    return (
        np.ascontiguousarray(values, dtype="<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : -(-bits // 8)]
    )


def _from_byte_columns(columns: np.ndarray) -> np.ndarray:
    values = np.zeros((len(columns), 8), dtype=np.uint8)
    values[:, : columns.shape[1]] = columns
    return values.view("<u8").ravel()


def _pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _set_bit_indices(bits: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool))
