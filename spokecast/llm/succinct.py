"""Succinct bit vectors and Elias-Fano sequences with vectorized queries.

Each structure is a tuple of flat arrays, so it works the same in memory and when memory-mapped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ONE = np.uint64(1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so reads just past the end are safe."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")


def _low_mask(widths: np.ndarray | int) -> np.ndarray:
    return (_ONE << np.asarray(widths, np.uint64)) - _ONE


class BitVector(NamedTuple):
    """A rank/select bit vector: packed words and the cumulative popcount before each word."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        """Build a bit vector from fewer than 2**32 booleans."""
        words = _pack_bits(bits)
        popcounts = np.bitwise_count(words)
        return cls(words, np.cumsum(popcounts, dtype="<u4") - popcounts)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        rank_in_word = np.bitwise_count(
            self.words[word_idx] & _low_mask(positions & 63)
        )
        return self.ones_before[word_idx].astype(np.int64) + rank_in_word

    def select(self, ranks: np.ndarray, bit: bool = True) -> np.ndarray:
        """Return the position of the k-th bit equal to ``bit``, for each zero-based rank k."""
        word_ranks = self.ones_before
        if not bit:
            word_ranks = (
                np.arange(0, 64 * len(word_ranks), 64, dtype=np.uint32) - word_ranks
            )
        word_idx = np.searchsorted(word_ranks, ranks.astype(np.uint32), "right") - 1
        bits = self.words[word_idx] if bit else ~self.words[word_idx]
        remaining = (ranks - word_ranks[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(
                bits >> bit_offset & _low_mask(half_width)
            )
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            remaining -= lower_popcount * in_upper_half
            bit_offset += in_upper_half * half_width
        return word_idx * 64 + bit_offset


class EliasFano(NamedTuple):
    """A sorted sequence of ``n`` integers below ``u``, using about ``3 + log2(u / n)`` bits each.

    The low bits of the values are packed contiguously. Value ``i`` sets bit ``i + high part`` of
    the upper bit vector, so selecting ones locates a value by index and selecting zeros locates the
    values with a given high part. ``shape`` holds the length, the low-bit width and the last value.
    """

    shape: np.ndarray
    low_words: np.ndarray
    upper_words: np.ndarray
    upper_ones: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode sorted, non-negative integers."""
        values = np.ascontiguousarray(values, "<i8")
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(
            value_bytes, axis=1, count=low_width, bitorder="little"
        )
        upper_bits = np.zeros(len(values) + (max_value >> low_width) + 1, bool)
        upper_bits[(values >> low_width) + np.arange(len(values))] = True
        low_words = np.pad(_pack_bits(low_bits.ravel()), (0, 1))
        return cls(
            np.array([len(values), low_width, max_value], "<i8"),
            low_words,
            *BitVector.of(upper_bits),
        )

    def get(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        high = self._upper.select(indexes) - indexes
        return high << int(self.shape[1]) | self._low(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        length, low_width, max_value = self.shape.tolist()
        high = np.minimum(targets, max_value) >> low_width
        low = targets - (high << low_width)
        starts = self._upper.select(np.maximum(high - 1, 0), bit=False) - (high - 1)
        starts[high == 0] = 0
        ends = self._upper.select(high, bit=False) - high
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            start = starts[active]
            end = ends[active]
            target_low = low[active]
            mid = (start + end) >> 1
            mid_low = self._low(mid)
            is_equal[active[mid_low == target_low]] = True
            starts[active] = start = np.where(mid_low < target_low, mid + 1, start)
            ends[active] = end = np.where(mid_low < target_low, end, mid)
            active = active[start < end]
        return np.minimum(starts, length), is_equal

    @property
    def _upper(self) -> BitVector:
        return BitVector(self.upper_words, self.upper_ones)

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        low_width = int(self.shape[1])
        bit_offsets = indexes * low_width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).astype(np.uint64)
        bits = self.low_words[word_idx] >> shift | self.low_words[
            word_idx + 1
        ] << _ONE << (63 - shift)
        return (bits & _low_mask(low_width)).view(np.int64)
