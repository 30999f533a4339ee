"""An FM-index over an integer sequence (Ferragina and Manzini, 2000), with batched search."""

from __future__ import annotations

import numpy as np

from spokecast.llm.succinct import BitVector
from spokecast.llm.texts import lengths_to_run_ids, concat_ranges, is_run_start

# Sentinel that terminates the indexed sequence and left-pads patterns.
NO_SYMBOL = 0


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix in sorted order. The last symbol must be the only 0.

    An initial sort orders the suffixes by as many symbols as fit in a machine word. Prefix doubling
    then resolves the remaining ties (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    depth = (63 - position_bits) // symbol_bits
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys = keys << symbol_bits | padded[shift : shift + size]
    slots = np.arange(size)
    packed = np.sort(keys << position_bits | slots)
    order = packed & (1 << position_bits) - 1
    keys = packed >> position_bits

    ranks = np.empty(size, np.int64)
    while True:
        is_group_start = is_run_start(keys)
        ranks[order[slots]] = np.maximum.accumulate(slots * is_group_start)
        slots = np.compress(
            ~(is_group_start & np.append(is_group_start[1:], True)), slots
        )
        if not len(slots):
            return order
        tied = order[slots]
        keys = ranks[tied] * size + ranks[tied + depth]
        key_order = np.argsort(keys)
        order[slots], keys, depth = tied[key_order], keys[key_order], 2 * depth


class WaveletTree:
    """Answers symbol rank queries using one bit vector per tree level.

    The nodes of each level are stored contiguously, zeros first, as in a wavelet matrix.
    Partitioning on the least significant bit first leaves the sequence stably sorted at the leaves,
    so a traversal ends at the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_one = (symbols & (1 << bit)) != 0
            zeros = np.compress(~is_one, symbols)
            self._levels.append((BitVector.of(is_one), len(zeros)))
            symbols = np.concatenate([zeros, np.compress(is_one, symbols)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than each query symbol, plus equal ones before its position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, (level, num_zeros) in enumerate(self._levels):
            is_one = level.get(positions) if symbols is None else symbols >> bit & 1
            ones_before = level.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """The Burrows-Wheeler transform as a wavelet tree, plus a sampled suffix array.

    Suffixes are sampled at every ``sample_rate``-th text position.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = 16
    ) -> None:
        terminated = np.append(symbols, NO_SYMBOL).astype(
            np.min_scalar_type(alphabet_size)
        )
        suffixes = build_suffix_array(terminated)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffixes - 1], alphabet_size)
        self._sampled_rows = BitVector.of(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern id and start position of every match. Patterns are left-padded rows."""
        start, end = self._backward_search(patterns)
        return lengths_to_run_ids(end - start), self._locate(
            concat_ranges(start, end - start)
        )

    def _backward_search(self, patterns: np.ndarray) -> np.ndarray:
        """Return the suffix array range of the suffixes that begin with each pattern."""
        ranges = np.repeat([[0], [self._size]], len(patterns), axis=1)
        active = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            active = active[column[active] != NO_SYMBOL]
            narrowed = self._transform.sorted_rank(ranges[:, active], column[active])
            ranges[:, active] = narrowed
            active = active[narrowed[0] < narrowed[1]]
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by applying LF mapping until a sampled suffix is reached."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled_rows.get(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return starts
