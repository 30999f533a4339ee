"""Bidirectional FM-index (Lam et al., 2009) with vectorized extension of equal-length phrases."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spokecast.llm.fm_index import NO_SYMBOL, build_suffix_array
from spokecast.llm.texts import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    is_run_start,
)

# Separator that phrases never span. All word symbols are greater than it.
BOUNDARY_SYMBOL = NO_SYMBOL + 1
FIRST_WORD_SYMBOL = BOUNDARY_SYMBOL + 1

LEFT, RIGHT = 0, 1


class PhraseIntervals(NamedTuple):
    """Distinct phrases of equal length, one per row of ``symbols``, with occurrence ``counts``.

    Each phrase maps to a suffix array interval with one entry per occurrence. The interval begins
    at ``starts[LEFT]`` for the forward text and at ``starts[RIGHT]`` for the reversed text.
    """

    symbols: np.ndarray
    counts: np.ndarray
    starts: np.ndarray


class _BurrowsWheelerTransform(NamedTuple):
    """A Burrows-Wheeler transform (BWT), stored as its first column and last-to-first (LF) mapping.

    Enumeration queries the rank of every row, so ranks are precomputed.
    """

    first_column: np.ndarray
    last_to_first: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> _BurrowsWheelerTransform:
        terminated = np.append(symbols, NO_SYMBOL).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        ranks = np.empty(len(terminated), np.int32)
        ranks[suffix_array] = np.arange(len(terminated))
        return cls(terminated[suffix_array], ranks[suffix_array - 1])


class BidirectionalIndex:
    """The BWTs of a text and its reverse, with synchronized suffix array intervals."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._size = len(symbols) + 1
        self._transforms = _BurrowsWheelerTransform.of(
            symbols
        ), _BurrowsWheelerTransform.of(symbols[::-1])

    def empty_phrase(self) -> PhraseIntervals:
        """Return the empty phrase, whose interval covers the whole suffix array."""
        return PhraseIntervals(
            np.zeros((1, 0), np.int32), np.array([self._size]), np.zeros((2, 1), int)
        )

    def extend(self, phrases: PhraseIntervals, side: int) -> PhraseIntervals:
        """Return all one-word ``LEFT`` or ``RIGHT`` extensions of the phrases found in the text.

        The LF mapping for ``side`` maps an interval's rows to the intervals of its extensions. On
        the opposite side, the extensions partition the parent interval, ordered by the added word.
        """
        bwt = self._transforms[side]
        parents = lengths_to_run_ids(phrases.counts)
        rows = bwt.last_to_first[concat_ranges(phrases.starts[side], phrases.counts)]
        rows = np.sort(parents << 32 | rows).astype(np.int32)
        new_symbols = bwt.first_column[rows]
        run_starts = np.flatnonzero(is_run_start(parents, new_symbols))
        is_word = new_symbols[run_starts] >= FIRST_WORD_SYMBOL
        run_starts, counts = (
            run_starts[is_word],
            np.diff(run_starts, append=len(rows))[is_word],
        )
        parents = parents[run_starts]

        starts = np.empty((2, len(run_starts)), np.int32)
        starts[side] = rows[run_starts]
        shifts = phrases.starts[1 - side] - lengths_to_offsets(phrases.counts)[:-1]
        starts[1 - side] = run_starts + shifts[parents]
        parts = [new_symbols[run_starts], phrases.symbols[parents]]
        return PhraseIntervals(
            np.column_stack(parts if side == LEFT else parts[::-1]), counts, starts
        )

    def phrases(self, max_words: int) -> Iterator[PhraseIntervals]:
        """Yield the phrases of each length from 1 to ``max_words``.

        Each phrase is extended outward from its middle, so it is visited exactly once.
        """
        intervals = self.empty_phrase()
        for length in range(max_words):
            intervals = self.extend(intervals, RIGHT if length % 2 else LEFT)
            yield intervals
