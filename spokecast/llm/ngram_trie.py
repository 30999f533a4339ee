"""A memory-mapped n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Paths run from the predicted word backwards through its context, so one traversal finds the longest
matching n-gram. Each level stores monotone pointers from parents to their child ranges, the
children's word ids, and their quantised values. Each word id is offset by the last entry before its
range. This makes the whole level monotone and reduces a lookup to one successor search relative to
its context.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from spokecast.llm.mapped_arrays import open_arrays, write_arrays
from spokecast.llm.succinct import EliasFano
from spokecast.llm.texts import lengths_to_offsets, is_run_start

# Values are 16-bit multiples of this step, so a stored probability has at most 0.12% relative error.
LOG10_STEP = 1 / 1024


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log10 values in integer units of ``LOG10_STEP``."""
    return np.rint(np.log10(probabilities) / LOG10_STEP).astype("<i2")


class LevelNodes(NamedTuple):
    """The nodes of one level before encoding, sorted by parent and then by word."""

    parents: np.ndarray
    words: np.ndarray
    values: np.ndarray


class _TrieLevel(NamedTuple):
    """An encoded level. ``words`` entry ``i + 1`` is node ``i``; entry 0 is the first range's base."""

    pointers: EliasFano
    words: EliasFano
    values: np.ndarray

    @classmethod
    def of(cls, nodes: LevelNodes, parent_count: int) -> _TrieLevel:
        pointers = lengths_to_offsets(
            np.bincount(nodes.parents, minlength=parent_count)
        )
        gaps = np.where(
            is_run_start(nodes.parents),
            nodes.words + 1,
            np.diff(nodes.words, prepend=0),
        )
        return cls(
            EliasFano.of(pointers), EliasFano.of(lengths_to_offsets(gaps)), nodes.values
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each parent's child for the given word, or -1. Adjacent duplicates share a lookup."""
        is_new_pair = is_run_start(parents, words)
        parents = parents[is_new_pair]
        words = words[is_new_pair]
        is_new_parent = is_run_start(parents)
        range_ids = np.cumsum(is_new_parent) - 1
        parents = parents[is_new_parent]
        bases = self.words.get(self.pointers.get(parents))
        ends = self.pointers.get(parents + 1)
        entries, is_match = self.words.successor(bases[range_ids] + words + 1)
        exists = is_match & (entries <= ends[range_ids]) & (words >= 0)
        return np.where(exists, entries - 1, -1)[np.cumsum(is_new_pair) - 1]


class NgramTrie(NamedTuple):
    """An encoded trie: sorted word codes, prefix sums of the exact unigram counts, and levels."""

    codes: EliasFano
    count_totals: EliasFano
    levels: list[_TrieLevel]

    @classmethod
    def of(
        cls, codes: np.ndarray, word_counts: np.ndarray, levels: Sequence[LevelNodes]
    ) -> NgramTrie:
        """Encode levels whose words are indices into ``codes``. First-level nodes have parent 0."""
        parent_counts = [1, *(len(nodes.words) for nodes in levels)]
        encoded = [
            _TrieLevel.of(nodes, count) for nodes, count in zip(levels, parent_counts)
        ]
        return cls(
            EliasFano.of(codes), EliasFano.of(lengths_to_offsets(word_counts)), encoded
        )

    def write(self, target: BinaryIO) -> None:
        """Write the trie in a format that can be memory-mapped."""
        arrays = [*self.codes, *self.count_totals]
        for level in self.levels:
            arrays += [*level.pointers, *level.words, level.values]
        write_arrays(target, arrays)

    @classmethod
    def open(cls, uri: str) -> NgramTrie:
        """Memory-map a trie file."""
        arrays = [array.to_numpy() for array in reversed(open_arrays(uri))]

        def read_sequence() -> EliasFano:
            return EliasFano(*(arrays.pop() for _ in EliasFano._fields))

        trie = cls(read_sequence(), read_sequence(), [])
        while arrays:
            trie.levels.append(
                _TrieLevel(read_sequence(), read_sequence(), arrays.pop())
            )
        return trie

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value of each n-gram's longest stored suffix and the count of its last word.

        Row 0 of ``ngrams`` holds the codes of the predicted words, row 1 the preceding words, and
        so on. Both results are 0 if the predicted word is not in the trie's first level.
        """
        values, counts = np.zeros((2, ngrams.shape[1]), np.int64)
        matched_idx, nodes = np.arange(len(values)), np.zeros(len(values), np.int64)
        for depth, (level, codes) in enumerate(zip(self.levels, ngrams)):
            nodes = level.children(nodes, self._words(codes[matched_idx]))
            matched_idx, nodes = matched_idx[nodes >= 0], nodes[nodes >= 0]
            values[matched_idx] = level.values[nodes]
            if depth == 0:
                is_new_node = is_run_start(nodes)
                starts, ends = (
                    self.count_totals.get(nodes[is_new_node] + offset)
                    for offset in (0, 1)
                )
                counts[matched_idx] = (ends - starts)[np.cumsum(is_new_node) - 1]
        return values, counts

    def _words(self, codes: np.ndarray) -> np.ndarray:
        """Return the index of each code in the trie's vocabulary, or -1 if it is missing."""
        encoded = pa.array(codes).dictionary_encode()
        positions, is_known = self.codes.successor(encoded.dictionary.to_numpy())
        return np.where(is_known, positions, -1)[encoded.indices.to_numpy()]
