"""Count the n-grams in a block of documents, partition them by shard and serialize them.

Words are identified by a 62-bit hash, except for a fixed number of the most frequent words, which
are encoded by rank. This keeps the shuffle to a few bytes per token without requiring any task to
hold the full vocabulary.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

from spokecast.llm.texts import IndexedWords, lengths_to_run_ids, is_run_start

# End-of-document token. Also serves as the context for the first word of the next document.
END = 0
FREQUENT_WORDS = 0xFFFE
# Reserved code, never assigned to a word. Pads a phrase to the n-gram length.
NO_WORD = 0xFFFF

# Header fields: the row count and the compressed size of the byte planes.
_HEADER_FORMAT = "<HI"
_OVERFLOW_MARKER = 0xFFFF
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to a value larger than any rank, so hashes and ranks cannot collide."""
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words)
    )
    return (hashes >> 2 | 1 << 62).view(np.int64)


def _mix_hash(codes: np.ndarray) -> np.ndarray:
    return (codes.view(np.uint64) * _HASH_MULTIPLIER >> 34).astype(np.int32)


def _hash_phrases(phrases: Sequence[np.ndarray]) -> pa.Array:
    hashes = np.zeros(len(phrases[0]), np.uint64)
    for codes in phrases:
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER + codes.astype(np.uint64)
    return pa.array(hashes)


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Argsort non-negative integer rows; return the order and each distinct row's offset in it."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if int(column.max(initial=0)).bit_length() > 31:
            column = np.unique(column, return_inverse=True)[1]
        bit_width = int(column.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + bit_width > 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys <<= bit_width
        keys |= column
    sort_order = np.argsort(keys)
    return sort_order, np.flatnonzero(is_run_start(keys[sort_order]))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct columns of ``keys``, stacked on top of their summed ``values``."""
    sort_order, group_starts = sort_rows(keys)
    sums = np.add.reduceat(values.take(sort_order, axis=1), group_starts, axis=1)
    return np.vstack([keys.take(sort_order[group_starts], axis=1), sums])


def pack(rows: np.ndarray) -> bytes:
    """Compress an integer matrix as two byte planes for 16-bit values, then the overflow values."""
    values = rows.ravel()
    clipped = np.minimum(values.view(np.uint64), _OVERFLOW_MARKER).astype("<u2")
    planes = zstandard.compress(clipped.view(np.uint8).reshape(-1, 2).T.tobytes(), 1)
    overflow = values[clipped == _OVERFLOW_MARKER].astype("<i8").tobytes()
    return (
        struct.pack(_HEADER_FORMAT, len(rows), len(planes))
        + planes
        + zstandard.compress(overflow, 1)
    )


def pack_by_group(
    group_ids: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield each group id with its packed columns, preserving column order within the group."""
    sort_order = np.argsort(group_ids, kind="stable")
    for indices in np.split(
        sort_order, np.flatnonzero(is_run_start(group_ids[sort_order]))
    )[1:]:
        yield int(group_ids[indices[0]]), pack(rows.take(indices, axis=1))


def unpack(packed: bytes) -> np.ndarray:
    """Decompress an integer matrix serialized by ``pack``."""
    num_rows, plane_bytes = struct.unpack_from(_HEADER_FORMAT, packed)
    body = packed[struct.calcsize(_HEADER_FORMAT) :]
    low, high = np.frombuffer(
        zstandard.decompress(body[:plane_bytes]), np.uint8
    ).reshape(2, -1)
    values = high.astype(np.int64) << 8 | low
    values[values == _OVERFLOW_MARKER] = np.frombuffer(
        zstandard.decompress(body[plane_bytes:]), "<i8"
    )
    return values.reshape(num_rows, -1)


class ShardRouter(NamedTuple):
    """Encodes words as integer codes and assigns n-grams to shards.

    ``frequent`` holds the hashes of the words with codes 1, 2 and so on. ``counts`` is indexed by
    code: the end token, the frequent words, then a 0 for all other words. ``phrases`` has one
    column per frequent multi-word suffix, in reverse word order and padded with ``NO_WORD``.

    N-grams are partitioned by suffix. To limit skew, a frequent word or phrase with at least
    ``piece_tokens`` occurrences is salted with the preceding word and spread over several shards.
    """

    frequent: np.ndarray
    counts: np.ndarray
    phrases: np.ndarray
    phrase_counts: np.ndarray
    shards: int
    piece_tokens: int

    @property
    def order(self) -> int:
        """The number of words in an n-gram."""
        return len(self.phrases)

    def frequent_count(self, codes: np.ndarray) -> np.ndarray:
        """Return the corpus count of each frequent word, or 0 for other words."""
        return self.counts.take(codes, mode="clip")

    def suffix_count(self, suffixes: Sequence[np.ndarray]) -> np.ndarray:
        """Return the corpus count of each column that is a frequent word or phrase, otherwise 0."""
        if len(suffixes) == 1:
            return self.frequent_count(suffixes[0])
        same_length = np.count_nonzero(self.phrases != NO_WORD, axis=0) == len(suffixes)
        phrase_hashes = _hash_phrases(self.phrases[: len(suffixes), same_length])
        indices = (
            pc.index_in(_hash_phrases(suffixes), phrase_hashes).fill_null(-1).to_numpy()
        )
        return np.append(self.phrase_counts[same_length], 0)[indices]

    def shards_of(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return the shard id of each n-gram, given as a column of word codes."""
        shards = _mix_hash(ngrams[0]).astype(np.int64)
        for length in range(1, len(ngrams)):
            salt_buckets = 1 + self.suffix_count(ngrams[:length]) // self.piece_tokens
            shards += _mix_hash(ngrams[length]) % salt_buckets
        return shards % self.shards

    def cells(
        self, words: IndexedWords, span: int, by_text: bool
    ) -> Iterator[tuple[int, bytes]]:
        """Yield the block's packed n-gram counts for each range of ``span`` shards.

        Each column is a distinct n-gram. The rows hold the predicted word, the ``order - 1``
        preceding words, the document index if ``by_text`` is set, and the count.
        """
        codes, ngrams = self._ngrams(words)
        range_ids = self.shards_of([codes[row] for row in ngrams]) // span
        doc_idx = [lengths_to_run_ids(np.diff(words.bounds) + 1)] if by_text else []
        sort_order, group_starts = sort_rows([range_ids, *ngrams, *doc_idx])
        distinct_idx = sort_order[group_starts]
        counts = np.diff(group_starts, append=len(range_ids))
        range_ids = range_ids[distinct_idx]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(range_ids)), len(range_ids)]
        ):
            indices = distinct_idx[start:end]
            rows = [
                *(codes[row[indices]] for row in ngrams),
                *(row[indices] for row in doc_idx),
            ]
            yield int(range_ids[start]), pack(np.array([*rows, counts[start:end]]))

    def phrases_of_split_words(self, words: IndexedWords) -> Iterator[np.ndarray]:
        """For each length, yield the suffixes that may need salting, with counts as the last row."""
        codes, ngrams = self._ngrams(words)
        is_salted = self.frequent_count(codes) >= self.piece_tokens
        indices = np.flatnonzero(is_salted[ngrams[0]])
        for length in range(2, self.order):
            indices = indices[is_salted[ngrams[length - 1][indices]]]
            phrases = np.full((self.order, len(indices)), NO_WORD)
            phrases[:length] = [codes[row[indices]] for row in ngrams[:length]]
            yield sum_by_key(phrases, np.ones((1, len(indices)), np.int64))

    def _ngrams(self, words: IndexedWords) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return a block's sorted codes, and each token and its context as indices into them."""
        hashes = hash_words(words.distinct)
        ranks = pc.index_in(hashes, pa.array(self.frequent)).fill_null(-1).to_numpy()
        all_codes = np.append(np.where(ranks < 0, hashes, ranks + 1), END)
        codes, inverse = np.unique(all_codes, return_inverse=True)
        tokens = np.insert(inverse.astype(np.int32)[words.ids], words.bounds[1:], END)
        ngrams = [tokens, np.roll(tokens, 1)]
        while len(ngrams) < self.order:
            ngrams.append(np.where(ngrams[-1] == END, END, np.roll(ngrams[-1], 1)))
        return codes, ngrams
