"""Split documents into passages and extract character, word-length and repetition features."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from spokecast.llm.texts import (
    TextArray,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    is_run_start,
    split_words,
)

# Each lowercase letter and punctuation mark has its own class. The last class is a catch-all.
_BYTE_CLASSES = [
    *(
        character.encode()
        for character in string.ascii_lowercase + string.punctuation + " \n"
    ),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    bytes(range(0x100)),
]
_BYTE_CLASS_TABLE = bytes(
    next(index for index, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
_WORD_LENGTH_BINS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PassageBags(NamedTuple):
    """One feature row per passage. Document ``i`` has ``sizes[i]`` consecutive rows, at least one."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, doc_idx: np.ndarray) -> PassageBags:
        """Return the bags for the documents at the given indices."""
        rows = concat_ranges(
            lengths_to_offsets(self.sizes)[doc_idx], self.sizes[doc_idx]
        )
        return PassageBags(self.features[rows], self.sizes[doc_idx])


def _normalized_histograms(
    passage_ids: np.ndarray, values: np.ndarray, num_bins: int, num_passages: int
) -> np.ndarray:
    """Return a normalized histogram of ``values`` for each passage."""
    counts = np.bincount(
        passage_ids * num_bins + values, minlength=num_passages * num_bins
    ).reshape(-1, num_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _is_repeated_ngram(
    word_ids: np.ndarray, group_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag positions that start a ``length``-word n-gram occurring more than once in its group."""
    starts = np.flatnonzero(
        group_ids[length - 1 :] == group_ids[: max(0, len(group_ids) - length + 1)]
    )
    keys = group_ids[starts].astype(np.uint64)
    for shift in range(length):
        keys = keys * _HASH_MULTIPLIER + word_ids[starts + shift]
    sort_order = np.argsort(keys)
    is_new_key = is_run_start(keys[sort_order])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[sort_order]] = ~(is_new_key & np.roll(is_new_key, -1))
    return is_repeated


def extract_passage_features(texts: TextArray, passage_words: int) -> PassageBags:
    """Split each document evenly into passages of at most ``passage_words`` words and featurize them.

    A document with no words produces one passage. Frequencies are square-root transformed so that
    rare characters contribute without frequent ones dominating.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    bag_sizes = np.maximum(1, -(-word_counts // passage_words))
    doc_idx = lengths_to_run_ids(bag_sizes)
    idx_in_doc = concat_ranges(np.zeros_like(bag_sizes), bag_sizes)
    word_offsets = (
        words.bounds[doc_idx] + idx_in_doc * word_counts[doc_idx] // bag_sizes[doc_idx]
    )
    byte_offsets = words.text_starts[doc_idx]
    byte_offsets[idx_in_doc > 0] = words.starts[word_offsets[idx_in_doc > 0]]
    passage_lengths = np.diff(word_offsets, append=len(words.starts))
    word_passage_ids = lengths_to_run_ids(passage_lengths)
    num_passages = len(passage_lengths)

    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_passage_ids = lengths_to_run_ids(
        np.diff(byte_offsets, append=len(byte_classes))
    )
    word_length_bins = np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1
    word_ids = words.to_arrow().dictionary_encode().indices.to_numpy().astype(np.uint64)
    repeat_masks = (
        ~is_run_start(word_ids, word_passage_ids),
        _is_repeated_ngram(word_ids, word_passage_ids, 1),
        _is_repeated_ngram(word_ids, doc_idx[word_passage_ids], 4),
    )
    features = [
        _normalized_histograms(
            byte_passage_ids, byte_classes, len(_BYTE_CLASSES), num_passages
        ),
        _normalized_histograms(
            word_passage_ids, word_length_bins, _WORD_LENGTH_BINS, num_passages
        ),
        *(
            _normalized_histograms(word_passage_ids, is_repeat, 2, num_passages)
            for is_repeat in repeat_masks
        ),
        np.column_stack([passage_lengths / passage_words, 1 / bag_sizes[doc_idx]]),
    ]
    return PassageBags(np.sqrt(np.hstack(features), dtype=np.float32), bag_sizes)
