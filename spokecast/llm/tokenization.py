"""Batch-encode texts to token ids, tokenizing each distinct word only once."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spokecast.llm.texts import (
    TextArray,
    binary_array,
    split_by_weight,
    index_words,
    release_memory,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# A stem is a word of Latin-1 letters. Normalization never merges or splits these, upper or lower case.
_STEM_PATTERN = "^[a-zA-ZÀ-ÖØ-öø-ÿ]+$"
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_WORD_BATCH_SIZE = 1 << 12
_WORDS_PER_GATHER = 1 << 17


def get_vocabulary_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to the folder of {name}, or pass its path."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_binary_buffers(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and offsets of a binary array. The array must not be a slice."""
    _, offsets, data = values.buffers()
    return data, np.frombuffer(offsets, np.int32, len(values) + 1)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its lowercased stem and its trailing punctuation.

    A word without a valid stem is returned unchanged, followed by an empty string.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    has_stem = pc.match_substring_regex(stems, _STEM_PATTERN)
    data, offsets = _get_binary_buffers(
        pc.if_else(has_stem, pc.utf8_lower(words), words)
    )
    stem_ends = (
        offsets[:-1] + pc.binary_length(pc.if_else(has_stem, stems, words)).to_numpy()
    )
    split_offsets = np.append(np.column_stack([offsets[:-1], stem_ends]), offsets[-1])
    return binary_array(data, split_offsets).cast(pa.string())


class TextEncoder:
    """Encodes texts using a ``tokenizers`` JSON definition, without adding special tokens.

    An uncased tokenizer that discards whitespace gives a word the same ids regardless of context.
    For these tokenizers, each distinct word in a block is encoded once and its ids are reused,
    which is many times faster. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = b"".join(map(self._encode_one, ["one", ",", "twö", "?!", "one"]))
        self._is_wordwise = self._encode_one(" One, \n TWÖ?!\tone") == per_word_ids
        self._split_stem = self._tokenizer.model.tokenize
        if self._is_wordwise:
            self._spelling = {
                ord(letter): self._as_model_sees(letter)
                for letter in _LOWERCASE_LETTERS
            }
            fast_path_ids = self._encode_stem(_LOWERCASE_LETTERS)
            self._is_wordwise = fast_path_ids == self._encode_one(_LOWERCASE_LETTERS)

    def encode(self, texts: TextArray) -> Iterator[bytes]:
        """Yield each text's token ids packed as little-endian uint32. Null text yields empty bytes."""
        if not self._is_wordwise:
            yield from (self._encode_one(text.as_py() or "") for text in texts)
            return
        words = index_words(texts)
        release_memory()
        ids_by_word = self._encode_words(words.distinct.cast(pa.string()))
        release_memory()
        for chunk in split_by_weight(np.diff(words.bounds), _WORDS_PER_GATHER):
            bounds = words.bounds[chunk.start : chunk.stop + 1]
            data, offsets = _get_binary_buffers(
                ids_by_word.take(words.ids[bounds[0] : bounds[-1]])
            )
            for start, end in pairwise(offsets[bounds - bounds[0]].tolist()):
                yield data[start:end].to_pybytes()

    def _encode_one(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _encode_stem(self, stem: str) -> bytes:
        """Encode a stem directly with the tokenizer's model, since it needs no pre-tokenization."""
        return _pack_ids(
            [token.id for token in self._split_stem(stem.translate(self._spelling))]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. ``Word``, ``word,`` and ``word.`` share one encoded stem."""
        segments = _split_trailing_punctuation(words).dictionary_encode()
        release_memory()
        ids, id_offsets = _get_binary_buffers(
            self._encode_each(segments.dictionary).take(segments.indices)
        )
        return binary_array(ids, id_offsets[::2])

    def _encode_each(self, words: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            flagged_words = zip(
                batch.to_pylist(),
                pc.match_substring_regex(batch, _STEM_PATTERN).to_pylist(),
            )
            ids = [
                (self._encode_stem if is_stem else self._encode_one)(word)
                for word, is_stem in flagged_words
            ]
            encoded.append(pa.array(ids, pa.binary()))
        return pa.concat_arrays(encoded)
