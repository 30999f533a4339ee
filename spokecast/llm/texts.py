"""Task-level text utilities: size-bounded batching and vectorized word splitting.

All functions operate on UTF-8 bytes and treat null text as empty. A text is never split across
blocks, so a block exceeds the size limit only when it holds a single oversized text.
"""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WHITE_SPACE = b" \t\n\v\f\r"
MEGABYTE = 1 << 20

# Fixed overhead added to each row's text size. Caps the row count in blocks of very short texts.
_ROW_OVERHEAD_BYTES = 256

TextArray = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most ``max_weight`` or hold a single element."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _estimate_row_bytes(texts: TextArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a task's rows into tables with about ``block_bytes`` in their ``text`` column."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        row_bytes = _estimate_row_bytes(batch["text"])
        for chunk in split_by_weight(row_bytes, min(block_bytes, MEGABYTE)):
            chunk_bytes = int(row_bytes[chunk].sum())
            if buffered and buffered_bytes + chunk_bytes > block_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[chunk])
            buffered_bytes += chunk_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def text_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = MEGABYTE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to blocks of a text column and any extra columns."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        blocks = split_by_weight(_estimate_row_bytes(columns[0]), block_bytes)
        results = [func(*(column[block] for column in columns)) for block in blocks]
        release_memory()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for each filter on its result.
    return arrow_udf(apply_in_blocks, return_type).asNondeterministic()


def join_texts(texts: TextArray, lower: bool = False) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by a space, and return the buffer and their offsets."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    data = b" ".join([*encoded.to_pylist(), b""])
    return data.lower() if lower else data, lengths_to_offsets(
        pc.binary_length(encoded).to_numpy() + 1
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets, without copying the buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordOffsets(NamedTuple):
    """Byte offsets of the words in a buffer returned by ``join_texts``.

    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))


def split_words(
    texts: TextArray, separators: bytes = WHITE_SPACE, lower: bool = False
) -> WordOffsets:
    """Split texts into words on ``separators``, which must be ASCII and include the space.

    ``lower`` lowercases ASCII letters only.
    """
    data, text_starts = join_texts(texts, lower)
    is_word_byte = data.translate(bytes(byte not in separators for byte in range(256)))
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(is_word_byte, bool), prepend=False)
    )
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    return WordOffsets(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


class IndexedWords(NamedTuple):
    """Dictionary-encoded words. For text ``i``, ``ids[bounds[i]:bounds[i + 1]]`` indexes ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def index_words(
    texts: TextArray, lower: bool = False, separators: bytes = WHITE_SPACE
) -> IndexedWords:
    """Split texts and dictionary-encode the words, so expensive work runs once per distinct word."""
    encoded_chunks, word_counts = [], []
    for chunk in split_by_weight(_estimate_row_bytes(texts), MEGABYTE):
        word_offsets = split_words(texts[chunk], separators, lower)
        encoded = word_offsets.to_arrow().dictionary_encode()
        index_dtype = np.min_scalar_type(len(encoded.dictionary))
        encoded_chunks.append(
            (encoded.dictionary, encoded.indices.to_numpy().astype(index_dtype))
        )
        word_counts.append(np.diff(word_offsets.bounds))
    merged = (
        pa.chunked_array(words for words, _ in encoded_chunks)
        .dictionary_encode()
        .combine_chunks()
    )
    bounds = lengths_to_offsets(np.concatenate(word_counts))
    merged_ids = merged.indices.to_numpy()
    ids, offset = np.empty(bounds[-1], np.int32), 0
    for words, local_ids in encoded_chunks:
        ids[offset : offset + len(local_ids)] = merged_ids[local_ids]
        merged_ids = merged_ids[len(words) :]
        offset = offset + len(local_ids)
    return IndexedWords(merged.dictionary, ids, bounds)


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive bounds. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[bounds])
