"""Benchmark contamination detection and removal using one FM-index per corpus shard.

Each task indexes a few megabytes of documents at a time, searches the index for every benchmark
n-gram, locates the matches and merges them into spans. The benchmark is split into blocks of
bounded size, which each task processes sequentially. The corpus is therefore read and indexed once
and never shuffled or copied, regardless of benchmark size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from spokecast.llm.fm_index import NO_SYMBOL, FMIndex
from spokecast.llm.mapped_arrays import open_arrays, write_arrays
from spokecast.llm.texts import (
    MEGABYTE,
    WordOffsets,
    binary_array,
    split_by_weight,
    lengths_to_run_ids,
    concat_ranges,
    is_run_start,
    split_words,
    segment_sum,
    text_udf,
)
from spokecast.operators.joins import unique_column_name
from spokecast.operators.staging import get_staged_size, stage
from spokecast.session import new_scratch_path
from spokecast.sources import files
from spokecast.sources.task_files import AtomicOutputDir

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Index placeholder for the end of a text and for any run of words absent from the benchmark.
_GAP_SYMBOL = NO_SYMBOL + 1
_FIRST_WORD_SYMBOL = _GAP_SYMBOL + 1

_PAIR_BATCH_SIZE = 1 << 18

_SPAN_FIELDS = ["first_word", "end_word", "first_byte", "end_byte"]
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_RESULT_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "spans": _SPANS_TYPE,
    "item_ids": "array<string>",
    "remainder": "string",
}


@dataclass(frozen=True)
class DecontaminationConfig:
    """The n-gram length ``window_words``, plus two memory limits that do not affect results."""

    window_words: int = 10
    shard_bytes: int = 4 * MEGABYTE
    benchmark_block_bytes: int = 8 * MEGABYTE


class _BenchmarkNgrams(NamedTuple):
    """The distinct n-grams of a benchmark block, as rows of symbols, and the items containing each.

    ``item_sets[set_of[i]]`` holds the indices into ``item_ids`` for pattern ``i``. Item sets are
    deduplicated, so the n-grams of a passage shared by many items all reference the same set.
    """

    words: pa.Array
    patterns: np.ndarray
    set_of: np.ndarray
    item_sets: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkNgrams:
        words = split_words(items["text"], _SEPARATORS, lower=True)
        encoded = words.to_arrow().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL
        word_counts = np.diff(words.bounds)
        ngram_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
        item_rows = lengths_to_run_ids(ngram_counts)
        last_positions = concat_ranges(words.bounds[1:] - ngram_counts, ngram_counts)
        ngrams = np.full((len(last_positions), window_words), NO_SYMBOL, np.int32)
        for offset in range(window_words):
            in_bounds = last_positions - offset >= words.bounds[item_rows]
            ngrams[in_bounds, -1 - offset] = symbols[last_positions[in_bounds] - offset]
        patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)

        item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = (
            pc.index_in(items["item_id"], item_ids).fill_null(-1).to_numpy()[item_rows]
        )
        pattern_item_pairs = _deduplicate_pairs(
            pattern_ids.ravel()[item_indices >= 0], item_indices[item_indices >= 0]
        )
        item_sets = _collect_by_group(*pattern_item_pairs, len(patterns))
        return cls(encoded.dictionary, patterns, *_factorize_lists(item_sets), item_ids)

    def write(self, target: BinaryIO) -> None:
        shape = np.array(self.patterns.shape)
        write_arrays(target, [self.words, self.patterns.ravel(), shape, *self[2:]])

    @classmethod
    def open(cls, uri: str) -> _BenchmarkNgrams:
        words, symbols, shape, set_ids, *item_arrays = open_arrays(uri)
        return cls(
            words,
            symbols.to_numpy().reshape(shape.to_pylist()),
            set_ids.to_numpy(),
            *item_arrays,
        )


class _BenchmarkBlocks(NamedTuple):
    """The first n-gram block, serialized with the tasks, and the file URIs of any other blocks."""

    first: _BenchmarkNgrams
    others: list[str]

    def blocks(self) -> Iterator[_BenchmarkNgrams]:
        yield self.first
        yield from map(_BenchmarkNgrams.open, self.others)


def _prepare_benchmark(
    benchmark: DataFrame, settings: DecontaminationConfig
) -> _BenchmarkBlocks:
    """Hash-partition the items into blocks. Tasks write all but the first to shared storage."""
    spark = benchmark.sparkSession
    window_words = settings.window_words
    items = stage(benchmark.selectExpr("CAST(item_id AS string)", "text").distinct())
    num_blocks = max(
        1, math.ceil(get_staged_size(items).bytes / settings.benchmark_block_bytes)
    )
    partitioned = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), num_blocks)
    )
    first_block = _BenchmarkNgrams.of(
        partitioned.filter("block = 0").toArrow(), window_words
    )
    if num_blocks == 1:
        return _BenchmarkBlocks(first_block, [])
    uri = files.to_uri(spark, new_scratch_path(spark, "phrases"))

    def write_block(block: pa.Table) -> pa.Table:
        name = f"block-{block['block'][0]}.arrow"
        with AtomicOutputDir(uri) as output_dir:
            with output_dir.draft(name) as target:
                _BenchmarkNgrams.of(block, window_words).write(target)
            output_dir.publish()
        return pa.table({"uri": [f"{uri}/{name}"]})

    block_uris = (
        partitioned.filter("block > 0")
        .groupBy("block")
        .applyInArrow(write_block, "uri string")
    )
    return _BenchmarkBlocks(first_block, [row.uri for row in block_uris.collect()])


def _to_list_array(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _collect_by_group(
    groups: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.ListArray:
    """Collect values into a list for each of ``count`` groups. Input must be sorted by group."""
    return _to_list_array(
        values, np.searchsorted(groups, np.arange(count + 1, dtype=groups.dtype))
    )


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of non-negative integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[is_run_start(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _factorize_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.ListArray]:
    """Dictionary-encode lists, returning each list's code and the distinct lists."""
    values = lists.values.to_numpy()
    as_bytes = binary_array(values, lists.offsets.to_numpy() * values.itemsize)
    codes = as_bytes.dictionary_encode().indices.to_numpy()
    return codes, lists.take(np.unique(codes, return_index=True)[1])


class _ShardIndex:
    """An FM-index of a shard's texts, restricted to words in the benchmark vocabulary."""

    def __init__(self, words: WordOffsets, benchmark: _BenchmarkBlocks) -> None:
        encoded = words.to_arrow().dictionary_encode()
        in_benchmark = np.zeros(len(encoded.dictionary), bool)
        for block in benchmark.blocks():
            in_benchmark |= pc.is_in(encoded.dictionary, block.words).to_numpy(
                zero_copy_only=False
            )
        self._words = encoded.dictionary.filter(in_benchmark)
        symbols = np.where(
            in_benchmark, np.cumsum(in_benchmark) + _GAP_SYMBOL, _GAP_SYMBOL
        )[encoded.indices.to_numpy()]
        symbols = np.insert(symbols, words.bounds[1:], _GAP_SYMBOL)
        is_word = symbols != _GAP_SYMBOL
        self._places = np.flatnonzero(is_word | np.roll(is_word, 1))
        self._text_ends = words.bounds[1:] + np.arange(len(words.bounds) - 1)
        # Reserve one extra symbol for benchmark words that do not occur in the shard.
        self._index = FMIndex(
            symbols[self._places], _FIRST_WORD_SYMBOL + len(self._words) + 1
        )

    def occurrences(self, phrases: _BenchmarkNgrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern id and starting word position of every match."""
        word_ids = (
            pc.index_in(phrases.words, self._words)
            .fill_null(len(self._words))
            .to_numpy()
        )
        symbol_map = np.concatenate(
            [[NO_SYMBOL, _GAP_SYMBOL], word_ids + _FIRST_WORD_SYMBOL], dtype=np.int32
        )
        pattern_ids, starts = self._index.occurrences(symbol_map[phrases.patterns])
        positions = self._places[starts]
        return pattern_ids, positions - np.searchsorted(self._text_ends, positions)


def _merge_spans(
    words: WordOffsets, match_lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the matched word count and merged spans of each text.

    ``match_lengths`` holds the length of the longest match starting at each word.
    """
    starts = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(starts + match_lengths[starts])
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_ids = text_ids[is_span_start]
    word_ranges = np.array([starts, ends]) - words.bounds[text_ids]
    byte_ranges = (
        np.array([words.starts[starts], words.ends[ends - 1]])
        - words.text_starts[text_ids]
    )
    spans = pa.StructArray.from_arrays([*word_ranges, *byte_ranges], _SPAN_FIELDS)
    bounds = np.searchsorted(text_ids, np.arange(len(words.bounds)))
    return segment_sum(ends - starts, bounds), _to_list_array(spans, bounds)


def _find_matched_items(
    words: WordOffsets,
    phrases: _BenchmarkNgrams,
    pattern_ids: np.ndarray,
    starts: np.ndarray,
) -> pa.ListArray:
    """Return, for each text, the sorted ids of the items with a matching n-gram.

    Each matched item set is expanded once per text, in batches with a bounded number of pairs.
    """
    text_ids = np.searchsorted(words.bounds, starts, "right") - 1
    text_ids, set_ids = _deduplicate_pairs(text_ids, phrases.set_of[pattern_ids])
    chunks, carryover = [], np.zeros((2, 0), np.int32)
    for batch in split_by_weight(
        phrases.item_sets.value_lengths().to_numpy()[set_ids], _PAIR_BATCH_SIZE
    ):
        matched_sets = phrases.item_sets.take(set_ids[batch])
        new_pairs = [
            text_ids[batch][matched_sets.value_parent_indices()],
            matched_sets.flatten(),
        ]
        pairs = np.array(_deduplicate_pairs(*np.hstack([carryover, new_pairs])))
        # Carry over the last text's pairs, since its item sets may continue in the next batch.
        completed, carryover = np.hsplit(
            pairs, [np.searchsorted(pairs[0], text_ids[batch][-1])]
        )
        chunks.append(completed.copy())
    text_ids, item_indices = np.hstack([*chunks, carryover])
    return _collect_by_group(
        text_ids, phrases.item_ids.take(item_indices), len(words.bounds) - 1
    )


def _union_lists(first: pa.ListArray, second: pa.ListArray) -> pa.ListArray:
    """Return the sorted row-wise union of two arrays of string lists."""
    encoded = pa.concat_arrays([first.flatten(), second.flatten()]).dictionary_encode()
    sorted_values = encoded.dictionary.sort()
    value_indices = (
        pc.index_in(encoded.dictionary, sorted_values).take(encoded.indices).to_numpy()
    )
    rows = np.concatenate([first.value_parent_indices(), second.value_parent_indices()])
    rows, value_indices = _deduplicate_pairs(rows, value_indices)
    return _collect_by_group(rows, sorted_values.take(value_indices), len(first))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text, preserving all other bytes. Texts without spans give null."""
    remainders: list[bytes | None] = [None] * len(texts)
    for row in np.flatnonzero(spans.value_lengths()):
        text, row_spans = texts[row].as_buffer(), spans[row].values
        starts, ends = (
            row_spans.field("end_byte").to_pylist(),
            row_spans.field("first_byte").to_pylist(),
        )
        remainders[row] = b"".join(
            text[a:b] for a, b in zip([0, *starts], [*ends, len(text)])
        )
    return pa.array(remainders, pa.binary()).view(pa.string())


def _search_shard(
    benchmark: _BenchmarkBlocks, texts: pa.Array, list_items: bool
) -> pa.StructArray:
    words = split_words(texts, _SEPARATORS, lower=True)
    index = _ShardIndex(words, benchmark)
    match_lengths = np.zeros(len(words.starts), np.int32)
    item_ids = pa.nulls(len(texts))
    for block_index, block in enumerate(benchmark.blocks()):
        pattern_ids, starts = index.occurrences(block)
        pattern_lengths = np.sum(
            block.patterns != NO_SYMBOL, axis=1, dtype=match_lengths.dtype
        )
        np.maximum.at(match_lengths, starts, pattern_lengths[pattern_ids])
        if list_items:
            matched_ids = _find_matched_items(words, block, pattern_ids, starts)
            item_ids = (
                _union_lists(item_ids, matched_ids) if block_index else matched_ids
            )
    n_hit, spans = _merge_spans(words, match_lengths)
    columns = [
        np.diff(words.bounds),
        n_hit,
        spans,
        item_ids,
        _remove_spans(texts, spans),
    ]
    return pa.StructArray.from_arrays(columns, list(_RESULT_FIELDS))


def _decontaminate_shard(
    benchmark: _BenchmarkBlocks, texts: pa.Array
) -> pa.StructArray:
    """Return each text's ``remainder`` and a ``stays`` flag, set by rescanning the remainders."""
    remainders = _search_shard(benchmark, texts, list_items=False).field("remainder")
    rescan = _search_shard(benchmark, remainders, list_items=False)
    is_usable = pc.and_(
        pc.greater(rescan.field("n_words"), 0), pc.equal(rescan.field("n_hit"), 0)
    )
    keep_mask = pc.or_(remainders.is_null(), is_usable)
    return pa.StructArray.from_arrays([remainders, keep_mask], ["remainder", "stays"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
    text: str = "text",
    into: str = "contamination",
) -> DataFrame:
    """Add or replace the struct column ``into``, describing each text's overlap with the benchmark.

    ASCII letters are lowercased, and words are split at any non-alphanumeric ASCII character. An
    n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. The
    struct contains ``n_words``, ``n_hit`` (the number of words covered by a match), the merged
    ``spans`` of those words as half-open word and UTF-8 byte ranges, the sorted ``item_ids`` as
    strings, and ``remainder``, the text with its spans removed (null for a clean text).

    A null text has no words, and a text longer than a shard is indexed whole. Items without words
    produce no n-grams. Items with a null id still match but are omitted from ``item_ids``, and
    duplicate ids are listed once. Each row, including duplicates, is evaluated independently and
    keeps its other columns. An empty benchmark leaves all rows clean, and empty input produces
    empty output.
    """
    search = partial(
        _search_shard, _prepare_benchmark(benchmark, settings), list_items=True
    )
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    return docs.withColumn(
        into, text_udf(search, result_schema, settings.shard_bytes)(text)
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Remove benchmark passages from ``text``, preserving all other columns.

    Clean rows, including those with null text, are unchanged. A document is dropped if the removal
    leaves no words or joins words into a new match, so the output contains no benchmark n-gram.
    Long texts, duplicate rows and empty inputs are handled as in ``find_contamination``.
    """
    decontaminate = partial(
        _decontaminate_shard, _prepare_benchmark(benchmark, settings)
    )
    result_col = unique_column_name("cut", docs)
    result = text_udf(
        decontaminate, "remainder string, stays boolean", settings.shard_bytes
    )("text")
    return (
        docs.withColumn(result_col, result)
        .filter(col(result_col)["stays"])
        .withColumn("text", coalesce(col(result_col)["remainder"], "text"))
        .drop(result_col)
    )
