"""Collocation mining based on exact n-gram counts.

Each task indexes a few megabytes of text at a time and enumerates every phrase and its count from a
bidirectional FM-index. No count threshold applies at this stage, since a phrase that is rare in
each shard may be frequent overall. Phrases are partitioned into buckets by a hash of all their
words, so no word or passage can cause skew, and a shard's data for a bucket is shuffled as one
compressed payload row. Only phrases that are frequent after aggregation are expanded into rows.

Unigrams and bigrams are counted first. No phrase is more frequent than a bigram it contains, so a
second pass splits the texts at rare bigrams and indexes only the remainder for longer phrases.
Frequent bigrams are looked up in a Bloom filter, whose false positives add work but never drop a
phrase.

With a very large number of buckets, payloads would be nearly empty. Counts are then summed by tree
aggregation: each level merges the payloads of some shards for a span of buckets and repartitions
the result into narrower spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, struct

from spokecast.llm.bidirectional_index import (
    BOUNDARY_SYMBOL,
    FIRST_WORD_SYMBOL,
    BidirectionalIndex,
)
from spokecast.llm.hash_filter import HashFilter
from spokecast.llm.ngram_records import hash_words
from spokecast.llm.texts import (
    MEGABYTE,
    WHITE_SPACE,
    binary_array,
    release_memory,
    is_run_start,
    split_words,
    iter_text_blocks,
)
from spokecast.operators.joins import lookup_join, shuffle_join
from spokecast.operators.staging import stage_as_table, stage_with_metrics

# Characters that end a text segment. Phrases never cross them.
_DELIMITERS = b".,;:!?\n\v\f\r"
_DELIMITER_TABLE = bytes(byte in _DELIMITERS for byte in range(256))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BUCKET_KEY = ["lang", "words", "bucket"]
_PAYLOAD_SCHEMA = (
    "lang string, words int, bucket long, buckets long, phrases binary, counts binary"
)
_COUNTS_SCHEMA = "lang string, words int, phrase string, count long"


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Phrase length and count thresholds, plus four tuning options that do not affect results.

    A task indexes ``shard_bytes`` of text at a time. A bucket receives as many phrases of one
    length as ``bucket_bytes`` of text contain, regardless of corpus size. Phrases are partitioned
    at most ``max_fan_out`` ways, so by default a second aggregation level is added above 64 GB in
    one language. The Bloom filter of frequent bigrams uses at most ``filter_bytes``, and its false
    positive rate rises once it has less than two bytes per frequent bigram.
    """

    max_words: int = 4
    min_count: int = 30
    shard_bytes: int = 8 * MEGABYTE
    bucket_bytes: int = 8 * MEGABYTE
    max_fan_out: int = 1 << 13
    filter_bytes: int = 16 * MEGABYTE

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1 or self.max_fan_out < 2:
            raise ValueError(
                f"All settings must be positive, and the fan-out at least 2: {self}"
            )


def _encode_symbols(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a shard's vocabulary and its text as symbols, with boundaries between segments."""
    words = split_words(texts, WHITE_SPACE + _DELIMITERS, lower=True)
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(words.data.translate(_DELIMITER_TABLE), bool)
    )
    boundaries = np.union1d(
        np.searchsorted(words.starts, delimiter_offsets), words.bounds
    )
    encoded = words.to_arrow().dictionary_encode()
    return encoded.dictionary, np.insert(
        encoded.indices.to_numpy() + FIRST_WORD_SYMBOL, boundaries, BOUNDARY_SYMBOL
    )


class _Vocabulary(NamedTuple):
    """Distinct words, each with a trailing space and a hash that is stable across tasks."""

    spaced: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, spaced_words: pa.Array) -> _Vocabulary:
        return cls(spaced_words, hash_words(spaced_words).view(np.uint64))

    def phrase_hashes(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """Hash each phrase, given one column of vocabulary indices per word position."""
        combined = np.uint64(0)
        for column in columns:
            combined = (combined ^ self.hashes[column]) * _HASH_MULTIPLIER
            combined ^= combined >> 32
        return combined


class _PhrasePartitioner(NamedTuple):
    """Hash-partitions a language's phrases into one payload per ``span`` of its ``buckets``.

    ``sender`` selects the target bucket within the span, which spreads senders evenly across it.
    """

    lang: str
    buckets: int
    span: int
    sender: int

    def parcels(
        self, vocabulary: _Vocabulary, phrases: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize rows of ``vocabulary`` indices into payloads of space-terminated words."""
        hashes = vocabulary.phrase_hashes(phrases.T)
        length = phrases.shape[1]
        span_ids = (hashes % self.buckets // self.span).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(span_ids, kind="stable")
        run_starts = np.flatnonzero(is_run_start(span_ids[order]))
        bounds = np.append(run_starts, len(phrases))
        target_spans = span_ids[order[run_starts]].astype(np.int64)
        _, offsets, phrase_bytes = vocabulary.spaced.take(
            phrases[order].ravel()
        ).buffers()
        return pa.record_batch(
            {
                "lang": pa.repeat(self.lang, len(run_starts)),
                "words": np.full(len(run_starts), length, np.int32),
                "bucket": target_spans * self.span + self.sender % self.span,
                "buckets": np.full(len(run_starts), self.buckets),
                "phrases": _compress_slices(
                    phrase_bytes, np.frombuffer(offsets, np.int32)[bounds * length]
                ),
                "counts": _compress_slices(counts[order].astype("<i8"), bounds),
            }
        )


def _compress_slices(values: pa.Buffer | np.ndarray, bounds: np.ndarray) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(values[start:end]) for start, end in pairwise(bounds.tolist())]


def _split_at_rare_bigrams(
    symbols: np.ndarray, vocabulary: _Vocabulary, pairs: HashFilter
) -> np.ndarray:
    """Keep runs of three or more words whose bigrams all pass the filter, each after a boundary."""
    bigram_starts = np.flatnonzero(
        np.minimum(symbols[:-1], symbols[1:]) >= FIRST_WORD_SYMBOL
    )
    hashes = vocabulary.phrase_hashes(
        symbols[idx] - FIRST_WORD_SYMBOL for idx in (bigram_starts, bigram_starts + 1)
    )
    continues_run = np.zeros(len(symbols) + 1, bool)
    continues_run[bigram_starts + 1] = pairs.passes(hashes)
    is_middle = np.pad(continues_run[:-1] & continues_run[1:], 1)
    positions = np.flatnonzero(is_middle[:-2] | is_middle[1:-1] | is_middle[2:])
    return np.insert(
        symbols[positions], np.flatnonzero(~continues_run[positions]), BOUNDARY_SYMBOL
    )


def _build_shard_payloads(
    texts: pa.ChunkedArray,
    partitioner: _PhrasePartitioner,
    max_words: int,
    pairs: HashFilter | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield payloads for a shard's phrases of up to ``max_words`` words.

    Given the bigram filter ``pairs``, emit only phrases of three or more words whose bigrams pass.
    """
    distinct_words, symbols = _encode_symbols(texts)
    vocabulary = _Vocabulary.of(pc.binary_join_element_wise(distinct_words, b"", b" "))
    if pairs is not None:
        symbols = _split_at_rare_bigrams(symbols, vocabulary, pairs)
    for length, level in enumerate(
        BidirectionalIndex(symbols).phrases(max_words), start=1
    ):
        if len(level.counts) and (pairs is None or length > 2):
            yield partitioner.parcels(
                vocabulary, level.symbols - FIRST_WORD_SYMBOL, level.counts
            )


def _enumerate_phrases(
    batches: Iterator[pa.RecordBatch],
    settings: PhraseMiningConfig,
    span: int,
    pairs: HashFilter | None,
) -> Iterator[pa.RecordBatch]:
    sender_ids = count(TaskContext.get().partitionId())
    for sender_id, block in zip(
        sender_ids, iter_text_blocks(batches, settings.shard_bytes)
    ):
        for lang in block["lang"].unique().to_pylist():
            shard = block.filter(pc.equal(block["lang"], lang))
            partitioner = _PhrasePartitioner(
                lang, shard["buckets"][0].as_py(), span, sender_id
            )
            yield from _build_shard_payloads(
                shard["text"], partitioner, settings.max_words, pairs
            )
    release_memory()


def _split_phrases(phrase_bytes: bytes, length: int) -> pa.Array:
    spaces = np.flatnonzero(np.frombuffer(phrase_bytes, np.uint8) == ord(" "))
    return binary_array(phrase_bytes, np.append(0, spaces[length - 1 :: length] + 1))


def _merge_payloads(parcels: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct phrases in a bucket's payloads and their summed counts."""
    decompress = zstandard.ZstdDecompressor().decompress
    phrase_bytes, count_bytes = (
        b"".join(map(decompress, parcels[name].to_pylist()))
        for name in ("phrases", "counts")
    )
    encoded = _split_phrases(
        phrase_bytes, parcels["words"][0].as_py()
    ).dictionary_encode()
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), np.frombuffer(count_bytes, "<i8"))
    return encoded.dictionary, sums


def _encode_phrases(phrase_bytes: bytes, length: int) -> tuple[_Vocabulary, np.ndarray]:
    """Dictionary-encode concatenated phrases into a vocabulary and a row of indices per phrase."""
    encoded = _split_phrases(phrase_bytes, 1).dictionary_encode()
    return _Vocabulary.of(encoded.dictionary), encoded.indices.to_numpy().reshape(
        -1, length
    )


def _hash_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vocabulary, word_ids = _encode_phrases(
            b" ".join([*batch[0].cast(pa.binary()).to_pylist(), b""]), 2
        )
        yield pa.record_batch(
            {"hash": vocabulary.phrase_hashes(word_ids.T).view(np.int64)}
        )


def _repartition_payloads(parcels: pa.Table, span: int) -> pa.Table:
    lang, length, bucket, num_buckets = (
        parcels[name][0].as_py() for name in (*_BUCKET_KEY, "buckets")
    )
    phrases, sums = _merge_payloads(parcels)
    vocabulary, word_ids = _encode_phrases(b"".join(phrases.to_pylist()), length)
    return pa.table(
        _PhrasePartitioner(lang, num_buckets, span, bucket).parcels(
            vocabulary, word_ids, sums
        )
    )


def _filter_frequent(parcels: pa.Table, min_count: int) -> pa.Table:
    """Return a bucket's frequent phrases. Unigram buckets add their total as the empty phrase."""
    lang = parcels["lang"][0]
    length = parcels["words"][0].as_py()

    def build_table(num_words: int, texts: pa.Array, counts: np.ndarray) -> pa.Table:
        columns = [
            pa.repeat(lang, len(texts)),
            np.full(len(texts), num_words, np.int32),
            texts,
            counts,
        ]
        return pa.table(columns, ["lang", "words", "phrase", "count"])

    phrases, sums = _merge_payloads(parcels)
    frequent_indices = np.flatnonzero(sums >= min_count)
    texts = pc.binary_slice(phrases.take(frequent_indices), 0, -1).view(pa.string())
    tables = [build_table(length, texts, sums[frequent_indices])]
    if length == 1:
        tables.append(build_table(0, pa.array([""]), sums.sum(keepdims=True)))
    return pa.concat_tables(tables)


def _apply_per_bucket(
    parcels: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return parcels.groupBy(*_BUCKET_KEY).applyInArrow(
        lambda bucket: func(bucket), schema
    )


def _run_count_pass(
    texts: DataFrame,
    settings: PhraseMiningConfig,
    spans: list[int],
    pairs: HashFilter | None = None,
) -> DataFrame:
    """Scan the texts once, sum phrase counts across shards and stage the frequent phrases."""
    enumerate_phrases = partial(
        _enumerate_phrases, settings=settings, span=spans[0], pairs=pairs
    )
    payloads = texts.mapInArrow(enumerate_phrases, _PAYLOAD_SCHEMA)
    for span in spans[1:]:
        payloads = _apply_per_bucket(
            payloads, partial(_repartition_payloads, span=span), _PAYLOAD_SCHEMA
        )
    filter_frequent = partial(_filter_frequent, min_count=settings.min_count)
    return stage_as_table(_apply_per_bucket(payloads, filter_frequent, _COUNTS_SCHEMA))


def mine_frequent_phrases(
    docs: DataFrame, settings: PhraseMiningConfig = PhraseMiningConfig()
) -> DataFrame:
    """Return each ``phrase`` that occurs at least ``min_count`` times within a ``lang``.

    ASCII letters are lowercased, and texts are split into segments at ``.,;:!?`` and line breaks.
    Words are separated by spaces and tabs. ``words`` is the phrase length, up to ``max_words``.
    ``count`` is the number of occurrences within segments, including overlapping ones, and
    ``lang_words`` is the total word count of the language.

    Null texts are treated as empty and null languages as ``und``. Each text is indexed whole,
    regardless of length. Duplicate rows are counted each time, other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.selectExpr("coalesce(lang, 'und') AS lang", "text").filter(
        "text != ''"
    )
    num_buckets = expr(
        f"1 + sum(octet_length(text)) DIV {settings.bucket_bytes} AS buckets"
    )
    bucket_counts, metrics = stage_with_metrics(
        texts.groupBy("lang").agg(num_buckets), most=F.max("buckets")
    )
    spans = [1]
    while spans[0] * settings.max_fan_out < (metrics["most"] or 0):
        spans.insert(0, spans[0] * settings.max_fan_out)

    texts_with_buckets = lookup_join(texts, bucket_counts, "lang", salt_by=["text"])
    counts = _run_count_pass(
        texts_with_buckets,
        replace(settings, max_words=min(settings.max_words, 2)),
        spans,
    )
    if settings.max_words > 2:
        bigrams = counts.filter("words = 2").select("phrase")
        hashes = bigrams.mapInArrow(_hash_bigrams, "hash long")
        bigram_filter = HashFilter.of(hashes, bigrams.count(), settings.filter_bytes)
        counts = counts.union(
            _run_count_pass(texts_with_buckets, settings, spans, bigram_filter)
        )
    totals = (
        counts.filter("words = 0")
        .groupBy("lang")
        .agg(F.sum("count").alias("lang_words"))
    )
    return lookup_join(counts.filter("words > 0"), totals, "lang", salt_by=["phrase"])


def _find_weakest_splits(phrases: DataFrame) -> DataFrame:
    """Return each multi-word phrase with its lowest-scoring split.

    A subphrase occurs at least as often as the full phrase, so both parts are always in ``phrases``.
    """
    splits = phrases.filter("words > 1").selectExpr(
        "*", "explode(sequence(1, words - 1)) AS cut"
    )
    for side, index_expr in {"first": "cut", "rest": "cut - words"}.items():
        parts = phrases.selectExpr("lang", "phrase AS part", f"count AS {side}_count")
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        splits = shuffle_join(splits, parts, ["lang", "part"], salt_by=["phrase"])
    denominator = "CAST(first_count AS decimal(19, 0)) + rest_count"
    score = expr(
        f"(2000000 * CAST(count AS decimal(19, 0))) DIV ({denominator}) AS score"
    )
    weakest = F.min(struct(score, "cut", "first_count", "rest_count")).alias("weakest")
    return (
        splits.groupBy(*phrases.columns)
        .agg(weakest)
        .select(*phrases.columns, "weakest.*")
    )


def _max_extension_counts(phrases: DataFrame) -> DataFrame:
    """Return the maximum counts of each phrase's frequent one-word left and right extensions."""
    subphrases_expr = """stack(2, 'left', substring_index(phrase, ' ', 1 - words),
                        'right', substring_index(phrase, ' ', words - 1)) AS (side, core)"""
    return (
        phrases.filter("words > 2")
        .selectExpr("lang", "count", subphrases_expr)
        .groupBy("lang", col("core").alias("phrase"))
        .agg(
            expr("max(count) FILTER (WHERE side = 'left') AS left_extension"),
            expr("max(count) FILTER (WHERE side = 'right') AS right_extension"),
        )
    )


def score_collocations(phrases: DataFrame, fragment_percent: int = 80) -> DataFrame:
    """Score the association strength of the multi-word phrases from ``mine_frequent_phrases``.

    Splitting a phrase after ``cut`` words gives two parts with counts ``first_count`` and
    ``rest_count``. ``score`` is their Dice coefficient in millionths, rounded down. The
    lowest-scoring split is reported, with ties going to the earliest. ``left_extension`` and
    ``right_extension`` are the maximum counts of frequent phrases with one more word on that side,
    or 0 if there are none.

    ``is_fragment`` is true if a longer frequent phrase contains the phrase and has at least
    ``fragment_percent`` percent of its count. Checking the two extensions is sufficient, since no
    phrase occurs more often than its subphrases.
    """
    with_extensions = shuffle_join(
        _find_weakest_splits(phrases),
        _max_extension_counts(phrases),
        ["lang", "phrase"],
        "left",
    ).fillna(0, ["left_extension", "right_extension"])
    extension_count, phrase_count = (
        column.cast("decimal(19, 0)")
        for column in (greatest("left_extension", "right_extension"), col("count"))
    )
    return with_extensions.withColumn(
        "is_fragment", 100 * extension_count >= fragment_percent * phrase_count
    )
