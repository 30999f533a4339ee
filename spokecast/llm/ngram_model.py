"""An n-gram language model over a full corpus, stored as a sharded Elias-Fano trie.

The model is not pruned, so it grows with the corpus and is never loaded on a single machine.
Training shuffles each block's n-gram counts to their shards. Scoring routes n-grams the same way
and aggregates the lookup results per document.

Smoothing uses a Dirichlet prior centered on the add-one unigram probability ``p`` (MacKay and Peto,
1995). With prior weight ``a``, and summing over all suffixes ``s`` of the context::

    P(word | context) = (p(word) + sum(count(s word)) / a) / (1 + sum(count(s)) / a)

The denominator depends only on the n-gram that ends one word earlier, so it is folded into that
n-gram's stored value (Heafield et al., 2012). A document's log probability is then the sum of one
lookup per token, each served by a single shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm import ngram_records as records
from spokecast.llm.frames import (
    sort_deterministically,
    read_model_file,
    write_model_file,
)
from spokecast.llm.ngram_records import END, ShardRouter
from spokecast.llm.ngram_routes import Cell, RoutingTree, shuffle_cells
from spokecast.llm.ngram_trie import LOG10_STEP, NgramTrie, LevelNodes, quantise
from spokecast.llm.texts import MEGABYTE, index_words, is_run_start, iter_text_blocks
from spokecast.operators.staging import stage_as_table
from spokecast.session import new_scratch_path
from spokecast.sources import files
from spokecast.sources.task_files import AtomicOutputDir

_METADATA_FILE = "model.json"
_WORD_BLOCK_BYTES = 48 * MEGABYTE
_LOOKUP_BYTES = MEGABYTE
_PIECES_PER_SHARD = 8
_MAX_FREQUENT_PHRASES = 1 << 16
# Maximum number of write tasks. With more shards than this, a task builds several sequentially.
_MOST_TASKS = 1 << 16
# A frequent word must exceed 1 / N of all tokens, which limits the candidates to at most N words.
_MAX_CANDIDATE_WORDS = 1 << 21
# Logarithms are summed as fixed-point integers so the result is independent of aggregation order.
_FIXED_POINT_SCALE = 2**32

_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "unigram_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class NgramConfig:
    """Model order and smoothing, plus three sizing options that do not affect scores.

    ``prior_tokens`` is the prior's pseudo-count for every context. A context must occur that many
    times before its own counts outweigh the unigram probabilities.

    ``shard_tokens`` and ``block_bytes`` control how much of the model and input a task holds in
    memory. Each block is split into at most ``max_fan_out`` cells; larger shard counts require
    relay stages. The defaults need no relay up to 8 billion tokens, and one up to 35 trillion.
    """

    order: int = 2
    prior_tokens: float = 1024.0
    shard_tokens: int = 1 << 21
    block_bytes: int = 8 * MEGABYTE
    max_fan_out: int = 1 << 12

    def __post_init__(self) -> None:
        if min(self.order, self.max_fan_out) < 2:
            raise ValueError(
                "The order and the fan-out of an n-gram model must be at least 2."
            )


@dataclass(frozen=True)
class NgramModel:
    """A persisted model, with its total (``tokens``) and ``distinct`` training token counts."""

    folder: str
    settings: NgramConfig
    router: ShardRouter
    tokens: int
    distinct: int

    @property
    def smoothed_total(self) -> int:
        """Total token count after add-one smoothing, with one bucket for all unknown words."""
        return self.tokens + self.distinct + 1

    @property
    def routes(self) -> RoutingTree:
        """The routing tree used to shuffle n-grams to their shards."""
        return RoutingTree.of(
            self.router, self.settings.block_bytes, self.settings.max_fan_out
        )

    def word_terms(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unigram numerator and the denominator for the word that follows it."""
        return (
            counts + 1
        ) / self.smoothed_total, 1 + counts / self.settings.prior_tokens


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.arrow"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _WORD_BLOCK_BYTES):
        words = index_words(block["text"], lower=True)
        hashes = np.append(records.hash_words(words.distinct), END)
        counts = np.append(np.bincount(words.ids), block.num_rows)
        yield pa.record_batch([hashes, counts], ["word", "count"])


def _count_phrases(
    batches: Iterator[pa.RecordBatch], router: ShardRouter, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, block_bytes):
        for rows in router.phrases_of_split_words(
            index_words(block["text"], lower=True)
        ):
            phrases = pa.FixedSizeListArray.from_arrays(
                rows[:-1].T.ravel(), router.order
            )
            yield pa.record_batch(
                {"phrase": phrases.cast(pa.list_(pa.int64())), "count": rows[-1]}
            )


def _with_frequent_phrases(
    router: ShardRouter, texts_df: DataFrame, block_bytes: int
) -> ShardRouter:
    """Return the router with counts of the multi-word suffixes frequent enough to skew a shard.

    Ties are broken in favor of shorter phrases, so a selected phrase's suffixes are also selected.
    """
    count_phrases = partial(_count_phrases, router=router, block_bytes=block_bytes)
    top_phrases = (
        texts_df.mapInArrow(count_phrases, "phrase array<long>, count long")
        .groupBy("phrase")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= router.piece_tokens)
        .orderBy(desc("count"), array_position("phrase", records.NO_WORD), "phrase")
        .limit(_MAX_FREQUENT_PHRASES)
        .toArrow()
    )
    phrases = (
        np.array(top_phrases["phrase"].to_pylist(), np.int64)
        .reshape(-1, router.order)
        .T
    )
    return router._replace(
        phrases=phrases, phrase_counts=top_phrases["count"].to_numpy()
    )


def _fit_router(
    texts_df: DataFrame, settings: NgramConfig
) -> tuple[ShardRouter, int, int]:
    """Fit a shard router and return it with the total and distinct token counts."""
    block_counts_df = texts_df.mapInArrow(_count_words, "word long, count long")
    vocab_df = stage_as_table(
        block_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    totals = vocab_df.selectExpr(
        "sum(count)", "count(*)", f"sum(IF(word = {END}, count, 0))"
    ).first()
    num_tokens, vocab_size, num_end_tokens = (total or 0 for total in totals)
    top_words = (
        vocab_df.where(
            (col("word") != END) & (col("count") > num_tokens // _MAX_CANDIDATE_WORDS)
        )
        .orderBy(desc("count"), "word")
        .limit(records.FREQUENT_WORDS)
        .toArrow()
    )
    router = ShardRouter(
        frequent=top_words["word"].to_numpy(),
        counts=np.concatenate([[num_end_tokens], top_words["count"].to_numpy(), [0]]),
        phrases=np.zeros((settings.order, 0), np.int64),
        phrase_counts=np.zeros(0, np.int64),
        shards=max(1, math.ceil(num_tokens / settings.shard_tokens)),
        piece_tokens=max(1, settings.shard_tokens // _PIECES_PER_SHARD),
    )
    if settings.order > 2:
        router = _with_frequent_phrases(router, texts_df, settings.block_bytes)
    return router, num_tokens, vocab_size


def _build_trie(
    model: NgramModel, ngrams: np.ndarray, ngram_counts: np.ndarray
) -> NgramTrie:
    """Build a shard's trie by aggregating and smoothing its n-gram counts level by level."""
    encoded = pa.array(ngrams.ravel()).dictionary_encode()
    codes, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    ngrams = inverse.astype(np.int32)[encoded.indices.to_numpy()].reshape(ngrams.shape)
    sort_order, starts = records.sort_rows(ngrams)
    ngrams = ngrams[:, sort_order[starts]]
    ngram_counts = np.add.reduceat(ngram_counts[sort_order], starts)

    levels = []
    node_ids = np.zeros(len(ngram_counts), np.int64)
    for depth, words in enumerate(ngrams):
        is_new_node = is_run_start(node_ids, words)
        starts = np.flatnonzero(is_new_node)
        parents = node_ids[starts]
        counts = np.add.reduceat(ngram_counts, starts)
        predicted, previous = codes[ngrams[:2, starts]]
        if depth + 1 < len(ngrams):
            # A shard only has a partial count for a salted suffix, so use the router's global one.
            suffixes = codes[ngrams[: depth + 1, starts]]
            counts = np.maximum(counts, model.router.suffix_count(suffixes))
        if depth == 0:
            word_counts = counts
            numerator, denominator = model.word_terms(word_counts)
        else:
            # A context never crosses a document boundary and has at most order - 1 words.
            within_doc = (previous != END) | (depth == 1)
            is_context = (predicted != END) & (depth + 1 < len(ngrams))
            numerator = (
                numerator[parents] + within_doc * counts / model.settings.prior_tokens
            )
            denominator = (
                denominator[parents] + is_context * counts / model.settings.prior_tokens
            )
        levels.append(
            LevelNodes(parents, words[starts], quantise(numerator / denominator))
        )
        node_ids = np.cumsum(is_new_node) - 1
    return NgramTrie.of(codes, word_counts, levels)


def _write_shards(
    batches: Iterator[pa.RecordBatch], model: NgramModel
) -> Iterator[pa.RecordBatch]:
    """Write one trie file per shard from cells sorted by shard. Task retries are idempotent.

    Frequent phrases are replicated to every shard, because a phrase preceded by an unseen word may
    be routed to any of them.
    """
    phrases = np.pad(model.router.phrases, [(0, 1), (0, 0)])
    cells = (cell for batch in batches for cell in batch.to_pylist())
    for shard, shard_cells in groupby(cells, itemgetter("shard")):
        payloads = (
            records.unpack(cell["packed"]) for cell in shard_cells if cell["packed"]
        )
        rows = np.hstack([phrases, *payloads])
        trie = _build_trie(model, rows[:-1], rows[-1])
        with AtomicOutputDir(model.folder) as output_dir:
            with output_dir.draft(_shard_name(shard)) as shard_file:
                trie.write(shard_file)
                num_bytes = shard_file.tell()
            output_dir.publish()
        num_ngrams = len(trie.levels[-1].values) - phrases.shape[1]
        yield pa.record_batch({"ngrams": [num_ngrams], "bytes": [num_bytes]})


def train_ngram_model(
    docs_df: DataFrame, folder: str | None = None, settings: NgramConfig = NgramConfig()
) -> NgramModel:
    """Train an n-gram model and write it to a new folder accessible to all executors.

    Text is ASCII-lowercased and split on whitespace, and an end token is appended to each document.
    Null text is treated as empty, and duplicate rows are each counted. With empty input, every
    token has probability 1. ``model.json`` is written last and marks the model as complete.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select("text")
    folder = folder or new_scratch_path(spark, "ngrams")
    if files.exists(spark, f"{folder}/{_METADATA_FILE}"):
        raise FileExistsError(f"There is a model in {folder} already.")
    router, num_tokens, vocab_size = _fit_router(texts_df, settings)
    model = NgramModel(
        files.to_uri(spark, folder), settings, router, num_tokens, vocab_size
    )
    shard_ids_df = spark.range(router.shards).selectExpr("CAST(id AS int) AS shard")
    stats_df = (
        model.routes.to_shards(texts_df, by_text=False)
        .unionByName(shard_ids_df, allowMissingColumns=True)
        .repartitionById(min(router.shards, _MOST_TASKS), col("shard") % _MOST_TASKS)
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_write_shards, model=model), "ngrams long, bytes long")
        .selectExpr("sum(ngrams) AS ngrams", "sum(bytes) AS bytes")
    )
    metadata = stats_df.first().asDict() | {
        "tokens": num_tokens,
        "distinct": vocab_size,
        "settings": asdict(settings),
        "router": router._asdict(),
    }
    write_model_file(spark, f"{folder}/{_METADATA_FILE}", metadata)
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by ``train_ngram_model``."""
    metadata = read_model_file(spark, f"{folder}/{_METADATA_FILE}")
    list_fields = {
        name: value
        for name, value in metadata["router"].items()
        if isinstance(value, list)
    }
    arrays = {name: np.array(values, np.int64) for name, values in list_fields.items()}
    router = ShardRouter(**metadata["router"] | arrays)
    settings = NgramConfig(**metadata["settings"])
    uri = files.to_uri(spark, folder)
    return NgramModel(uri, settings, router, metadata["tokens"], metadata["distinct"])


class _ShardLookup:
    """Looks up the n-grams in a task's cells, caching the most recently opened shard."""

    def __init__(self, model: NgramModel) -> None:
        self._model = model
        self._shard = None
        self._trie = None

    def __call__(self, cells: list[Cell]) -> Iterator[Cell]:
        """For each cell, sum tokens, known tokens, log counts and trie values per document."""
        payloads = [records.unpack(cell["packed"]) for cell in cells]
        terms = self._terms(
            cells[0]["shard"], np.hstack([payload[:-2] for payload in payloads])
        )
        for cell, payload in zip(cells, payloads):
            (doc_idx, counts), (cell_terms, terms) = payload[-2:], np.hsplit(
                terms, [payload.shape[1]]
            )
            yield cell | {
                "packed": records.pack(
                    records.sum_by_key(doc_idx[None], cell_terms * counts)
                )
            }

    def _terms(self, shard: int, ngrams: np.ndarray) -> np.ndarray:
        model = self._model
        if shard != self._shard:
            self._shard, self._trie = shard, NgramTrie.open(
                f"{model.folder}/{_shard_name(shard)}"
            )
        values, counts = self._trie.look_up(ngrams)
        # A missing word is either out of vocabulary, or frequent but unseen in this shard's contexts.
        missing = np.flatnonzero(counts == 0)
        counts[missing] = model.router.frequent_count(ngrams[0, missing])
        values[missing] = quantise(np.divide(*model.word_terms(counts[missing])))
        log_counts = np.rint(np.log10(counts + 1) * _FIXED_POINT_SCALE).astype(np.int64)
        return np.array([np.ones_like(counts), counts > 0, log_counts, values])


def _aggregate_block_scores(cells: pa.Table, smoothed_total: int) -> pa.Table:
    doc_ids = cells["doc_ids"].drop_null()[0].values
    sums = np.zeros((4, len(doc_ids)), np.int64)
    for packed in cells["packed"].drop_null():
        rows = records.unpack(packed.as_py())
        sums[:, rows[0]] += rows[1:]
    n_tokens, n_known, log_counts, values = sums
    unigram_scores = log_counts / _FIXED_POINT_SCALE - n_tokens * math.log10(
        smoothed_total
    )
    return pa.table(
        [doc_ids, n_tokens, n_known, unigram_scores, values * LOG10_STEP],
        schema=_SCORES_SCHEMA,
    )


def score_documents(docs_df: DataFrame, model: NgramModel) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probability of its full text as ``score``.

    ``n_tokens`` counts the words plus the end token; ``n_known`` counts those seen in training.
    ``unigram_score`` is the add-one unigram log10 probability, based on the trie's exact counts.
    Null text is treated as empty. Rows with null or duplicate ids are scored independently.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    routes = model.routes
    smoothed_total = model.smoothed_total
    texts_df = sort_deterministically(
        docs_df.select(col("doc_id").cast("long"), "text")
    )
    queries_df = routes.to_shards(texts_df, by_text=True)
    results_df = routes.to_blocks(
        shuffle_cells(queries_df, "shard", _ShardLookup(model), _LOOKUP_BYTES)
    )
    return results_df.groupBy("block").applyInArrow(
        lambda block: _aggregate_block_scores(block, smoothed_total),
        from_arrow_schema(_SCORES_SCHEMA),
    )
