"""Vocabulary divergence between a language's sources, and the distinctive terms of each source.

Texts are aggregated to term counts map-side. Each language's vocabulary is numbered by frequency,
which groups small counts into long runs that segment trees can share. Distances are additive over
term ranges, so each task holds only one range for two small tiles of sources, and Spark sums the
partial distances. All arithmetic uses exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm.segment_trees import PADDING, SegmentForest
from spokecast.llm.texts import (
    MEGABYTE,
    index_words,
    release_memory,
    is_run_start,
    iter_text_blocks,
)
from spokecast.operators.joins import lookup_join, shuffle_join
from spokecast.operators.ranking import top_k, with_rank
from spokecast.operators.staging import stage, stage_as_table

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_GROUP_KEY = ["lang", "source"]
_TERM_KEY = ["lang", "term"]

_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, count long, documents long"
)
_DISTANCES_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "other": pa.string(),
        "distance": pa.int64(),
    }
)


@dataclass(frozen=True)
class DivergenceConfig:
    """Term selection and weighting, plus three tuning options that do not affect results.

    A language's vocabulary is the ``V`` terms with a document frequency of at least
    ``min_documents``. Given ``N`` total occurrences of these terms, a term's weight is
    ``1 + scale * (count + prior) // (N + prior * V)``.

    A task counts ``block_bytes`` of text at a time. When comparing sources, it holds
    ``segment_terms`` terms for up to ``2 * tile_sources`` sources.
    """

    min_documents: int = 30
    prior: int = 5
    scale: int = 10**9
    block_bytes: int = 16 * MEGABYTE
    segment_terms: int = 1 << 14
    tile_sources: int = 32

    def __post_init__(self) -> None:
        if min(self.prior, self.scale, self.segment_terms, self.tile_sources) < 1:
            raise ValueError(
                f"The prior, the scale and the sizes must be positive: {self}"
            )


class TermProfiles(NamedTuple):
    """Staged term counts used to build the reports.

    ``counts`` holds the ``count`` of each vocabulary ``term`` per ``lang`` and ``source`` where it
    occurs, along with its ``lang_count``. ``groups`` holds every language and source with its
    ``total`` of those counts, the ``lang_total``, and the language's vocabulary size in ``terms``.
    """

    counts: DataFrame
    groups: DataFrame
    settings: DivergenceConfig


def _count_block_terms(block: pa.Table) -> pa.RecordBatch:
    """Count occurrences and documents per group and term. Sorting keeps each group contiguous."""
    block = block.sort_by([(name, "ascending") for name in _GROUP_KEY]).combine_chunks()
    langs, sources = (block[name].chunk(0) for name in _GROUP_KEY)
    keys = (
        column.dictionary_encode().indices.to_numpy() for column in (langs, sources)
    )
    group_ids = np.cumsum(is_run_start(*keys))
    words = index_words(block["text"], lower=True, separators=_SEPARATORS)
    term_doc_keys = words.ids.astype(np.int64) << 32
    term_doc_keys |= np.repeat(
        np.arange(len(block), dtype=np.int32), np.diff(words.bounds)
    )
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_ids = term_doc_keys >> 32
    doc_ids = term_doc_keys & 0xFFFFFFFF
    run_starts = np.flatnonzero(is_run_start(term_ids, group_ids[doc_ids]))
    return pa.record_batch(
        {
            "lang": langs.take(doc_ids[run_starts]),
            "source": sources.take(doc_ids[run_starts]),
            "term": words.distinct.take(term_ids[run_starts]).view(pa.string()),
            "count": np.add.reduceat(counts, run_starts),
            "documents": np.diff(run_starts, append=len(term_doc_keys)),
        }
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    yield from map(_count_block_terms, iter_text_blocks(batches, block_bytes))
    release_memory()


def profile_sources(
    docs: DataFrame, settings: DivergenceConfig = DivergenceConfig()
) -> TermProfiles:
    """Count the terms of all texts by ``lang`` and ``source``.

    ASCII letters are lowercased, and terms are split at any non-alphabetic ASCII character. A null
    text, language or source is treated as an empty string. Texts are read whole regardless of
    length, and duplicate rows are counted each time. A group is included even if it has no
    vocabulary terms. Other columns are ignored, and empty input produces empty profiles.
    """
    docs = docs.select(
        *(coalesce(name, lit("")).alias(name) for name in (*_GROUP_KEY, "text"))
    )
    term_window = Window.partitionBy(*_TERM_KEY)
    counts = stage_as_table(
        docs.mapInArrow(
            partial(_count_partition_terms, block_bytes=settings.block_bytes),
            _TERM_COUNTS_SCHEMA,
        )
        # One shuffle by term serves both the aggregation and the window, and avoids skew by source.
        .repartition(*_TERM_KEY)
        .groupBy(*_TERM_KEY, "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("documents", F.sum("documents").over(term_window))
        .where(col("documents") >= settings.min_documents)
        .drop("documents")
    )
    totals = (
        counts.unionByName(docs.select(*_GROUP_KEY), allowMissingColumns=True)
        .groupBy(*_GROUP_KEY)
        .agg(expr("coalesce(sum(count), 0) AS total"))
    )
    lang_totals = counts.groupBy("lang").agg(
        F.sum("count").alias("lang_total"), count_distinct("term").alias("terms")
    )
    groups = lookup_join(totals, lang_totals, "lang", "left", salt_by=["source"])
    return TermProfiles(counts, stage(groups.fillna(0)), settings)


def _smoothed_weight(
    count_col: str, total_col: str, settings: DivergenceConfig
) -> Column:
    numerator = (
        f"CAST({count_col} + {settings.prior} AS decimal(19, 0)) * {settings.scale}"
    )
    return expr(f"1 + ({numerator}) DIV ({total_col} + {settings.prior} * terms)")


def rank_distinctive_terms(profiles: TermProfiles, limit: int = 50) -> DataFrame:
    """Rank the terms overrepresented in each ``source`` relative to its ``lang`` as a whole.

    Returns the top ``limit`` terms by ``excess`` weight, with ``rank`` starting at 1. Ties are
    broken by term in ascending UTF-8 order.
    """
    counts, groups, settings = profiles
    excess = _smoothed_weight("count", "total", settings) - _smoothed_weight(
        "lang_count", "lang_total", settings
    )
    with_totals = lookup_join(counts, groups, _GROUP_KEY, salt_by=["term"])
    overrepresented = with_totals.select(
        *_GROUP_KEY, "term", excess.alias("excess")
    ).where("excess > 0")
    return top_k(overrepresented, _GROUP_KEY, [desc("excess"), "term"], limit, "rank")


def _compute_leaf_weights(
    leaves: np.ndarray, group: dict, settings: DivergenceConfig
) -> list[int]:
    """Return each count's weight in a group, using Python ints as products may exceed 64 bits."""
    divisor = group["total"] + settings.prior * group["terms"]
    return [
        (
            0
            if count == PADDING
            else 1 + settings.scale * (count + settings.prior) // divisor
        )
        for count in leaves.tolist()
    ]


def _compute_tile_distances(cells: pa.Table, settings: DivergenceConfig) -> pa.Table:
    """Compute one segment's partial distances between two tiles of sources, or within one tile."""
    groups = cells.drop_columns("counts").to_pylist()
    first_term = groups[0]["segment"] * settings.segment_terms
    num_terms = min(settings.segment_terms, groups[0]["terms"] - first_term)
    count_lists = cells["counts"].combine_chunks()
    term_ids, counts = (field.to_numpy() for field in count_lists.flatten().flatten())
    matrix = np.zeros((len(groups), num_terms), np.int64)
    matrix[count_lists.value_parent_indices().to_numpy(), term_ids - first_term] = (
        counts
    )

    forest = SegmentForest(matrix)
    weights = np.array(
        [_compute_leaf_weights(forest.leaves, group, settings) for group in groups]
    )
    rows = [
        left | {"other": right["source"], "distance": forest.distance(i, j, weights)}
        for (i, left), (j, right) in combinations(enumerate(groups), 2)
        if sorted([left["tile"], right["tile"]]) == left["tiles"]
    ]
    return pa.Table.from_pylist(rows, _DISTANCES_SCHEMA)


def _build_segments(profiles: TermProfiles) -> DataFrame:
    """Return each group's ``counts`` per ``segment`` of its language's term ids, null if empty."""
    counts, groups, settings = profiles
    vocabulary = counts.select(*_TERM_KEY, "lang_count").distinct()
    ranked = with_rank(vocabulary, ["lang"], [desc("lang_count"), "term"], "rank")
    term_ids = ranked.selectExpr(*_TERM_KEY, "rank - 1 AS term_id")
    segment_counts = (
        shuffle_join(counts, term_ids, _TERM_KEY)
        .groupBy(*_GROUP_KEY, expr(f"term_id DIV {settings.segment_terms} AS segment"))
        .agg(collect_list(struct("term_id", "count")).alias("counts"))
    )
    lang_window = Window.partitionBy("lang")
    last_segment = expr(f"greatest(terms - 1, 0) DIV {settings.segment_terms}")
    tiled = (
        groups.withColumn(
            "number", row_number().over(lang_window.orderBy("source")) - 1
        )
        .withColumn("tile", expr(f"number DIV {settings.tile_sources}"))
        .withColumn("last_tile", F.max("tile").over(lang_window))
        .withColumn("segment", explode(sequence(lit(0), last_segment)))
    )
    return shuffle_join(tiled, segment_counts, [*_GROUP_KEY, "segment"], "left")


def compute_source_distances(profiles: TermProfiles) -> DataFrame:
    """Compute the ``distance`` from each ``source`` to every ``other`` source within a ``lang``.

    This is the L1 distance between term weights over the vocabulary, so it is at most about
    ``2 * scale``, and 0 if the vocabulary is empty. ``rank`` starts at 1 for the most distant
    source, with ties broken by name in ascending UTF-8 order. A language with a single source
    produces no rows.
    """
    settings = profiles.settings
    cell_key = ["lang", "segment", "tiles"]
    # Cells are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        profiles.groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    symmetric_pairs = "array((source, other), (other AS source, source AS other))"
    rank_window = Window.partitionBy(*_GROUP_KEY).orderBy(desc("distance"), "other")
    return (
        _build_segments(profiles)
        .withColumn("partner", expr("explode(sequence(0, last_tile))"))
        .withColumn("tiles", expr("sort_array(array(tile, partner))"))
        .repartition(num_partitions, *cell_key)
        .groupBy(*cell_key)
        .applyInArrow(
            lambda cells: _compute_tile_distances(cells, settings),
            from_arrow_schema(_DISTANCES_SCHEMA),
        )
        .selectExpr("lang", f"inline({symmetric_pairs})", "distance")
        .groupBy(*_GROUP_KEY, "other")
        .agg(F.sum("distance").alias("distance"))
        .withColumn("rank", row_number().over(rank_window))
    )
