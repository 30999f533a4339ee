"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

Texts are read once, and only ids and 64-bit fingerprints are shuffled. Identical fingerprints are
deduplicated before the search. Two fingerprints within the Hamming radius match on at least one of
``radius + 1`` disjoint bit bands, so they share a bucket for that band. Oversized buckets are split
recursively on their remaining bits by the same rule, which bounds bucket size without losing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    spark_partition_id,
)
from xxhash import xxh64_intdigest

from spokecast.llm.bit_slices import find_component_roots
from spokecast.llm.texts import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    is_run_start,
    split_words,
    text_udf,
)
from spokecast.operators.components import connected_components
from spokecast.operators.joins import (
    get_max_group_size,
    lookup_join,
    bloom_anti_join,
    unique_column_name,
)
from spokecast.operators.staging import (
    get_staged_size,
    stage,
    stage_as_table,
    stage_with_metrics,
)

_BUCKET_KEY = ["mask", "prefix"]
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: shingle size (``shingle_words``) and maximum Hamming distance (``radius``).

    ``bucket_limit`` is the maximum number of fingerprints compared in one bucket. It affects the
    query plan but never the result.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    bucket_limit: int = 1 << 14


def _fingerprint_block(settings: SimHashConfig, texts: pa.Array) -> pa.Array:
    words = split_words(texts, lower=True)
    normalized = b" ".join(words.data.split())
    seed = settings.seed
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(
        word_counts - settings.shingle_words + 1, word_counts > 0
    )
    text_ids = lengths_to_run_ids(shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + settings.shingle_words, words.bounds[1:][text_ids]
    )
    spans = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], seed) for start, end in spans], "<u8"
    )

    # Build a histogram per text and hash byte, then convert it to counts for that byte's 8 bits.
    bit_counts = np.hstack(
        [
            np.bincount(
                text_ids * 256 + byte_values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def fingerprint(
    text: Column | str, settings: SimHashConfig = SimHashConfig()
) -> Column:
    """Return the 64-bit SimHash of a text as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. ASCII letters are
    lowercased, words are split on whitespace, and every occurrence of a shingle counts. Text
    shorter than a shingle is treated as a single shingle. Null or blank text returns 0.
    """
    return text_udf(partial(_fingerprint_block, settings), "long")(text)


def _split_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to ``radius + 1`` sub-buckets, one per band of its unmasked bits."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        masks, mask_indices = np.unique(batch["mask"].to_numpy(), return_inverse=True)
        unmasked_bits = [
            [1 << bit for bit in range(64) if not mask >> bit & 1]
            for mask in masks.tolist()
        ]
        for band in range(radius + 1):
            band_masks = np.array(
                [sum(bits[band :: radius + 1]) for bits in unmasked_bits], np.uint64
            )
            child_masks = (masks | band_masks.view(np.int64))[mask_indices]
            columns = [child_masks, child_masks & fingerprints, fingerprints]
            yield pa.record_batch(columns, [*_BUCKET_KEY, "fingerprint"])


def _build_bounded_buckets(
    fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Assign distinct fingerprints to size-bounded buckets so that every close pair shares one."""
    # A bucket above this limit has more unmasked bits than the radius, so a split makes progress.
    limit = max(settings.bucket_limit, 2**settings.radius)
    split_fn = partial(_split_buckets, radius=settings.radius)
    pending = fingerprints.selectExpr("0L AS mask", "fingerprint")
    completed = []
    while True:
        entries = pending.mapInArrow(
            split_fn, "mask long, prefix long, fingerprint long"
        )
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = stage(bucket_sizes.filter(col("count") > limit).drop("count"))
        if not get_staged_size(oversized).rows:
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(
            lookup_join(entries, oversized, _BUCKET_KEY, "left_anti", ["fingerprint"])
        )
        pending = stage_as_table(
            lookup_join(entries, oversized, _BUCKET_KEY, "left_semi", ["fingerprint"])
        )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted entries into (mask, prefix, fingerprint) arrays without splitting a bucket."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.flatnonzero(is_run_start(*buffer[:2])).max(initial=0)
        if last_bucket_start:
            yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for masks, prefixes, fingerprints in _iter_complete_buckets(batches):
        bounds = np.append(
            np.flatnonzero(is_run_start(masks, prefixes)), len(fingerprints)
        )
        bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
        roots = fingerprints[
            find_component_roots(fingerprints.view(np.uint64), bucket_ends, radius)
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            [fingerprints[is_non_root], roots[is_non_root]], ["fingerprint", "leader"]
        )


def _find_duplicate_components(
    fingerprints: DataFrame, row_key: Column, settings: SimHashConfig
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to its minimum ``row_key``, named ``first``."""
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(row_key).alias("first"), count("*").alias("rows")
        )
    )
    edges = (
        _build_bounded_buckets(distinct_fingerprints, settings)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY, "fingerprint")
        .mapInArrow(
            partial(_build_bucket_edges, radius=settings.radius),
            "fingerprint long, leader long",
        )
    )
    components = connected_components(edges, "fingerprint", "leader")
    roots = components.union(components.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = (
        lookup_join(distinct_fingerprints, roots, "fingerprint", "left")
        .filter("root IS NOT NULL OR rows > 1")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    min_keys = duplicates.groupBy("root").agg(F.min("first").alias("first"))
    members = duplicates.select("fingerprint", "root")
    return lookup_join(members, min_keys, "root", salt_by=["fingerprint"]).drop("root")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the minimum id in the row's connected component, including its own. Null and
    blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    Null ids are ignored when taking the minimum, so ``component_id`` is null only if every id in
    the group is null. Long texts are never truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", settings).alias("fingerprint"))
    )
    components = _find_duplicate_components(fingerprints, col("doc_id"), settings)
    return lookup_join(
        fingerprints, components, "fingerprint", "left", ["doc_id"]
    ).select("doc_id", "fingerprint", coalesce("first", "doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the minimum ``doc_id``, preserving all columns.

    Null ids sort last, and ties on id are broken by a hash of the text. Among rows with the same id
    and text, an arbitrary one is kept. Null texts, long texts and empty input are handled as in
    ``find_near_duplicate_groups``.
    """
    key_col = unique_column_name("row", docs)
    partition_col = unique_column_name("origin", docs)
    row_key = expr(
        "struct(doc_id IS NULL AS no_id, doc_id, xxhash64(text) AS text_hash)"
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    fingerprints = stage(
        keyed_docs.select(key_col, fingerprint("text", settings).alias("fingerprint"))
    )
    components = _find_duplicate_components(fingerprints, col(key_col), settings)
    duplicate_keys, metrics = stage_with_metrics(
        lookup_join(fingerprints, components, "fingerprint", salt_by=[key_col])
        .groupBy(key_col, (col(key_col) == col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        repeated=count_if("stays"),
        most_repeats=F.max("count"),
    )
    # Exact duplicates differ only in their input partition, so use the partition id as the salt.
    keyed_docs = keyed_docs.withColumn(partition_col, spark_partition_id())
    salt_by = []
    if (metrics["most_repeats"] or 0) > get_max_group_size(docs.sparkSession):
        salt_by.append(partition_col)
    deduplicated = bloom_anti_join(keyed_docs, duplicate_keys, key_col, salt_by)
    if metrics["repeated"]:
        exact_duplicates = lookup_join(
            keyed_docs, duplicate_keys.filter("stays"), key_col, "left_semi", salt_by
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, partition_col)
