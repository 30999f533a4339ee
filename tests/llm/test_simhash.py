"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force all-pairs reference."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spokecast.llm import queries
from spokecast.llm.bit_slices import find_close_pairs, find_component_roots
from spokecast.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spokecast.operators.joins import BROADCAST_BYTES_CONF
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fold_case,
    sort_rows,
    generate_text,
    read_table_rows,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(fold_case(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(bool(words), len(words) - 3))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_radius(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def reference_components(adjacency):
    roots = np.arange(len(adjacency))
    while (
        roots != (new_roots := np.where(adjacency, roots, len(roots)).min(axis=1))
    ).any():
        roots = new_roots
    return roots


def reference_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_components(within_hamming_radius(fingerprints, 4))
    ids = [doc_id for doc_id, _ in rows]
    return sort_rows(zip(ids, fingerprints, (ids[root] for root in roots)))


def collect_groups(docs, settings=SimHashConfig()):
    rows = find_near_duplicate_groups(docs, settings).collect()
    return sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows
    )


@pytest.fixture
def near_copies():
    """Return rows that each differ from the previous one by one word, so near-duplicates form chains."""
    rng = random.Random(5)
    words = generate_text(2, 500).split()
    rows = []
    for doc_id in rng.sample(range(1000), 150):
        words[rng.randrange(len(words))] = f"new{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    bit_flips = (
        np.packbits(rng.random((700, 64)) < 0.04, axis=1).view(np.uint64).ravel()
    )
    fingerprints = (
        rng.choice(np.array([0, 2**64 - 1, 0xABCDEF << 30], np.uint64), 700) ^ bit_flips
    )
    bucket_ends = np.repeat([1, 64, 129, 131, 700], [1, 63, 65, 2, 569])
    adjacency = within_hamming_radius(fingerprints, radius) & (
        bucket_ends[:, None] == bucket_ends
    )
    actual = np.hstack(
        [
            np.array(pairs)
            for pairs in find_close_pairs(fingerprints, bucket_ends, radius)
        ]
    )
    assert sorted(actual.T.tolist()) == np.argwhere(np.triu(adjacency, 1)).tolist()
    assert (
        find_component_roots(fingerprints, bucket_ends, radius)
        == reference_components(adjacency)
    ).all()


def test_sample_groups_match_reference(spark, sample_dir):
    expected = reference_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]


def test_splitting_oversized_buckets_preserves_groups(strained_spark, near_copies):
    expected = reference_groups(near_copies)
    assert 1 < len({row[2] for row in expected}) < len({row[1] for row in expected}) / 4
    assert (
        collect_groups(
            documents(strained_spark, near_copies), SimHashConfig(bucket_limit=1)
        )
        == expected
    )


def test_handles_edge_case_and_empty_input(odd_docs, no_docs):
    assert collect_groups(odd_docs) == reference_groups(EDGE_CASE_TEXTS)
    assert collect_groups(no_docs) == []


def test_keeps_one_row_per_group(spark, near_copies):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, "A TEXT without an id"), *near_copies[:20]]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    root_ids = {component for _, _, component in reference_groups(near_copies[:20])}
    expected = [None, -(2**63), 1, 4, 5, 6, 7, 8, 9, *root_ids]
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected
    )
    assert (
        deduped_df.filter("doc_id = 9").first().text == "another text under the same id"
    )


def test_removes_exact_duplicates(either_spark):
    docs = documents(
        either_spark, [(2, "again"), (2, "again"), (3, "again"), (4, "alone")]
    )
    assert collect_sorted(drop_near_duplicates(docs), "doc_id") == [(2,), (4,)]


def test_skewed_duplicates_use_salted_join(strained_spark):
    rows = [(1, "the same row over and over")] * 200 + [(2, "quite another text")]
    docs = documents(strained_spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert "_salt_" in deduped_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted(deduped_df) == collect_sorted(docs.distinct())


def test_duplicates_above_broadcast_threshold_use_bitmap_filter(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, 5000)
    docs = documents(
        session, [(doc_id, generate_text(doc_id % 50, 30)) for doc_id in range(200)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert "_bitmap" in deduped_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted(deduped_df) == collect_sorted(docs.filter("doc_id < 50"))
