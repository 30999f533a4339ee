"""Tests that sequence packing places every token exactly once and fills sequences optimally."""

import itertools
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokecast.llm import queries
from spokecast.llm.packing import (
    PackingConfig,
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
)
from spokecast.llm.tokenization import TextEncoder, get_vocabulary_path
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows


@pytest.fixture(scope="module")
def path():
    return get_vocabulary_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_vocabulary_path(request.param)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def sequence_lengths(pieces):
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force_optimum(counts_by_length, capacity):
    selected = solve_subset_sum(counts_by_length.items(), capacity)
    combinations = itertools.product(
        *(range(count + 1) for count in counts_by_length.values())
    )
    totals = (np.dot(counts, list(counts_by_length)) for counts in combinations)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(counts_by_length)


FRAGMENTS = [*"aJÉÿİΣß你1'.,! \n ̌\x1c", "'s", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(texts, "string"))
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in encoded]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_sample_data_is_fully_packed_with_little_padding(spark, sample_dir, ids_of):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids, n_packed = np.array(ids_of(text), "<u4"), 0
        for piece in pieces_by_doc[doc_id]:
            assert (piece.start, piece.doc_tokens) == (n_packed, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                ids[n_packed : n_packed + piece.length]
            )
            n_packed += piece.length
        assert n_packed == len(ids)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048
    assert np.mean(lengths) > 0.995 * 2048


def test_edge_cases_preserve_all_tokens_with_small_pool(odd_docs, path, ids_of):
    pieces = pack_documents(
        odd_docs, path, PackingConfig(capacity=512, pool_tokens=1)
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_TEXTS]
    assert packed_tokens == Counter(
        (n, len(ids), *entry) for n, ids in encoded for entry in enumerate(ids)
    )
    assert max(sequence_lengths(pieces)) == 512


@pytest.mark.parametrize(
    ("lengths", "max_slack", "sequences", "piece_count"),
    [
        # Greedily taking the longest piece that fits would need three sequences.
        ([5, 4, 3, 3, 3, 2], 10, [10, 10], 6),
        ([6] * 5, 10, [6] * 5, 5),
        ([6] * 5, 0, [10] * 3, 7),
    ],
)
def test_splits_documents_only_when_max_slack_is_exceeded(
    spark, path, lengths, max_slack, sequences, piece_count
):
    docs = documents(
        spark, enumerate("a " * (length - 1) for length in lengths)
    ).coalesce(1)
    pieces = pack_documents(
        docs, path, PackingConfig(capacity=10, max_slack=max_slack)
    ).collect()
    assert (sequence_lengths(pieces), len(pieces)) == (sequences, piece_count)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [255, 9])]
    rows = [
        (n, offset, len(ids), np.array(ids, "<u4").tobytes())
        for n, offset, ids in pieces
    ]
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    actual = collect_sorted(
        assemble_sequences(make_df(spark, rows, schema), 5, pad_id=3), "offsets", "ids"
    )
    assert [
        (offsets, np.frombuffer(ids, "<u4").tolist()) for offsets, ids in actual
    ] == [
        ([0], [255, 9]),
        ([0, 2], [5, 6, 7, 3, 3]),
    ]


def test_assembly_ignores_duplicate_pieces_and_pieces_with_nulls(spark):
    piece = (0, 0, 1, b"\7\0\0\0")
    pieces_with_nulls = [(*piece[:i], None, *piece[i + 1 :]) for i in range(4)]
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    pieces_df = make_df(spark, [piece, piece, *pieces_with_nulls], schema).selectExpr(
        "*", "9 AS offsets"
    )
    assert collect_sorted(assemble_sequences(pieces_df)) == [(0, 1, [0], piece[-1])]


def test_empty_input_produces_no_pieces_or_sequences(no_docs, path):
    pieces_df = pack_documents(no_docs, path)
    assert pieces_df.count() == assemble_sequences(pieces_df).count() == 0
