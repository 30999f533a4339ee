"""Tests that FM-index search matches a brute-force scan and that benchmark text is fully removed."""

import hashlib
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import decontamination, queries
from spokecast.llm.decontamination import (
    DecontaminationConfig,
    find_contamination,
    remove_contamination,
)
from spokecast.llm.fm_index import FMIndex, build_suffix_array
from tests.builders import make_df, collect_sorted
from tests.compare import assert_matches_reference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fold_case,
    sort_rows,
    generate_text,
)

SYMBOLS = st.integers(1, 3)
LONG_ITEM = generate_text(3, 14)
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, " ".join(LONG_ITEM.split()[4:]).upper()),
    (9, "same ROW"),
    (9, "same ROW"),
    (2, "École"),
    (3, "w1 w2"),
    (None, "without an id"),
    (4, None),
    (5, "?!"),
    (6, "twice, over"),
    (7, "over another"),
]


def benchmark(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def reference_contamination(text, items):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(value))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        ngram_size = min(10, len(item))
        ngrams = [
            item[pos : pos + ngram_size] for pos in range(len(item) - ngram_size + 1)
        ]
        for pos in range(len(words)):
            if words[pos : pos + ngram_size] in ngrams:
                hit_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, max_size=12), st.integers(1, 30), st.lists(SYMBOLS, max_size=3)
)
def test_suffix_array_is_sorted_for_repetitive_input(period, repeats, tail):
    symbols = [*period * repeats, *tail, 0]
    expected = sorted(range(len(symbols)), key=lambda pos: symbols[pos:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, max_size=200),
    st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=4), min_size=1),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(symbols, patterns, sample_rate):
    padded = np.array([[0] * (4 - len(pattern)) + pattern for pattern in patterns])
    occurrences = FMIndex(np.array(symbols, int), 5, sample_rate).occurrences(padded)
    assert sorted(zip(*occurrences)) == [
        (pattern_index, pos)
        for pattern_index, pattern in enumerate(patterns)
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]


def test_sample_data_matches_reference(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_reference(result_df, "benchmark_contamination", sample_dir)


@pytest.mark.parametrize(
    "sizes",
    [
        DecontaminationConfig(),
        DecontaminationConfig(shard_bytes=1, benchmark_block_bytes=250),
    ],
)
def test_edge_cases_match_reference_across_shard_and_block_sizes(spark, sizes):
    rows = [
        *EDGE_CASE_TEXTS,
        (20, f"é {LONG_ITEM}; {LONG_ITEM} x"),
        (21, LONG_ITEM.rsplit(" ", 5)[0]),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS), sizes, into="found"
    )
    assert collect_sorted(
        result_df, "doc_id", "found.n_words", "found.n_hit", "found.item_ids"
    ) == sort_rows(
        (doc_id, *reference_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in rows
    )


def test_report_counts_and_hashes_item_ids_in_lexicographic_order(spark, tmp_path):
    rows = [*EDGE_CASE_TEXTS, (20, f"École {LONG_ITEM}")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, BENCHMARK_ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    reference_rows = [
        (doc_id, *reference_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in rows
    ]
    assert reference_rows[-1][-1] == ["10", "2", "9"]
    assert collect_sorted(
        queries.benchmark_contamination(spark, str(tmp_path))
    ) == sort_rows(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_rows
    )


def make_single_block_benchmark(items):
    table = pa.table({"item_id": list(map(str, range(len(items)))), "text": items})
    return decontamination._BenchmarkBlocks(
        decontamination._BenchmarkNgrams.of(table, 10), []
    )


@pytest.mark.parametrize("own_starts", [1, 20])
def test_peak_memory_is_bounded_by_result_size_when_items_share_a_passage(own_starts):
    passage = generate_text(0, 30).split()
    blocks = make_single_block_benchmark(
        [" ".join([*passage[n % own_starts :], f"q{n}"]) for n in range(2000)]
    )
    texts = pa.array([f"text {n}: {' '.join(passage)}" for n in range(1000)])
    tracemalloc.start()
    try:
        decontamination._decontaminate_shard(blocks, texts)
        _, removal_peak_bytes = tracemalloc.get_traced_memory()
        item_ids = decontamination._search_shard(blocks, texts, list_items=True).field(
            "item_ids"
        )
        _, search_peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert item_ids.value_lengths().unique().to_pylist() == [2000]
    assert item_ids[500].as_py() == sorted(map(str, range(2000)))
    assert search_peak_bytes < 3 * item_ids.nbytes
    assert removal_peak_bytes < item_ids.nbytes / 3


def test_shard_index_is_reused_across_blocks(tmp_path, monkeypatch):
    with (tmp_path / "block").open("wb") as block_file:
        make_single_block_benchmark(["c d", "e"]).first.write(block_file)
    blocks = make_single_block_benchmark(["a b"])._replace(
        others=[(tmp_path / "block").as_uri()]
    )
    index_builds = []
    monkeypatch.setattr(
        decontamination,
        "FMIndex",
        lambda *args: index_builds.append(args) or FMIndex(*args),
    )
    result = decontamination._search_shard(
        blocks, pa.array(["a b c d x e"]), list_items=True
    )
    assert (result[0]["n_hit"].as_py(), result[0]["item_ids"].as_py()) == (
        5,
        ["0", "1"],
    )
    assert len(index_builds) == 1


def test_merges_overlapping_and_adjacent_matches_into_one_span(spark):
    docs = documents(spark, [(1, "é a b c, a b x a b"), (2, "a b")]).coalesce(1)
    result_df = find_contamination(docs, benchmark(spark, [(1, "a b"), (2, "b c")]))
    assert collect_sorted(result_df, "doc_id", "contamination.spans") == [
        (1, [(1, 6, 3, 13), (7, 9, 16, 19)]),
        (2, [(0, 2, 0, 3)]),
    ]


@pytest.mark.parametrize(
    "sizes", [DecontaminationConfig(), DecontaminationConfig(benchmark_block_bytes=150)]
)
def test_removes_contaminated_passages_and_preserves_clean_rows(spark, sizes):
    rows = [
        (1, f"Çà, {LONG_ITEM.upper()}. Et là same-row"),
        (2, f"({LONG_ITEM})"),
        (3, f"same {LONG_ITEM} row, which the cut would join"),
        (3, f"w1 {LONG_ITEM} w2, likewise"),
        (4, "Nothing  to\ncut"),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows)
    cleaned_df = remove_contamination(docs, benchmark(spark, BENCHMARK_ITEMS), sizes)
    assert cleaned_df.columns == docs.columns
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (1, "Çà, . Et là "),
        *rows[4:],
    ]


def test_handles_empty_tables(spark, odd_docs, no_docs):
    assert remove_contamination(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_TEXTS
    )
    assert (
        find_contamination(no_docs, benchmark(spark, BENCHMARK_ITEMS)).collect() == []
    )
