"""Tests that each pipeline stage removes its injected defects and preserves clean documents."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spokecast.operators.staging import stage_as_table
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, read_table_rows


@pytest.fixture
def clean_texts(sample_dir):
    """Return distinct, high-quality texts that do not overlap with the benchmark."""
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    high_quality_ids = {doc_id for doc_id, label in labels if label}
    item_words = [
        text.split() for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    ngrams = {
        " ".join(words[pos : pos + 4])
        for words in item_words
        for pos in range(len(words) - 4)
    }
    texts_by_prefix = {
        text[:10]: text
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
        and 2000 < len(text) < 4000
        and not any(ngram in text for ngram in ngrams)
    }
    return list(texts_by_prefix.values())[:5]


def test_each_stage_removes_its_injected_defects(spark, sample_dir, clean_texts):
    (benchmark_text,), *_ = read_table_rows(sample_dir, "benchmark", "text")
    first, second, third, fourth, fifth = clean_texts
    # These defects are synthetic, injected for this test.
    rows = [
        (1, first),
        (2, second),
        (None, fifth),
        (3, "too short"),
        (4, "word " * 200),
        (5, third.replace(" ", "### ")),
        (6, first),
        (7, f"{second} the"),
        (8, f"{fourth}\n{benchmark_text}"),
    ]
    docs, retained_ids_by_stage = documents(spark, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_as_table(stage(spark, docs, sample_dir))
        assert docs.columns == columns
        retained_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted(docs, "doc_id")
        ]
    assert retained_ids_by_stage == {
        "quality_rules": [None, 1, 2, 5, 6, 7, 8],
        "quality_classifier": [None, 1, 2, 6, 7, 8],
        "simhash_near_dedup": [None, 1, 2, 8],
        "benchmark_decontamination": [None, 1, 2, 8],
    }
    expected_texts = [fifth, first, second, f"{fourth}\n."]
    assert [row[1:] for row in collect_sorted(docs, "doc_id", "text", "n_chars")] == [
        (text, len(text)) for text in expected_texts
    ]
    pieces_df = corpus_pipeline.pack(spark, docs, sample_dir)
    assert collect_sorted(pieces_df.filter("start = 0"), "doc_id") == collect_sorted(
        docs, "doc_id"
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_tables(
    spark, sample_dir, tmp_path, clean_texts, is_empty
):
    rows = [] if is_empty else [*EDGE_CASE_TEXTS, *[(-5, clean_texts[0])] * 2]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sample_dir}/{name}")[:0], tmp_path / name)
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    assert collect_sorted(packed_df, "doc_id") == ([] if is_empty else [(-5,), (7,)])


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [7]),
        ("quality_classifier", [doc_id for doc_id, _ in EDGE_CASE_TEXTS]),
        ("simhash_near_dedup", [None, -(2**63), 1, 4, 5, 6, 7, 8, 9]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in EDGE_CASE_TEXTS]),
        ("packing", [doc_id for doc_id, _ in EDGE_CASE_TEXTS]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    strained_spark, sample_dir, tmp_path, name, kept_ids
):
    for table in ("documents.parquet", "benchmark.parquet"):
        (tmp_path / table).symlink_to(f"{sample_dir}/{table}")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(strained_spark, EDGE_CASE_TEXTS)
    result_df = stage(strained_spark, docs, str(tmp_path))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert set(collect_sorted(result_df)) <= set(collect_sorted(docs))
    assert collect_sorted(result_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in kept_ids
    )
    assert (
        stage(strained_spark, documents(strained_spark, []), str(tmp_path)).collect()
        == []
    )
