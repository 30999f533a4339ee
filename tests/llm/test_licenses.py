"""Tests that vote-based license matching agrees with a brute-force scan and edit distance.

The edited notices are synthetic test data.
"""

import random
import re

import pytest

from spokecast.llm import licenses, queries
from spokecast.llm.license_texts import (
    COMMON_LICENSE_NAMES,
    LICENSE_NOTICES,
    OTHER_LICENSE_NAMES,
)
from spokecast.llm.licenses import LicenseMatchConfig, find_licenses
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fold_case,
    sort_rows,
    generate_text,
    read_table_rows,
)

TEMPLATES_SCHEMA = "label string, kind string, text string, min_similarity double"


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text))


def find_phrase_positions(words, names):
    phrases = {label: split_license_words(name) for label, name in names.items()}
    return [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases.items()
        if words[pos] == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]


def reference_labels(doc_id, text):
    """Return the expected report row for a text that contains no license notice."""
    words = split_license_words(text)
    common = find_phrase_positions(words, COMMON_LICENSE_NAMES)
    others = find_phrase_positions(words, OTHER_LICENSE_NAMES)
    starts = [pos for pos, _ in common]
    labels = (
        ",".join(sorted({label for _, label in matches}))
        for matches in (common, common + others)
    )
    span = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(common), *span, *labels, float(bool(common + others))


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def collect_notices(result_df):
    return {
        doc_id: [match for match in matches if match.kind == "notice"]
        for doc_id, matches in result_df.select("doc_id", "matches").collect()
    }


def test_sample_data_matches_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = sort_rows(reference_labels(*row) for row in rows)
    assert collect_sorted(queries.license_labels(spark, sample_dir)) == expected
    assert {"gpl", "cc-by-nc"} <= {row[6] for row in expected}


def test_edge_cases_match_reference(either_spark, tmp_path):
    rows = [
        *EDGE_CASE_TEXTS,
        (20, "MIT"),
        (21, "mit-LICENSE"),
        (21, "mit-LICENSE"),
        (21, "Apache\nLicense, general public"),
        (None, "GNU Lesser General Public License; MIT license mit license"),
        (22, "MİT license, émit license, mit licenses, É MIT LICENSE"),
        (23, "mit license " * 3000),
    ]
    documents(either_spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_labels(either_spark, str(tmp_path))
    assert collect_sorted(result_df) == sort_rows(
        reference_labels(*row) for row in rows
    )


def test_exact_notice_match_outranks_similar_templates(spark):
    labels = list(LICENSE_NOTICES)
    rows = [
        (n, f"{generate_text(n, n)} {LICENSE_NOTICES[label]} {generate_text(n, n)}")
        for n, label in enumerate(labels)
    ]
    notices = collect_notices(find_licenses(documents(spark, rows)))
    assert notices == {
        n: [
            (
                n,
                n + len(split_license_words(LICENSE_NOTICES[label])),
                label,
                "notice",
                1,
            )
        ]
        for n, label in enumerate(labels)
    }


def test_edited_notice_similarity_matches_edit_distance(either_spark):
    rng = random.Random(0)
    template = generate_text(99, 100).replace("w", "t").split()
    cases = {}
    for edits in range(40):
        edited = list(template)
        for _ in range(edits):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = ["new"] * rng.randrange(2)
        prefix = generate_text(edits, edits % 4 * 10).split()
        suffix = generate_text(edits, edits % 3 * 10).split()
        cases[edits] = prefix + edited + suffix, edit_distance(edited, template)
    docs = documents(
        either_spark, [(n, " ".join(words)) for n, (words, _) in cases.items()]
    )
    templates_df = make_df(
        either_spark, [("own", "notice", " ".join(template), 0.85)], TEMPLATES_SCHEMA
    )

    notices = collect_notices(find_licenses(docs, templates_df))
    assert {n for n in notices if notices[n]} == {
        n for n, (_, edits) in cases.items() if edits <= 15
    }
    assert 15 < sum(map(len, notices.values())) < 30
    for doc_id, matches in notices.items():
        for first_word, end_word, _, _, similarity in matches:
            edits = edit_distance(cases[doc_id][0][first_word:end_word], template)
            assert similarity == pytest.approx(1 - edits / 100)


def test_verification_rejects_reordered_text_and_fully_penalizes_long_insertions(spark):
    words = [f"t{n}" for n in range(100)]
    swapped = [words[n + 10 if n % 20 < 10 else n - 10] for n in range(100)]
    texts = [
        swapped,
        [*words[:50], *["new"] * 20, *words[50:]],
        words * 2,
        words[15:],
        words[:79],
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    templates_df = make_df(
        spark, [("own", "notice", " ".join(words), 0.8)], TEMPLATES_SCHEMA
    )
    notices = collect_notices(
        find_licenses(docs, templates_df, LicenseMatchConfig(context_words=2))
    )
    assert [
        [(*match[:2], match.similarity) for match in notices[n]] for n in range(5)
    ] == [
        [],
        [(0, 120, pytest.approx(0.8))],
        [(0, 100, 1), (100, 200, 1)],
        [(0, 85, pytest.approx(0.85))],
        [],
    ]


def test_overlap_suppression_matches_pairwise_comparison(spark):
    rng, matches = random.Random(0), set()
    while len(matches) < 600:
        start, length = rng.randrange(20_000), rng.choice([1, 2, 3, 30, 127, 128, 400])
        matches.add(
            (start, start + length, "own", "notice", rng.choice([0.8, 0.9, 1.0]))
        )

    def is_suppressed(start, end, label, kind, similarity):
        return any(
            other[4] > similarity
            and 2 * (min(end, other[1]) - max(start, other[0])) > end - start
            for other in matches
        )

    expected = sorted(match for match in matches if not is_suppressed(*match))
    schema = "row int, first_word long, end_word long, label string, kind string, similarity double"
    verified_df = make_df(
        spark, [(0, *match) for match in [*matches, *matches]], schema
    )
    assert collect_sorted(licenses._select_best_matches(verified_df)) == [(0, expected)]
    assert 200 < len(expected) < 400


def test_handles_edge_case_templates_and_empty_tables(spark, no_docs):
    invalid_templates = [
        (None, "k", "one", 1.0),
        ("x", "k", None, 1.0),
        ("y", "k", "...", 0.5),
    ]
    templates_df = make_df(
        spark, [*invalid_templates, *[("z", None, "ONE", None)] * 2], TEMPLATES_SCHEMA
    )
    docs = documents(spark, [(1, "one, one")])
    assert collect_sorted(find_licenses(docs, templates_df)) == [
        (1, 2, [(0, 1, "z", None, 1), (1, 2, "z", None, 1)])
    ]
    assert collect_sorted(find_licenses(docs, templates_df.limit(0))) == [(1, 2, [])]
    assert find_licenses(no_docs).collect() == []


def test_scans_text_once_without_python_udfs_or_shuffle(spark, sample_dir, monkeypatch):
    def get_executed_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    plans = []
    original_stage = licenses.stage_as_table
    monkeypatch.setattr(
        licenses,
        "stage_as_table",
        lambda df: plans.append(get_executed_plan(df)) or original_stage(df),
    )
    downstream_plan, (scan_plan,) = (
        get_executed_plan(queries.license_labels(spark, sample_dir)),
        plans,
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", scan_plan + downstream_plan
    )
    assert "hashpartitioning" not in scan_plan
    assert "text:string" not in downstream_plan
