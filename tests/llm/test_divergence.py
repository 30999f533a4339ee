"""Tests that distances from shared segment trees match a brute-force sum over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from spokecast.llm import queries, segment_trees
from spokecast.llm.divergence import (
    DivergenceConfig,
    TermProfiles,
    rank_distinctive_terms,
    profile_sources,
    compute_source_distances,
)
from spokecast.llm.segment_trees import SegmentForest
from tests.builders import make_df, collect_sorted
from tests.compare import assert_matches_reference
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, fold_case


def reference_weights(counts, terms):
    denominator = sum(counts[term] + 5 for term in terms)
    return {term: 1 + 10**9 * (counts[term] + 5) // denominator for term in terms}


def rank_items(group, scores):
    ranked = sorted(scores, key=lambda item: (-scores[item], item.encode()))
    return [
        (*group, item, scores[item], rank) for rank, item in enumerate(ranked, start=1)
    ]


def reference_reports(counts, vocab_by_lang, limit):
    """Return expected distances and distinctive terms from term counts per (lang, source)."""
    distances, terms = [], []
    for (lang, source), source_counts in counts.items():
        by_source = {
            group[1]: other_counts
            for group, other_counts in counts.items()
            if group[0] == lang
        }
        p, q = (
            reference_weights(c, vocab_by_lang[lang])
            for c in (source_counts, sum(by_source.values(), Counter()))
        )
        l1_distances = {
            other_source: sum(
                abs(p[term] - w)
                for term, w in reference_weights(
                    other_counts, vocab_by_lang[lang]
                ).items()
            )
            for other_source, other_counts in by_source.items()
            if other_source != source
        }
        excess_weights = {
            term: p[term] - q[term]
            for term in p
            if source_counts[term] and p[term] > q[term]
        }
        distances += rank_items((lang, source), l1_distances)
        terms += rank_items((lang, source), excess_weights)[:limit]
    return sorted(distances), sorted(terms)


def reference_counts(rows, min_documents):
    counts = defaultdict(Counter)
    doc_freqs_by_lang = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold_case(text))
        counts[lang or "", source or ""].update(terms)
        doc_freqs_by_lang[lang or ""].update(set(terms))
    return counts, {
        lang: [term for term in doc_freqs if doc_freqs[term] >= min_documents]
        for lang, doc_freqs in doc_freqs_by_lang.items()
    }


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64, st.tuples(st.just(3), st.integers(0, 70)), elements=st.integers(0, 3)
    )
)
def test_tree_distance_equals_l1_distance(counts):
    forest = SegmentForest(counts)
    factors = np.array([[3], [7], [3]])
    weights = np.where(forest.leaves < 0, 0, factors * forest.leaves + 1)
    for first, second in [(0, 1), (2, 0), (1, 1)]:
        expected = np.abs(
            factors[first] * counts[first] - factors[second] * counts[second]
        ).sum()
        assert forest.distance(first, second, weights) == expected


def test_identical_subtrees_are_stored_and_evaluated_once(monkeypatch):
    counts = np.zeros((50, 1 << 14), np.int64)
    counts[0, 9] = 1
    forest = SegmentForest(counts)
    assert forest.nodes == 2 * 15

    visit_counts = []
    original_intern = segment_trees._intern
    monkeypatch.setattr(
        segment_trees,
        "_intern",
        lambda k: visit_counts.append(k.size) or original_intern(k),
    )
    assert (
        forest.distance(0, 1, np.array([forest.leaves + 1, 0 * forest.leaves]))
        == (1 << 14) + 1
    )
    assert max(visit_counts) == 4


def test_sample_data_matches_reference(spark, sample_dir):
    result_df = queries.source_divergence(spark, sample_dir)
    assert_matches_reference(result_df, "source_divergence", sample_dir)


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 900, "segment_terms": 5, "tile_sources": 2}]
)
def test_edge_cases_match_reference_across_size_settings(either_spark, sizes):
    rng = random.Random(0)
    words = "a B c9d é É z_y ﬁ \U0001f6b2 the of rare same row".split()
    sources = [None, "", "hot", "hot", "hot", "ﬁ", "\U0001f6b2", "b", "c"]
    rows = [(*row, None, rng.choice(sources)) for row in EDGE_CASE_TEXTS]
    for doc_id in range(120):
        text = " ".join(
            rng.choices(words, range(len(words), 0, -1), k=rng.randrange(9))
        )
        rows.append((doc_id, text, rng.choice([None, "", "en"]), rng.choice(sources)))
    rows += [
        (1, "123", "en", "no terms"),
        (1, None, "en", "none either"),
        (1, "a", "alone", "s"),
    ]
    rows += [(1, "unkept", "few", "x"), (1, None, "few", "y")]

    profiles = profile_sources(
        documents(either_spark, rows), DivergenceConfig(min_documents=3, **sizes)
    )
    expected_distances, expected_terms = reference_reports(
        *reference_counts(rows, 3), limit=4
    )
    assert collect_sorted(compute_source_distances(profiles)) == expected_distances
    assert collect_sorted(rank_distinctive_terms(profiles, 4)) == expected_terms
    assert ("few", "x", "y", 0, 1) in expected_distances


def test_products_exceeding_64_bits_are_exact(spark):
    counts = {
        ("en", "x"): Counter(a=3 * 10**17, b=10**17 - 1),
        ("en", "y"): Counter(b=7**20),
    }
    lang_counts = sum(counts.values(), Counter())
    term_rows = [
        (*key, term, freqs[term], lang_counts[term])
        for key, freqs in counts.items()
        for term in freqs
    ]
    group_rows = [
        (*group, freqs.total(), lang_counts.total(), 2)
        for group, freqs in counts.items()
    ]
    profiles = TermProfiles(
        make_df(
            spark,
            term_rows,
            "lang string, source string, term string, count long, lang_count long",
        ),
        make_df(
            spark,
            group_rows,
            "lang string, source string, total long, lang_total long, terms long",
        ),
        DivergenceConfig(),
    )
    actual = collect_sorted(compute_source_distances(profiles)), collect_sorted(
        rank_distinctive_terms(profiles)
    )
    assert actual == reference_reports(counts, {"en": ["a", "b"]}, 50)


def test_handles_empty_table(no_docs):
    profiles = profile_sources(no_docs)
    assert (
        compute_source_distances(profiles).collect()
        == rank_distinctive_terms(profiles).collect()
        == []
    )
