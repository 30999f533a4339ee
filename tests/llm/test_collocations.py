"""Tests that indexed phrase counts match a brute-force count for any shard and bucket sizes."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import collocations, queries
from spokecast.llm.bidirectional_index import (
    BOUNDARY_SYMBOL,
    LEFT,
    RIGHT,
    BidirectionalIndex,
)
from spokecast.llm.collocations import (
    PhraseMiningConfig,
    mine_frequent_phrases,
    score_collocations,
)
from spokecast.llm.hash_filter import HashFilter
from tests.builders import make_df, collect_sorted
from tests.compare import assert_matches_reference
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, fold_case, generate_text


def sliding_windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def reference_scores(rows, min_count):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", fold_case(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[lang] += len(words)
            counts.update(
                (lang, ngram)
                for length in range(1, 5)
                for ngram in sliding_windows(words, length)
            )
    candidates = {
        key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1
    }
    max_superphrase_counts = Counter()
    for (lang, phrase), count in candidates.items():
        for subphrase in (
            ngram
            for length in range(2, len(phrase))
            for ngram in sliding_windows(phrase, length)
        ):
            max_superphrase_counts[lang, subphrase] = max(
                max_superphrase_counts[lang, subphrase], count
            )
    for (lang, phrase), count in candidates.items():
        split_points = range(1, len(phrase))
        split_counts = [
            (counts[lang, phrase[:i]], counts[lang, phrase[i:]]) for i in split_points
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        score = 2_000_000 * count // sum(weakest_split)
        is_fragment = 100 * max_superphrase_counts[lang, phrase] >= 80 * count
        yield lang, " ".join(phrase), count, *weakest_split, totals[
            lang
        ], score, is_fragment


SCORE_COLUMNS = (
    "lang phrase count first_count rest_count lang_words score is_fragment".split()
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(BOUNDARY_SYMBOL, BOUNDARY_SYMBOL + 3)),
    st.lists(st.sampled_from([LEFT, RIGHT])),
)
def test_extending_in_any_direction_enumerates_each_phrase_once(symbols, sides):
    index = BidirectionalIndex(np.array(symbols, np.int32))
    level = index.empty_phrase()
    for length, side in enumerate(sides, start=1):
        level = index.extend(level, side)
        expected = Counter(
            ngram
            for ngram in sliding_windows(symbols, length)
            if BOUNDARY_SYMBOL not in ngram
        )
        assert sorted(zip(map(tuple, level.symbols), level.counts)) == sorted(
            expected.items()
        )


def test_sample_matches_reference(spark, sample_dir):
    result = queries.top_collocations(spark, sample_dir)
    assert_matches_reference(result, "top_collocations", sample_dir)


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"shard_bytes": 700, "bucket_bytes": 9000},
        {"shard_bytes": 3000, "bucket_bytes": 9000, "max_fan_out": 3},
    ],
)
def test_edge_cases_match_reference_for_any_shard_and_bucket_size(either_spark, sizes):
    rng = random.Random(0)
    tokens = ["a", "B", "É", "new york city hall", "it's", "x\xa0y", "?!", *"\0.,\t\v"]
    rows = [(*row, None) for row in EDGE_CASE_TEXTS] + [
        (1, "la " * 50, "und"),
        (1, "...", "wordless"),
    ]
    for doc_id in range(200):
        text = " ".join(rng.choices(tokens, k=rng.randrange(20)))
        rows.append((doc_id, text, rng.choice([None, "", "en"])))
    phrases = mine_frequent_phrases(
        documents(either_spark, rows), PhraseMiningConfig(min_count=3, **sizes)
    )
    assert collect_sorted(score_collocations(phrases), *SCORE_COLUMNS) == sorted(
        reference_scores(rows, 3)
    )


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_bigram_pruning_keeps_phrases_at_min_count_for_any_filter_size(
    spark, filter_bytes
):
    injected_phrases = [
        "p q r s",
        "p q r",
        "q r s t u",
        "x x x",
        "y z",
        "é ü ö",
        "k l",
        "l m",
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n % 4)} {phrase} rare{n} {generate_text(n + 99, 30)}. {phrase}",
            "en",
        )
        for n, phrase in enumerate(injected_phrases * 3)
    ]
    rows += [(0, "j k l m", "en")] * 5 + [(0, "p q r s", "de")]
    config = PhraseMiningConfig(min_count=6, shard_bytes=500, filter_bytes=filter_bytes)
    result = collect_sorted(
        score_collocations(mine_frequent_phrases(documents(spark, rows), config)),
        *SCORE_COLUMNS,
    )
    assert result == sorted(reference_scores(rows, 6))
    assert {("p q r s", 6), ("x x x", 6), ("é ü ö", 6)} <= {row[1:3] for row in result}


def test_hash_filter_has_no_false_negatives_few_false_positives_and_bounded_size(spark):
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 20_000)
    )
    hashes_df = make_df(spark, zip(members.tolist()), "hash long")
    large_filter, small_filter = (
        HashFilter.of(hashes_df, len(members), size) for size in (1 << 20, 800)
    )
    assert (
        large_filter.passes(members.view(np.uint64)).all()
        and small_filter.passes(members.view(np.uint64)).all()
    )
    assert large_filter.passes(non_members.view(np.uint64)).mean() < 0.02
    assert small_filter.slots.nbytes == 800


def test_shard_prunes_longer_phrases_containing_a_rare_bigram(spark):
    (bigram_hashes,) = collocations._hash_bigrams(
        [pa.record_batch({"phrase": ["a b", "b c"]})]
    )
    bigram_filter = HashFilter.of(
        spark.createDataFrame(pa.table(bigram_hashes)), 1000, 1 << 20
    )
    texts = pa.chunked_array([["x a b c y a b z b c", "a b", "c a b c"]])
    partitioner = collocations._PhrasePartitioner("en", buckets=1, span=1, sender=0)
    (payloads,) = collocations._build_shard_payloads(
        texts, partitioner, 4, bigram_filter
    )
    assert zstandard.decompress(payloads["phrases"][0].as_py()) == b"a b c "
    assert np.frombuffer(
        zstandard.decompress(payloads["counts"][0].as_py()), "<i8"
    ).tolist() == [2]


def test_extensions_of_a_frequent_phrase_do_not_skew_buckets():
    text = " ".join(f"of the day w{number}" for number in range(8000))
    partitioner = collocations._PhrasePartitioner("en", buckets=8, span=1, sender=0)
    for payloads in collocations._build_shard_payloads(
        pa.chunked_array([[text]]), partitioner, max_words=4
    ):
        sizes = np.array(
            [len(zstandard.decompress(blob)) for blob in payloads["counts"].to_pylist()]
        )
        assert len(sizes) == 8
        assert sizes.max() < 1.2 * sizes.mean()


def test_payload_count_is_bounded_regardless_of_bucket_count():
    partitioner = collocations._PhrasePartitioner(
        "en", buckets=10**7, span=10**6, sender=10**6 + 5
    )
    (payloads,) = collocations._build_shard_payloads(
        pa.chunked_array([[generate_text(0, 900)]]), partitioner, 1
    )
    assert payloads["bucket"].to_pylist() == list(range(5, 10**7, 10**6))


def test_thresholds_and_ties_are_exact_beyond_64_bits(spark):
    unit = 10**17
    counts = {"a": 9 * unit, "b": 9 * unit, "c": 9 * unit + 1, "a b c": 4 * unit + 4}
    counts |= {"a b": 5 * unit + 5, "b c": 5 * unit + 6}
    rows = [
        ("en", len(phrase.split()), phrase, count, 0)
        for phrase, count in counts.items()
    ]
    schema = "lang string, words int, phrase string, count long, lang_words long"
    result = score_collocations(make_df(spark, rows, schema))
    assert collect_sorted(
        result, "phrase", "score", "cut", "right_extension", "is_fragment"
    ) == [
        ("a b", 555555, 1, 4 * unit + 4, True),
        ("a b c", 571428, 1, 0, False),
        ("b c", 555555, 1, 0, False),
    ]


def test_empty_input_returns_no_collocations(no_docs):
    assert score_collocations(mine_frequent_phrases(no_docs)).collect() == []
