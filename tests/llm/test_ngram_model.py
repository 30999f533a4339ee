"""Tests that the compressed, sharded n-gram model matches a dictionary-based reference model."""

import math
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import ngram_model, ngram_records, queries
from spokecast.llm.ngram_model import (
    NgramConfig,
    load_ngram_model,
    score_documents,
    train_ngram_model,
)
from spokecast.llm.ngram_routes import RoutingTree
from spokecast.llm.ngram_trie import LOG10_STEP, NgramTrie
from spokecast.llm.succinct import EliasFano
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

BOUNDARY_TOKEN = " "


class ReferenceModel:
    """Direct implementation of the smoothing formula that normalizes every prediction."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.totals = Counter()
        for text in texts:
            for context, word in self.predictions(text):
                for length in range(len(context) + 1):
                    self.counts[context[:length], word] += 1
                    self.totals[context[:length]] += 1
        self.words = Counter(
            {word: n for (context, word), n in self.counts.items() if not context}
        )

    def predictions(self, text):
        """Yield (context, token) pairs, with the most recent word first in each context."""
        context = (BOUNDARY_TOKEN,) * (self.order - 1)
        for word in [*split_words(fold_case(text)), BOUNDARY_TOKEN]:
            yield context[:1] if context[0] == BOUNDARY_TOKEN else context, word
            context = (word, *context[:-1])

    def probability(self, context, word):
        unigram_prob = (self.words[word] + 1) / (self.totals[()] + len(self.words) + 1)
        if not context:
            return unigram_prob
        prior_weight = NgramConfig().prior_tokens
        suffixes = [context[: length + 1] for length in range(len(context))]
        ngram_count = sum(self.counts[suffix, word] for suffix in suffixes)
        return (prior_weight * unigram_prob + ngram_count) / (
            prior_weight + sum(map(self.totals.__getitem__, suffixes))
        )

    def scores(self, text):
        ngrams = list(self.predictions(text))
        unigram_score = sum(
            math.log10(self.probability((), word)) for _, word in ngrams
        )
        ngram_score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in self.words for _, word in ngrams),
            unigram_score,
            ngram_score,
        )


def assert_scores_match(actual, rows, reference):
    expected = sort_rows((doc_id, *reference.scores(text)) for doc_id, text in rows)
    assert actual == [
        (
            *counts,
            pytest.approx(unigram_score, 1e-9),
            pytest.approx(ngram_score, abs=counts[1] * LOG10_STEP / 2),
        )
        for *counts, unigram_score, ngram_score in expected
    ]


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([3, 500, 2**63 - 1]))
def test_elias_fano_random_access_and_successor_search(data, max_value):
    int_lists = st.lists(st.integers(0, max_value), max_size=300)
    values = np.sort(np.array(data.draw(int_lists), np.int64))
    targets = np.array([*data.draw(int_lists), *values, 0, max_value], np.int64)
    sequence = EliasFano.of(values)
    indexes, is_equal = sequence.successor(targets)
    assert (sequence.get(np.arange(len(values))) == values).all()
    assert (indexes == np.searchsorted(values, targets)).all()
    assert (is_equal == np.isin(targets, values, kind="sort")).all()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(1 << 22, size=1 << 14))
    assert 8 * sum(part.nbytes for part in EliasFano.of(values)) / len(values) < 8 + 4


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(
        [generate_text(seed, 50, vocabulary=6) for seed in range(9)], order=3
    )
    for context, _ in reference.predictions("w1 w2 unseen w3 w3"):
        total = sum(
            reference.probability(context, word)
            for word in [*reference.words, "unseen"]
        )
        assert total == pytest.approx(1)


def test_model_beats_unigram_baseline_on_held_out_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    training_texts = {
        doc_id: text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    reference = ReferenceModel(training_texts.values(), order=2)
    result_pdf = queries.language_model_scores(spark, sample_dir).toArrow().to_pandas()
    scores = result_pdf[["doc_id", "n_tokens", "n_known", "base_score", "score"]]
    assert_scores_match(
        sorted(scores.itertuples(index=False, name=None)), rows, reference
    )
    assert set(result_pdf.train_tokens) == {reference.totals[()]}
    assert set(result_pdf[~result_pdf.held_out].doc_id) == set(training_texts)
    assert result_pdf[result_pdf.held_out].eval("score > base_score").mean() > 0.9


@pytest.mark.parametrize("order", [2, 3, 4])
def test_edge_cases_match_reference_with_hot_words_split_and_rare_words_hashed(
    spark, tmp_path, monkeypatch, order
):
    skewed_rows = [
        (30, "la " * 9000),
        (31, generate_text(4, 4000, vocabulary=50).replace(" ", " the ")),
    ]
    training_rows = EDGE_CASE_TEXTS + skewed_rows
    rows = [*EDGE_CASE_TEXTS, *skewed_rows, (32, "w1 la w2 la w3 la the unseen la la")]
    config = NgramConfig(order, shard_tokens=8000, block_bytes=2000)
    unhashed_model = train_ngram_model(documents(spark, training_rows), settings=config)
    monkeypatch.setattr(ngram_records, "FREQUENT_WORDS", 2)
    hashed_model = train_ngram_model(
        documents(spark, training_rows), str(tmp_path), config
    )
    assert hashed_model.router.shards == len(list(tmp_path.glob("shard-*"))) == 6
    scores_df = score_documents(
        documents(spark, rows), load_ngram_model(spark, str(tmp_path))
    )
    assert collect_sorted(scores_df) == collect_sorted(
        score_documents(documents(spark, rows), unhashed_model)
    )
    assert_scores_match(
        collect_sorted(scores_df),
        rows,
        ReferenceModel([text for _, text in training_rows], order),
    )


@pytest.mark.parametrize("order", [3, 4])
def test_phrase_with_many_distinct_contexts_does_not_skew_shards(
    spark, tmp_path, order
):
    phrase = " ".join(["of", "the", "day"][: order - 1])
    training_rows = [
        (n, " ".join(f"u{n}x{k} {phrase}" for k in range(100))) for n in range(60)
    ]
    rows = [*training_rows, (60, " ".join(f"unseen{k} {phrase}" for k in range(200)))]
    config = NgramConfig(order, shard_tokens=2000, block_bytes=8000, max_fan_out=4)
    train_ngram_model(documents(spark, training_rows), str(tmp_path), config)
    shard_sizes = [
        len(NgramTrie.open(p.as_uri()).levels[-1].values)
        for p in tmp_path.glob("shard-*")
    ]
    assert max(shard_sizes) < 1.5 * config.shard_tokens
    scores_df = score_documents(
        documents(spark, rows), load_ngram_model(spark, str(tmp_path))
    )
    assert_scores_match(
        collect_sorted(scores_df),
        rows,
        ReferenceModel([text for _, text in training_rows], order),
    )


def test_frequent_phrase_counts_are_available_in_all_shards(spark):
    training_rows = [(1, "always of the " * 2000)]
    rows = [(n, f"unseen{n} of the") for n in range(40)]
    model = train_ngram_model(
        documents(spark, training_rows), settings=NgramConfig(3, shard_tokens=1000)
    )
    scores_df = score_documents(documents(spark, rows), model)
    assert_scores_match(
        collect_sorted(scores_df), rows, ReferenceModel([training_rows[0][1]], order=3)
    )


def test_relays_limit_block_fan_out_without_changing_scores(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "_MOST_TASKS", 4)
    rows = [*EDGE_CASE_TEXTS, *((n, generate_text(n, 150)) for n in range(100, 200))]
    docs = documents(spark, rows).repartition(7, "doc_id")
    direct, relayed = (
        train_ngram_model(
            docs,
            settings=NgramConfig(shard_tokens=2000, block_bytes=4000, max_fan_out=n),
        )
        for n in (100, 3)
    )
    assert (direct.routes.relays, relayed.routes.relays) == (0, 2)
    direct_count, relayed_count = (
        model.routes.to_shards(docs, by_text=False).count()
        for model in (direct, relayed)
    )
    assert relayed_count < direct_count / 3
    actual = collect_sorted(score_documents(docs, relayed))
    assert actual == collect_sorted(score_documents(docs, direct))
    assert_scores_match(
        actual, rows, ReferenceModel([text for _, text in rows], order=2)
    )


@pytest.mark.parametrize(
    ("shards", "fan_out", "relays"),
    [
        (1, 1, 0),
        (4096, 4096, 0),
        (4097, 65, 1),
        (4096**2, 4096, 1),
        (4096**2 + 1, 257, 2),
    ],
)
def test_routing_tree_minimizes_relays(shards, fan_out, relays):
    routes = RoutingTree.of(
        SimpleNamespace(shards=shards), block_bytes=1, max_fan_out=4096
    )
    assert (routes.fan_out, routes.relays) == (fan_out, relays)


def test_handles_empty_tables(odd_docs, no_docs, tmp_path):
    model = train_ngram_model(no_docs, str(tmp_path))
    assert set(
        collect_sorted(score_documents(odd_docs, model), "n_known", "score")
    ) == {(0, 0)}
    assert score_documents(no_docs, model).collect() == []
    with pytest.raises(FileExistsError):
        train_ngram_model(odd_docs, str(tmp_path))
