"""Tests that the attention network learns low-quality passages from document-level labels."""

import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spokecast.llm import queries
from spokecast.llm.passages import PassageBags
from spokecast.llm.quality_classifier import (
    AttentionNetworkConfig,
    QualityClassifier,
    filter_high_quality,
    load_quality_classifier,
    save_quality_classifier,
    train_quality_classifier,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_gradients_match,
    documents,
    generate_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_document(seed, num_passages, spoiled=None):
    """Generate a document, adding a synthetic defect (caps and "!!") to passage ``spoiled``, if set."""
    passages = [generate_text(1000 * seed + i, 64) for i in range(num_passages)]
    if spoiled is not None:
        passages[spoiled] = passages[spoiled].upper().replace(" ", "!! ")
    return " ".join(passages)


def collect_assessments(docs, classifier):
    return collect_sorted(
        docs.select("doc_id", classifier.assess("text").alias("it")), "doc_id", "it.*"
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_document(n, 6, None if n % 2 else rng.randrange(6)))
        for n in range(100, 180)
    ]
    labels = [(n, n % 2) for n, _ in rows] + [
        (101, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs = documents(spark, rows + EDGE_CASE_TEXTS)
    return train_quality_classifier(docs, make_df(spark, labels, LABELS_SCHEMA))


def reference_passage_features(text, passage_words):
    """Yield each passage's feature vector, computed with plain loops over its bytes and words."""
    single_bytes = (string.ascii_lowercase + string.punctuation + " \n").encode()
    byte_ranges = [
        (65, 91),
        (48, 58),
        (0x80, 0xC0),
        (0xC0, 0xE0),
        (0xE0, 0x100),
        (0, 0x100),
    ]
    classes = [
        *([byte] for byte in single_bytes),
        *(range(*bounds) for bounds in byte_ranges),
    ]

    def frequencies(values, num_bins):
        return [values.count(i) / max(1, len(values)) for i in range(num_bins)]

    data = (text or "").encode() + b" "
    matches = list(re.finditer(rb"\S+", data))
    words = [match[0] for match in matches]
    ngram_counts = Counter(tuple(words[i : i + 4]) for i in range(len(words) - 3))
    num_passages = max(1, math.ceil(len(words) / passage_words))
    word_offsets = [i * len(words) // num_passages for i in range(num_passages + 1)]
    byte_offsets = [0, *(matches[i].start() for i in word_offsets[1:-1]), len(data)]
    for (start, end), byte_span in zip(pairwise(word_offsets), pairwise(byte_offsets)):
        passage = words[start:end]
        class_ids = [
            [byte in members for members in classes].index(True)
            for byte in data[slice(*byte_span)]
        ]
        yield np.sqrt(
            frequencies(class_ids, len(classes))
            + frequencies([min(len(word), 20) - 1 for word in passage], 20)
            + frequencies(
                [i > 0 and passage[i - 1] == word for i, word in enumerate(passage)], 2
            )
            + frequencies([passage.count(word) > 1 for word in passage], 2)
            + frequencies(
                [ngram_counts[tuple(words[i : i + 4])] > 1 for i in range(start, end)],
                2,
            )
            + [len(passage) / passage_words, 1 / num_passages]
        )


def reference_assessment(model, text):
    weights = model.weights
    encodings = []
    exp_scores = []
    for features in reference_passage_features(text, model.network.passage_words):
        scaled = (features - model.centre) / model.spread
        units = zip(weights["encoder"].T, weights["encoder_bias"])
        encodings.append(
            encoded := [max(0, sum(unit * scaled) + bias) for unit, bias in units]
        )
        heads = zip(weights["content"].T, weights["gate"].T, weights["relevance"])
        relevance = sum(
            weight
            * math.tanh(sum(content * encoded))
            / (1 + math.exp(-sum(gate * encoded)))
            for content, gate, weight in heads
        )
        exp_scores.append(math.exp(relevance))
    attention = [exp_score / sum(exp_scores) for exp_score in exp_scores]
    logit = sum(
        alpha * sum(weights["output"] * encoding)
        for alpha, encoding in zip(attention, encodings)
    )
    return 1 / (1 + math.exp(-logit - weights["output_bias"][0])), attention


def test_scores_and_attention_match_reference(spark):
    network = AttentionNetworkConfig(passage_words=5, hidden=6, attention=4)
    rng = np.random.default_rng(5)
    mean, scale = rng.uniform(0.2, 1, (2, len(next(reference_passage_features("", 5)))))
    initial_weights = network.initial_weights(len(mean), rng)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    model = QualityClassifier(network, mean, scale, weights)
    texts = [text and text[:300] for _, text in EDGE_CASE_TEXTS] + [
        generate_text(0, n, 2) for n in (5, 6, 43)
    ]
    assert collect_assessments(documents(spark, enumerate(texts)), model) == [
        (
            doc_id,
            *(
                pytest.approx(value, abs=1e-5)
                for value in reference_assessment(model, text)
            ),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_gradients_match_finite_differences():
    network = AttentionNetworkConfig(hidden=6, attention=4)
    rng = np.random.default_rng(2)
    initial_weights = network.initial_weights(5, rng)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    bags = PassageBags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([1, 0, 1])

    def loss(trial_weights):
        scores = network.forward(trial_weights, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    assert_gradients_match(weights, network.gradients(weights, bags, labels), loss)


def test_attention_locates_low_quality_passage_in_long_document(spark, classifier):
    docs = documents(
        spark,
        [(1, generate_document(1, 40)), (2, generate_document(1, 40, spoiled=38))],
    )
    (_, clean_score, _), (_, corrupted_score, attention) = collect_assessments(
        docs, classifier
    )
    assert clean_score > 0.9 > 0.1 > corrupted_score
    assert np.argmax(attention) == 38
    filtered_df = filter_high_quality(docs, classifier)
    assert (filtered_df.columns, collect_sorted(filtered_df, "doc_id")) == (
        docs.columns,
        [(1,)],
    )


def test_scores_edge_case_documents(odd_docs, classifier):
    assessments = collect_assessments(odd_docs, classifier)
    assert len(assessments) == len(EDGE_CASE_TEXTS)
    for _, score, attention in assessments:
        assert 0 <= score <= 1
        assert sum(attention) == pytest.approx(1, abs=1e-4)
    scores = {doc_id: score for doc_id, score, _ in assessments}
    assert scores[1] == pytest.approx(scores[2])


def test_save_and_load_preserves_scores(spark, odd_docs, classifier, tmp_path):
    save_quality_classifier(spark, classifier, f"{tmp_path}/model.json")
    reloaded = load_quality_classifier(spark, f"{tmp_path}/model.json")
    assert collect_assessments(odd_docs, reloaded) == collect_assessments(
        odd_docs, classifier
    )


def test_handles_empty_labels_and_documents(spark, odd_docs, no_docs):
    untrained = train_quality_classifier(odd_docs, make_df(spark, [], LABELS_SCHEMA))
    assert {row[1] for row in collect_assessments(odd_docs, untrained)} == {0.5}
    assert collect_assessments(no_docs, untrained) == []
    assert collect_sorted(filter_high_quality(odd_docs, untrained)) == collect_sorted(
        odd_docs
    )
    assert filter_high_quality(no_docs, untrained).collect() == []


def test_held_out_accuracy_is_unaffected_by_flipped_held_out_labels(
    spark, sample_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    predictions = queries.quality_scores(spark, str(tmp_path)).collect()
    assert len(predictions) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    true_labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95
