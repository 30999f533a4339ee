"""Tests that the byte-level network learns languages from text alone and predicts on the full text."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spokecast.llm import queries
from spokecast.llm.language import (
    ByteNetworkConfig,
    LanguageIdentifier,
    load_language_identifier,
    save_language_identifier,
    train_language_identifier,
)
from spokecast.llm.learning import Training, sample_labelled_texts
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_gradients_match,
    documents,
    read_table_rows,
)

SHORT_TRAINING = Training(steps=60, rate=0.02)


def predictions(docs, identifier):
    return collect_sorted(
        docs.withColumn("found", identifier.predict("text")), "doc_id", "found.*"
    )


def reference_prediction(model, text):
    """Run the forward pass with explicit loops over windows, filters and positions."""
    if not any(map(str.isalpha, text or "")):
        return "und", 0
    network = model.network
    weights = model.weights
    text_bytes = text.encode().lower()
    scores = dict.fromkeys(model.languages, 0)
    for start in range(0, len(text_bytes), network.window):
        chunk = text_bytes[start : start + network.window]
        window, max_pooled = chunk.ljust(network.window, b"\0"), []
        for width in network.widths:
            patches = [
                window[pos : pos + width] for pos in range(network.window - width + 1)
            ]
            inputs = [weights["embedding"][list(patch)].ravel() for patch in patches]
            for kernel in weights[f"width_{width}"]:
                max_pooled.append(max(sum(kernel * values) for values in inputs))
        features = [
            max(0, activation + bias)
            for activation, bias in zip(max_pooled, weights["filter_bias"])
        ]
        output_params = zip(weights["output"].T, weights["output_bias"])
        exp_logits = [
            math.exp(sum(column * features) + bias) for column, bias in output_params
        ]
        for language, exp_logit in zip(model.languages, exp_logits):
            scores[language] += (
                exp_logit / sum(exp_logits) * len(chunk) / len(text_bytes)
            )
    return max(scores.items(), key=lambda item: item[1])


def test_predictions_match_reference(spark):
    network = ByteNetworkConfig(window=12, filters=3)
    rng = np.random.default_rng(4)
    initial_weights = network.initial_weights(3, rng)
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in initial_weights.items()
    }
    model = LanguageIdentifier(network, ["a", "b", "c"], weights)
    texts = [text and text[:500] for _, text in EDGE_CASE_TEXTS] + [
        "x" * length for length in (12, 13)
    ]
    expected = [reference_prediction(model, text) for text in texts]
    assert predictions(documents(spark, enumerate(texts)), model) == [
        (doc_id, lang, pytest.approx(score))
        for doc_id, (lang, score) in enumerate(expected)
    ]


def test_gradients_match_finite_differences():
    network = ByteNetworkConfig(window=12, filters=4)
    rng = np.random.default_rng(1)
    weights = {
        name: w.astype(float) for name, w in network.initial_weights(3, rng).items()
    }
    windows = rng.integers(256, size=(5, 12), dtype=np.uint8)
    targets = np.array([0, 1, 2, 0, 1])

    def loss(perturbed_weights):
        return -np.log(
            network.probabilities(perturbed_weights, windows)[range(5), targets]
        ).mean()

    assert_gradients_match(weights, network.gradients(weights, windows, targets), loss)


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_lang = expr("IF(crc32(string(doc_id)) % 5 = 0, 'hidden', lang)")
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    true_labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    results = queries.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in results) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in results
    )
    assert all(row.lang_pred != "hidden" and 0 <= row.score <= 1 for row in results)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in results
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, tmp_path):
    training_rows = [
        (1, "abab baba " * 20, "ab"),
        (2, "zz zzz " * 20, "zz"),
        (3, "12", "digits"),
    ]
    null_rows = [
        (4, None, "null"),
        (None, "no id", "nameless"),
        (5, "no language", None),
    ]
    identifier = train_language_identifier(
        documents(spark, 2 * training_rows + null_rows), SHORT_TRAINING
    )
    assert identifier.languages == ["ab", "zz"]

    rows = [
        *EDGE_CASE_TEXTS,
        (20, "12 + 3 ²"),
        (21, "abab baba " * 500 + "zz zzz " * 5000),
    ]
    actual = predictions(documents(spark, rows), identifier)
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1] == "und"] == [
        (n, "und", 0) for n in (None, 1, 2, 3, 20)
    ]
    assert actual[-1] == (21, "zz", pytest.approx(35 / 40, abs=0.01))

    save_language_identifier(spark, identifier, f"{tmp_path}/model.json")
    reloaded = load_language_identifier(spark, f"{tmp_path}/model.json")
    assert predictions(documents(spark, rows), reloaded) == actual


def test_handles_empty_tables(odd_docs, no_docs):
    identifier = train_language_identifier(no_docs)
    assert {row[1:] for row in predictions(odd_docs, identifier)} == {("und", 0)}
    assert predictions(no_docs, identifier) == []


def test_balanced_sampling_respects_limits_and_keeps_rare_label(either_spark):
    rows = [
        (doc_id, "rare" if doc_id == 7 else "common", f"{doc_id:010}")
        for doc_id in range(99)
    ]
    texts_df = make_df(either_spark, rows, "doc_id bigint, label string, text string")

    def sample(df, **limits):
        return sample_labelled_texts(
            df, df.drop("text"), Training(**limits), balanced=True
        )

    sampled = sample(texts_df, max_documents=6)
    assert sorted(sampled["label"].to_pylist()) == [*["common"] * 5, "rare"]
    assert (
        sample(texts_df.repartition(3), max_bytes=65).to_pylist() == sampled.to_pylist()
    )
