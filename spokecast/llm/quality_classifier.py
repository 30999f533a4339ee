"""Document quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Labels are per document, but a quality problem may be confined to a single passage. Each passage is
encoded, a gated attention network weights the passages within a document, and their weighted mean
is scored. The encoder, attention and output layers are trained jointly on the document labels.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spokecast.llm.frames import read_model_file, write_model_file
from spokecast.llm.learning import (
    Training,
    Weights,
    deserialize_weights,
    sample_labelled_texts,
    optimize_adamw,
    init_layer_weights,
)
from spokecast.llm.passages import PassageBags, extract_passage_features
from spokecast.llm.texts import (
    MEGABYTE,
    lengths_to_offsets,
    lengths_to_run_ids,
    iter_text_blocks,
    text_udf,
)

# Floor on the standard deviation, so standardization does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass outputs: four per-passage arrays followed by two per-document arrays."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetworkConfig:
    """Passage length in words, and the dimensions of the encoder and attention layers."""

    passage_words: int = 64
    hidden: int = 32
    attention: int = 16

    def initial_weights(self, features: int, rng: np.random.Generator) -> Weights:
        """Return random initial weights, with a zero output layer so every document scores 0.5."""
        return {
            "encoder": init_layer_weights(rng, features, self.hidden),
            "encoder_bias": np.zeros(self.hidden, np.float32),
            "content": init_layer_weights(rng, self.hidden, self.attention),
            "gate": init_layer_weights(rng, self.hidden, self.attention),
            "relevance": init_layer_weights(rng, self.attention, 1).ravel(),
            "output": np.zeros(self.hidden, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    @staticmethod
    def forward(weights: Weights, bags: PassageBags) -> Activations:
        """Encode the passages, apply attention pooling within each bag, and score each bag."""
        bag_starts = lengths_to_offsets(bags.sizes)[:-1]
        bag_ids = lengths_to_run_ids(bags.sizes)
        encoded = np.maximum(
            bags.features @ weights["encoder"] + weights["encoder_bias"], 0
        )
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        relevance = (content * gate) @ weights["relevance"]
        exp_relevance = np.exp(
            relevance - np.maximum.reduceat(relevance, bag_starts)[bag_ids]
        )
        attention = exp_relevance / np.add.reduceat(exp_relevance, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(
            (pooled @ weights["output"] + weights["output_bias"]).astype(float)
        )
        return Activations(encoded, content, gate, attention, pooled, scores)

    @classmethod
    def gradients(
        cls, weights: Weights, bags: PassageBags, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the given bags."""
        encoded, content, gate, attention, pooled, scores = cls.forward(weights, bags)
        bag_ids = lengths_to_run_ids(bags.sizes)
        grad_logits = ((scores - labels) / len(labels)).astype(encoded.dtype)
        grad_passages = grad_logits[bag_ids] * attention
        grad_relevance = grad_passages * (
            (encoded - pooled[bag_ids]) @ weights["output"]
        )
        grad_product = np.outer(grad_relevance, weights["relevance"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = (encoded > 0) * (
            np.outer(grad_passages, weights["output"])
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": bags.features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "relevance": grad_relevance @ (content * gate),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network, with each feature's training mean (``centre``) and scale (``spread``)."""

    network: AttentionNetworkConfig
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability of label 1) and per-passage ``attention``.

        The attention weights sum to 1 and show which passages drove the score. Null text is scored
        as an empty string, which is a single passage; long text is never truncated. The score
        depends only on the text, so duplicate rows get the same score, and other columns are
        unaffected regardless of their names. The network is not run on an empty DataFrame.
        """
        return text_udf(self._assess_block, "score double, attention array<float>")(
            text
        )

    def _assess_block(self, texts: pa.Array) -> pa.Array:
        features, sizes = extract_passage_features(texts, self.network.passage_words)
        scaled_bags = PassageBags((features - self.centre) / self.spread, sizes)
        outputs = self.network.forward(self.weights, scaled_bags)
        attention = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes).astype(np.int32), outputs.attention
        )
        return pa.StructArray.from_arrays(
            [outputs.scores, attention], ["score", "attention"]
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    training: Training = Training(),
    network: AttentionNetworkConfig = AttentionNetworkConfig(),
) -> QualityClassifier:
    """Train a classifier for ``labels.quality`` (0 or 1) on a bounded sample of labelled ``docs``.

    ``doc_id`` is used only as the join key and for sampling. Null ids, other label values and
    labels with no matching document are dropped. Duplicates count once, and an id with both labels
    counts towards both classes. If there are no valid labels, every text scores 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).selectExpr(
        "doc_id", "quality AS label"
    )
    sample = sample_labelled_texts(
        docs.select("doc_id", "text"), valid_labels, training
    )
    blocks = [
        block["text"] for block in iter_text_blocks(sample.to_batches(), MEGABYTE)
    ]
    # If the sample is empty, use one empty string so the feature count can still be inferred.
    blocks = blocks or [pa.array([""])]
    block_features = [
        extract_passage_features(texts, network.passage_words) for texts in blocks
    ]
    features, sizes = map(np.concatenate, zip(*block_features))
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    bags = PassageBags((features - mean) / scale, sizes)
    targets = sample["label"].to_numpy()

    rng = np.random.default_rng(training.seed)
    weights = network.initial_weights(len(mean), rng)

    def compute_minibatch_gradients() -> Weights:
        batch_indices = rng.integers(len(targets), size=training.batch_size)
        return network.gradients(
            weights, bags.take(batch_indices), targets[batch_indices]
        )

    if len(targets):
        optimize_adamw(weights, compute_minibatch_gradients, training)
    return QualityClassifier(network, mean, scale, weights)


def save_quality_classifier(
    spark: SparkSession, model: QualityClassifier, path: str
) -> None:
    """Save the model to a new JSON file."""
    write_model_file(spark, path, asdict(model))


def load_quality_classifier(spark: SparkSession, path: str) -> QualityClassifier:
    """Load a model saved by ``save_quality_classifier``."""
    state = read_model_file(spark, path)
    network = AttentionNetworkConfig(**state.pop("network"))
    weights = state.pop("weights")
    return QualityClassifier(
        network, **deserialize_weights(state), weights=deserialize_weights(weights)
    )


def filter_high_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose full text scores at least ``threshold``, preserving all columns.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    Empty input produces empty output.
    """
    return docs.filter(classifier.assess("text")["score"] >= threshold)
