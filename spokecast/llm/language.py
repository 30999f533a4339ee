"""Language identification with a byte-level convolutional network (based on Kim, 2014).

The network embeds a fixed-length window of bytes, convolves it with filters of several widths,
max-pools each filter and applies a softmax over the languages. A text is split into consecutive
windows, and its prediction is the mean of their probabilities, weighted by byte count.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from spokecast.llm.frames import read_model_file, write_model_file
from spokecast.llm.learning import (
    Training,
    Weights,
    deserialize_weights,
    sample_labelled_texts,
    optimize_adamw,
    init_layer_weights,
)
from spokecast.llm.texts import (
    join_texts,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    text_udf,
)

UNDETERMINED = "und"

_ANY_LETTER = r"\p{L}"
_MIN_CROP_LENGTH = 6
# Small enough for a filter bank's feature maps to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 96


@dataclass(frozen=True)
class ByteNetworkConfig:
    """Network architecture. ``filters`` is the number of filters per kernel width."""

    window: int = 64
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 24

    def initial_weights(self, num_classes: int, rng: np.random.Generator) -> Weights:
        """Return randomly initialized weights for ``num_classes`` languages."""
        num_features = self.filters * len(self.widths)
        filter_banks = {
            f"width_{width}": init_layer_weights(
                rng, width * self.embedding, self.filters
            ).T.copy()
            for width in self.widths
        }
        return filter_banks | {
            "embedding": rng.normal(0, 0.5, (256, self.embedding)).astype(np.float32),
            "filter_bias": np.zeros(num_features, np.float32),
            "output": init_layer_weights(rng, num_features, num_classes),
            "output_bias": np.zeros(num_classes, np.float32),
        }

    def probabilities(self, weights: Weights, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each byte window."""
        feature_maps = [
            bank @ patches for bank, patches in self._banks(weights, windows)
        ]
        return self._classify(weights, feature_maps)[1]

    def gradients(
        self, weights: Weights, windows: np.ndarray, targets: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
        banks = self._banks(weights, windows)
        feature_maps = [bank @ patches for bank, patches in banks]
        features, grad_logits = self._classify(weights, feature_maps)
        grad_logits[np.arange(len(targets)), targets] -= 1
        grad_logits /= len(targets)
        grad_features = grad_logits @ weights["output"].T * (features > 0)
        gradients = {
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
            "filter_bias": grad_features.sum(axis=0),
        }
        grad_embedded = np.zeros(
            (self.window, self.embedding, len(windows)), grad_logits.dtype
        )
        by_width = zip(
            self.widths, banks, feature_maps, np.split(grad_features.T, len(banks))
        )
        for width, (bank, patches), feature_map, grad_pooled in by_width:
            grad_map = np.zeros_like(feature_map)
            np.put_along_axis(
                grad_map, feature_map.argmax(axis=0)[None], grad_pooled[None], axis=0
            )
            gradients[f"width_{width}"] = (grad_map @ patches.transpose(0, 2, 1)).sum(
                axis=0
            )
            for shift, grad_patch in enumerate(
                np.split(bank.T @ grad_map, width, axis=1)
            ):
                grad_embedded[shift : shift + len(grad_patch)] += grad_patch
        grad_by_dim = grad_embedded.transpose(1, 0, 2).reshape(self.embedding, -1)
        columns = [
            np.bincount(windows.T.ravel(), values, 256) for values in grad_by_dim
        ]
        return gradients | {"embedding": np.column_stack(columns)}

    def _banks(
        self, weights: Weights, windows: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each filter bank with its input patches, shaped (position, patch value, window).

        Putting windows on the last axis makes each patch a view, so the convolution needs no copy.
        """
        embedded = weights["embedding"].take(windows.T, axis=0).transpose(0, 2, 1)
        rows = embedded.reshape(-1, len(windows))
        views = (
            sliding_window_view(rows, width * self.embedding, axis=0)
            for width in self.widths
        )
        return [
            (weights[f"width_{width}"], view[:: self.embedding].transpose(0, 2, 1))
            for width, view in zip(self.widths, views)
        ]

    @staticmethod
    def _classify(
        weights: Weights, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.concatenate(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        ).T
        features = np.maximum(pooled + weights["filter_bias"], 0)
        logits = features @ weights["output"] + weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels."""

    network: ByteNetworkConfig
    languages: list[str]
    weights: Weights

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the text's most likely language, ``lang``, and its ``score``.

        The score is that language's probability; ties resolve to the first language. The result is
        ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Texts are never truncated. Predictions depend only on the text, so duplicate rows
        get the same result and other columns are unaffected, whatever their names. The network is
        not run on an empty table.
        """
        column = col(text) if isinstance(text, str) else text
        text_with_letters = when(column.rlike(_ANY_LETTER), column)
        return text_udf(self._predict_block, "lang string, score double")(
            text_with_letters
        )

    def _predict_block(self, texts: pa.Array) -> pa.Array:
        # Column 0 is the undetermined language, selected only when no window was scored.
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        windows, text_indices, byte_fractions = _split_into_windows(
            texts, self.network.window
        )
        for start in range(
            0, len(windows) if self.languages else 0, _WINDOW_BATCH_SIZE
        ):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            probabilities = self.network.probabilities(self.weights, windows[batch])
            np.add.at(
                scores[:, 1:],
                text_indices[batch],
                probabilities * byte_fractions[batch, None],
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1)], ["lang", "score"]
        )


def _split_into_windows(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded byte windows, each one's text index, and its fraction of that text."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    padded = b"".join(text + bytes(-len(text) % size) for text in encoded.to_pylist())
    lengths = pc.binary_length(encoded).to_numpy()
    counts = -(-lengths // size)
    text_indices = lengths_to_run_ids(counts)
    unpadded_lengths = np.minimum(
        size,
        lengths[text_indices] - size * concat_ranges(np.zeros_like(counts), counts),
    )
    windows = np.frombuffer(padded.lower(), np.uint8).reshape(-1, size)
    return windows, text_indices, unpadded_lengths / lengths[text_indices]


def train_language_identifier(
    docs: DataFrame,
    training: Training = Training(rate=0.02),
    network: ByteNetworkConfig = ByteNetworkConfig(),
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text`` on a bounded, class-balanced sample.

    ``doc_id`` is used only for sampling. Rows with a null id, a null language or no letters are
    ignored, and duplicate rows count once. If no usable rows remain, the model has no languages.
    """
    texts = docs.select("doc_id", col("lang").alias("label"), "text")
    sample = sample_labelled_texts(texts, texts.drop("text"), training, balanced=True)
    sample = sample.filter(
        pc.match_substring_regex(sample["text"], _ANY_LETTER)
    ).sort_by("label")
    languages, class_counts = np.unique(sample["label"].to_numpy(), return_counts=True)
    if not len(languages):
        return LanguageIdentifier(network, [], {})

    rng = np.random.default_rng(training.seed)
    weights = network.initial_weights(len(languages), rng)
    joined, text_starts = join_texts(sample["text"], lower=True)
    text_bytes = np.frombuffer(joined, np.uint8)
    class_offsets = lengths_to_offsets(class_counts)
    positions = np.arange(network.window)

    def compute_batch_gradients() -> Weights:
        """Compute gradients on a mini-batch of random crops.

        Crop lengths vary so the network learns short texts and the padded ends of long ones.
        """
        targets = rng.integers(len(languages), size=training.batch_size)
        text_indices = class_offsets[targets] + rng.integers(class_counts[targets])
        text_lengths = text_starts[text_indices + 1] - text_starts[text_indices] - 1
        sampled_lengths = rng.integers(
            _MIN_CROP_LENGTH, network.window * 5 // 4, training.batch_size
        )
        lengths = np.minimum(sampled_lengths, text_lengths)
        starts = text_starts[text_indices] + rng.integers(text_lengths - lengths + 1)
        crops = text_bytes.take(starts[:, None] + positions, mode="clip") * (
            positions < lengths[:, None]
        )
        return network.gradients(weights, crops, targets)

    optimize_adamw(weights, compute_batch_gradients, training)
    return LanguageIdentifier(network, languages.tolist(), weights)


def save_language_identifier(
    spark: SparkSession, model: LanguageIdentifier, path: str
) -> None:
    """Save the model to a new JSON file."""
    write_model_file(spark, path, asdict(model))


def load_language_identifier(spark: SparkSession, path: str) -> LanguageIdentifier:
    """Load a model saved by ``save_language_identifier``."""
    fields = read_model_file(spark, path)
    network = ByteNetworkConfig(**fields["network"])
    return LanguageIdentifier(
        network, fields["languages"], deserialize_weights(fields["weights"])
    )
