"""Training utilities shared by the two small networks: bounded sampling and the optimizer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from spokecast.llm.texts import MEGABYTE
from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import stage

Weights = dict[str, np.ndarray]

# Oversample by this factor to allow for sampling variance and duplicate rows.
_OVERSAMPLING_MARGIN = 4


@dataclass(frozen=True)
class Training:
    """Training sample limits and optimizer hyperparameters.

    A network is trained on at most ``max_documents`` untruncated labelled texts, totalling at most
    ``max_bytes``. Texts larger than a quarter of ``max_bytes`` are excluded. The limits apply only
    to training: inference scores every text in full.
    """

    max_documents: int = 4000
    max_bytes: int = 32 * MEGABYTE
    steps: int = 400
    batch_size: int = 64
    rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 7


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, training: Training, balanced: bool = False
) -> pa.Table:
    """Return a seeded sample of ``text`` and ``label`` that is independent of partitioning.

    ``labels`` has ``doc_id`` and ``label``, and is joined to ``texts`` on whichever of the two they
    share. Null ids and labels are dropped, and (id, label) pairs are deduplicated. ``balanced``
    samples the labels roughly round-robin, so rare classes are represented. Ids are sampled first,
    so only the selected texts are shuffled.
    """
    join_keys = [name for name in ("doc_id", "label") if name in texts.columns]
    valid_labels = labels.dropna()
    if "label" not in join_keys:
        valid_labels = valid_labels.join(
            texts.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    if balanced:
        with_counts = lookup_join(
            valid_labels,
            valid_labels.groupBy("label").count(),
            "label",
            salt_by=["doc_id"],
        )
    else:
        with_counts = valid_labels.withColumn("count", lit(valid_labels.count()))
    # A uniform hash times the row count approximates each row's rank without a sort.
    uniform_hash = xxhash64("doc_id", lit(training.seed)) / 2.0**64 + 0.5
    sort_keys = ["turn", "doc_id", "label"]
    sampled_ids = (
        with_counts.select(
            (uniform_hash * col("count")).alias("turn"), "doc_id", "label"
        )
        .filter(col("turn") < _OVERSAMPLING_MARGIN * training.max_documents)
        .distinct()
        .orderBy(*sort_keys)
        .limit(training.max_documents)
    )
    sampled_texts = stage(
        texts.join(broadcast(sampled_ids), join_keys)
        .groupBy(*sort_keys)
        .agg(coalesce(F.max("text"), lit("")).alias("text"))
        .filter(octet_length("text") <= training.max_bytes // 4)
    )
    within_budget = (
        sampled_texts.select(*sort_keys, octet_length("text").alias("bytes"))
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("bytes_so_far") <= training.max_bytes)
    )
    sample = sampled_texts.join(
        broadcast(within_budget), sort_keys, "left_semi"
    ).toArrow()
    return sample.sort_by([(name, "ascending") for name in sort_keys]).select(
        ["text", "label"]
    )


def deserialize_weights(serialized: dict[str, list]) -> Weights:
    """Convert the weight lists from a model file back to float32 arrays."""
    return {name: np.array(values, np.float32) for name, values in serialized.items()}


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, fan_out: int
) -> np.ndarray:
    """Return LeCun normal initial weights, which preserve the input variance."""
    return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)).astype(np.float32)


def optimize_adamw(
    weights: Weights, gradient_fn: Callable[[], Weights], training: Training
) -> None:
    """Update the weights in place with AdamW, decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, training.steps + 1):
        learning_rate = training.rate * (1 - (step - 1) / training.steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            update = first_moments[name] / (1 - 0.9**step) / denominator
            weights[name] -= learning_rate * (
                update + training.weight_decay * weights[name]
            )
