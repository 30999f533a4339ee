"""I/O for corpus tables and model files, plus DataFrame helpers shared by the operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, transform

from spokecast.sources import files
from spokecast.sources.tables import input_path

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit.

    Each task holds several copies of a batch outside the JVM heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory and cap the session's Arrow batch size."""
    limit_arrow_batch_size(spark)
    path = input_path(data_dir, name)
    files.require_path(spark, path, f"Input table '{name}'")
    return spark.read.parquet(path)


def write_model_file(spark: SparkSession, path: str, fields: dict[str, Any]) -> None:
    """Atomically create a JSON model file, serializing NumPy arrays as lists."""
    files.commit_text(spark, path, json.dumps(fields, default=np.ndarray.tolist))


def read_model_file(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the fields saved by ``write_model_file``."""
    files.require_path(spark, path, "The saved model")
    return json.loads(files.read_text(spark, path))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, or null if its ``doc_id`` is null.

    The fold is the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``. It depends only on the
    id, so the split is stable as the corpus grows.
    """
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst would otherwise inline it into the lambdas in ``func`` and evaluate it per element.
    """
    return transform(array(value), func)[0]


def sort_deterministically(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, sorted within partitions.

    A retried task then sees the same row order, even after a shuffle.
    """
    return docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
