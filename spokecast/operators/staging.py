"""Materialize intermediate results to reliable storage that survives executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from spokecast.session import new_scratch_path, get_checkpoint_dir


class StagedSize(NamedTuple):
    """Row count and estimated size in bytes of a staged DataFrame."""

    rows: int
    bytes: int


_staged_sizes: WeakKeyDictionary[DataFrame, StagedSize] = WeakKeyDictionary()


def _record_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates the in-memory size of a row or struct, in bytes."""
    extra_bytes = (
        _extra_bytes_sql(field.dataType, f"{prefix}`{field.name}`") for field in schema
    )
    return " + ".join([f"{16 + 8 * len(schema)}L", *filter(None, extra_bytes)])


def _extra_bytes_sql(data_type: DataType, value_sql: str) -> str | None:
    """Build SQL that estimates a value's size beyond its 8-byte slot, or return None if it fits."""
    if isinstance(data_type, StructType):
        return _record_bytes_sql(data_type, f"{value_sql}.")
    if isinstance(data_type, ArrayType) and not _extra_bytes_sql(
        data_type.elementType, value_sql
    ):
        return f"8L * greatest(size({value_sql}), 0)"
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return f"coalesce(octet_length(CAST({value_sql} AS string)), 0)"
    return None


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the given aggregate metrics in the same pass."""
    get_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    staged_df = rows.observe(
        observation,
        expr("count(1) AS _rows"),
        expr(f"coalesce(sum({_record_bytes_sql(rows.schema)}), 0) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).checkpoint()
    metric_values = dict(observation.get)
    _staged_sizes[staged_df] = StagedSize(
        metric_values.pop("_rows"), metric_values.pop("_bytes")
    )
    return staged_df, metric_values


def stage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse across steps. This is a no-op if it is already staged."""
    return rows if rows in _staged_sizes else stage_with_metrics(rows)[0]


def get_staged_size(staged_df: DataFrame) -> StagedSize:
    """Return the size recorded for a staged DataFrame without triggering a Spark job."""
    return _staged_sizes[staged_df]


def stage_as_table(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    Use this in iterative algorithms. A checkpoint inherits its plan's size estimate, which joins
    multiply on every iteration, whereas reading from Parquet resets it to the actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a large DataFrame within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
