"""Manage a job's output directory: its tables, exports, reports and their input fingerprints."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StringType, StructType

from spokecast.operators.staging import get_staged_size, stage
from spokecast.session import new_scratch_path, run_concurrently
from spokecast.sources import buckets, files
from spokecast.sources.fingerprints import fingerprint

log = logging.getLogger(__name__)

SortOrder = Sequence[Column | str]

_SCHEMA_FILE = "_schema.json"
_INPUTS_FILE = "_inputs.json"

# RFC 4180 quoting. Trimming is disabled because station names that differ only in leading or
# trailing whitespace are distinct stations.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export, failing on any header or value that does not match the schema."""
    files.require_path(spark, path, "The CSV input")
    strict_options = {"enforceSchema": "false", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def _sorted(rows: DataFrame, order: SortOrder) -> DataFrame:
    return rows.orderBy(*order) if order else rows


def _filter_to_leading_values(rows: DataFrame, column: str, min_rows: int) -> DataFrame:
    """Filter to the lowest values of ``column`` that together cover at least ``min_rows`` rows.

    Counting scans a single column, whereas a top-N sort copies and compares every full row.
    """
    for value, count in rows.groupBy(column).count().orderBy(column).take(min_rows):
        if (min_rows := min_rows - count) <= 0:
            return rows.filter(isnull(column) | (col(column) <= lit(value)))
    return rows


def in_year_folders(
    rows: DataFrame, order: SortOrder = (), drop: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by ``year`` that spreads large years across multiple tasks.

    The sort order holds across all files of a partition. Use ``drop`` to omit sort-only columns.
    """
    distributed = (
        rows.orderBy("year", *order) if order else rows.hint("rebalance", "year")
    )
    return distributed.drop(*drop).write.partitionBy("year")


def write_year_folders(
    rows: DataFrame, path: str, order: SortOrder = (), drop: Sequence[str] = ()
) -> None:
    """Write the rows to a new path, partitioned by ``year``, along with a schema file."""
    # Without the schema file, ``year`` would be read back last and an empty table would have no
    # columns.
    files.write_text(
        rows.sparkSession, f"{path}/{_SCHEMA_FILE}", rows.drop(*drop).schema.json()
    )
    in_year_folders(rows, order, drop).parquet(path, mode="append")


class Stage(NamedTuple):
    """A pipeline step that writes ``output``, with the input paths and settings it depends on."""

    output: str
    run: Callable[[], Any]
    reads: Sequence[str] = ()
    settings: object = None


class Workspace:
    """A directory of named outputs. Writing an output replaces only that output.

    An incomplete first write has no ``_SUCCESS`` marker. For readers that do not check the marker,
    ``at_once`` publishes outputs atomically, so partial writes are never visible.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, at_once: bool = False
    ) -> None:
        self.spark = spark
        self.at_once = at_once
        self._withdrawing = threading.Lock()
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "run")
        if not root:
            log.info("Writing to %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table or export has a ``_SUCCESS`` marker."""
        return files.exists(self.spark, self.path(f"{name}/_SUCCESS"))

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by an earlier job or stage, failing if missing or incomplete."""
        files.require_path(
            self.spark, self.path(f"{name}/_SUCCESS"), f"The finished table '{name}'"
        )
        if files.exists(self.spark, self.path(f"{name}/{buckets.LAYOUT_FILE}")):
            return buckets.read_buckets(self.spark, self.path(name))
        return self._read_parquet(name, described_in=name)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Create or replace an output using a function that writes to a new path."""
        files.publish(self.spark, self.path(name), write_fn, self.at_once)

    def withdraw(self, name: str) -> None:
        """Unpublish a stale output. Safe to call from concurrent stages."""
        with self._withdrawing:
            files.withdraw(self.spark, self.path(name))

    def write_table(
        self, name: str, rows: DataFrame, order: SortOrder = ()
    ) -> DataFrame:
        """Write a Parquet table, globally sorted if ``order`` is given, and read it back."""
        self.publish(name, _sorted(rows, order).write.parquet)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_years(
        self,
        name: str,
        rows: DataFrame,
        order: SortOrder = (),
        drop: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table partitioned by ``year`` and read it back."""
        self.publish(name, partial(write_year_folders, rows, order=order, drop=drop))
        return self.read_table(name)

    def write_buckets(
        self, name: str, rows: DataFrame, keys: Sequence[str], count: int
    ) -> None:
        """Write a bucketed table. Joins with the same keys and bucket count need no shuffle."""
        write_fn = partial(buckets.write_buckets, rows, keys=keys, buckets=count)
        files.publish(self.spark, self.path(name), write_fn, at_once=True)

    def append_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a Parquet table and return the full table."""
        rows.write.parquet(self.path(name), mode="append")
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def append_batch(self, name: str, batch_id: int | str, rows: DataFrame) -> None:
        """Atomically append a batch to a table, unless that batch ID is already committed.

        The batch is partitioned by ``year`` if it has that column.
        """
        batch_dir = f"{name}/batch={batch_id}"
        write_fn = (
            partial(write_year_folders, rows)
            if "year" in rows.columns
            else rows.write.parquet
        )
        if not self.has(batch_dir):
            files.publish(self.spark, self.path(batch_dir), write_fn, at_once=True)

    def read_batches(self, name: str) -> DataFrame:
        """Read all batches of a table. Batch IDs must start at 0."""
        files.require_path(
            self.spark, self.path(f"{name}/batch=0"), f"The first batch of '{name}'"
        )
        return self._read_parquet(name, described_in=f"{name}/batch=0").drop("batch")

    def write_csv(
        self,
        name: str,
        rows: DataFrame,
        order: SortOrder = (),
        first: int | None = None,
    ) -> None:
        """Export all rows, or a preview of ``first`` rows, to the directory ``<name>.csv``."""
        string_columns = {
            field.name for field in rows.schema if field.dataType == StringType()
        }
        if first and order and isinstance(order[0], str) and order[0] in string_columns:
            rows = _filter_to_leading_values(rows, order[0], first)
        rows = _sorted(rows, order)
        if first is not None:
            rows = rows.limit(first)
        self.publish(f"{name}.csv", rows.write.options(**_CSV_OPTIONS).csv)

    def export(self, name: str, rows: DataFrame, order: SortOrder = ()) -> DataFrame:
        """Export a result as CSV and return it, materialized to avoid recomputation."""
        rows = stage(rows)
        self.write_csv(name, rows, order)
        return rows

    def report(self, name: str, metrics: DataFrame | Mapping[str, Any]) -> None:
        """Log metrics, such as a single-row aggregate, and save them as JSON in ``reports/``."""
        if isinstance(metrics, DataFrame):
            metrics = metrics.first().asDict(recursive=True)
        metrics_json = json.dumps(metrics, default=str, ensure_ascii=False)
        log.info("%s: %s", name, metrics_json)
        files.write_text(
            self.spark, self.path(f"reports/{name}.json"), metrics_json + "\n"
        )

    def set_aside(self, name: str, rows: DataFrame) -> None:
        """Quarantine rejected inputs as CSV, and log a warning if there are any."""
        observation = Observation()
        self.write_csv(name, rows.observe(observation, F.count("*").alias("rows")))
        if count := observation.get["rows"]:
            log.warning("%s: %d, listed in %s.csv", name, count, self.path(name))

    def build(self, stage: Stage) -> None:
        """Run a stage and store its input fingerprint with the output."""
        self._build(stage, fingerprint(self.spark, stage.reads, stage.settings))

    def refresh(self, *stages: Stage) -> None:
        """Concurrently build the stages whose output is missing, incomplete or stale."""

        def build_if_stale(stage: Stage) -> None:
            inputs = fingerprint(self.spark, stage.reads, stage.settings)
            if self._inputs_of(stage.output) == inputs:
                log.info("%s is current", stage.output)
            else:
                self._build(stage, inputs)

        run_concurrently(
            self.spark, *(partial(build_if_stale, stage) for stage in stages)
        )

    def extend_table(
        self,
        name: str,
        requested: DataFrame,
        compute: Callable[[DataFrame], DataFrame],
        input_paths: Sequence[str],
    ) -> DataFrame:
        """Compute and append any missing keys, then return the stored rows for ``requested``.

        All columns of ``requested`` form the key, and ``compute`` returns one row per key from the
        files under ``input_paths``. Rows are independent of each other, so the partial output of
        an interrupted run stays valid until one of those files changes.
        """
        inputs = fingerprint(self.spark, input_paths)
        fingerprint_path = self.path(f"{name}/{_INPUTS_FILE}")
        if (
            not files.exists(self.spark, fingerprint_path)
            or files.read_text(self.spark, fingerprint_path) != inputs
        ):
            self.withdraw(name)
            files.write_text(self.spark, fingerprint_path, inputs)

        requested = pending = stage(requested)
        keys = requested.columns
        file_names = files.list_names(self.spark, self.path(name))
        is_resuming = any(file_name.endswith(".parquet") for file_name in file_names)
        if is_resuming:
            stored = self.spark.read.parquet(self.path(name))
            pending = stage(requested.join(stored, keys, "left_anti"))
        remaining = get_staged_size(pending).rows
        progress = {
            "done": get_staged_size(requested).rows - remaining,
            "remaining": remaining,
        }
        self.report(f"{name}_progress", progress)
        if remaining or not is_resuming:
            stored = self.append_table(name, compute(pending))
        return stored.join(requested, keys, "left_semi") if is_resuming else stored

    def _read_parquet(self, name: str, described_in: str) -> DataFrame:
        if not files.exists(
            self.spark, schema_path := self.path(f"{described_in}/{_SCHEMA_FILE}")
        ):
            return self.spark.read.parquet(self.path(name))
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, schema_path))
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def _inputs_of(self, name: str) -> str | None:
        """Return a completed output's input fingerprint, if any. Replacing the output clears it."""
        fingerprint_path = self.path(f"{name}/{_INPUTS_FILE}")
        has_fingerprint = self.has(name) and files.exists(self.spark, fingerprint_path)
        return (
            files.read_text(self.spark, fingerprint_path) if has_fingerprint else None
        )

    def _build(self, stage: Stage, inputs: str) -> None:
        fingerprint_path = self.path(f"{stage.output}/{_INPUTS_FILE}")
        if self._inputs_of(stage.output):
            log.info("Rebuilding %s", stage.output)
            # Invalidate first: the stage may be interrupted after replacing some of its other outputs.
            files.write_text(self.spark, fingerprint_path, "")
        stage.run()
        files.write_text(self.spark, fingerprint_path, inputs)
