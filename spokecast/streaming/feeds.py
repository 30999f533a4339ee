"""Stream files from a landing directory into a sink, or backfill a sink from a stored table."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from spokecast.operators.ranking import compute_range_bounds
from spokecast.operators.staging import get_staged_size, stage
from spokecast.schemas import INPUT_SCHEMAS
from spokecast.sources import files
from spokecast.sources.csv_files import read_csv_files
from spokecast.sources.fingerprints import ChangedInputError, row_checksum
from spokecast.sources.tables import input_path, read_input
from spokecast.streaming.sinks import Sink

# Landing directories for trip files, mapped to whether they have a subdirectory per feed.
_CSV_FOLDERS = {"trip_files": False, "landing": True}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader, optionally limiting the number of files per micro-batch."""
    # Moved files keep their original modification time and must not be skipped as too old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _plan_sub_batches(sink: Sink, batch: DataFrame, batch_id: int, steps: int) -> dict:
    """Return the delivery boundaries that split a micro-batch, and the ID of its first sub-batch.

    The plan is persisted before any sub-batch is written, so a replay uses the same splits.
    """
    spark = sink.workspace.spark
    plan_dir = sink.workspace.path("_steps")
    if not files.exists(spark, f"{plan_dir}/{batch_id}"):
        first_id = batch_id
        if files.exists(spark, f"{plan_dir}/{batch_id - 1}"):
            previous_plan = json.loads(
                files.read_text(spark, f"{plan_dir}/{batch_id - 1}")
            )
            first_id = previous_plan["first"] + len(previous_plan["cuts"]) + 1
        bounds = (
            compute_range_bounds(batch, sink.delivered_by, steps)[:-1]
            if steps > 1
            else []
        )
        files.commit_text(
            spark,
            f"{plan_dir}/{batch_id}",
            json.dumps({"first": first_id, "cuts": bounds}),
        )
    return json.loads(files.read_text(spark, f"{plan_dir}/{batch_id}"))


def _build_stream_writer(
    stream: DataFrame,
    sink: Sink,
    steps: int,
    write_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    def write_sub_batches(batch: DataFrame, batch_id: int) -> None:
        plan = _plan_sub_batches(sink, batch, batch_id, steps)
        delivery_col = col(sink.delivered_by)
        above_bound_flags = (
            when(delivery_col > bound, 1).otherwise(0) for bound in plan["cuts"]
        )
        sub_batch_index = sum(above_bound_flags, lit(0))
        for index in range(len(plan["cuts"]) + 1):
            write_fn(batch.filter(sub_batch_index == index), plan["first"] + index)

    checkpoint_path = sink.workspace.path("_progress")
    return stream.writeStream.foreachBatch(write_sub_batches).option(
        "checkpointLocation", checkpoint_path
    )


def stream_table(
    path: str, sink: Sink, files_per_batch: int | None = None, steps: int = 1
) -> DataStreamWriter:
    """Stream the sink's input table from a single Parquet file or a landing directory.

    Each micro-batch is split into up to ``steps`` sub-batches of consecutive deliveries, which are
    committed independently. The caller sets the trigger and starts the stream.
    """
    reader = build_file_stream_reader(sink.workspace.spark, files_per_batch)
    reader = reader.schema(INPUT_SCHEMAS[sink.input_table])
    # The file source treats a plain path as a directory, whereas a glob can also match a file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    stream = reader.parquet(f"{parent}{slash}{{{name}}}").select(*sink.input_columns)
    return _build_stream_writer(stream, sink, steps, sink.write)


def stream_csv_files(
    landing_dir: str,
    sink: Sink,
    files_per_batch: int | None = None,
    recursive: bool = False,
) -> DataStreamWriter:
    """Stream trip CSV lines into the sink. Files must be complete when moved into ``landing_dir``.

    The stream carries only file metadata. Each file is named by its path within ``landing_dir``.
    """
    spark = sink.workspace.spark
    uri = files.to_uri(spark, landing_dir)
    relative_path = (
        f"substring(path, {len(unquote(uri).replace('file:///', 'file:/')) + 2})"
    )
    listing = (
        build_file_stream_reader(spark, files_per_batch)
        .options(pathGlobFilter="*.csv", recursiveFileLookup=recursive)
        .load(landing_dir, "binaryFile", _BINARY_FILE_SCHEMA)
        .selectExpr(
            f"{relative_path} AS name",
            f"{relative_path} AS source_file",
            "length AS size",
        )
        .withColumn("folder", lit(uri))
    )
    return _build_stream_writer(
        listing,
        sink,
        1,
        lambda batch, batch_id: sink.write(read_csv_files(batch), batch_id),
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint and block until all available data is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _deliveries_span_files(sink: Sink, table_path: str) -> bool:
    df = sink.workspace.spark.read.schema(INPUT_SCHEMAS[sink.input_table]).parquet(
        table_path
    )
    delivery_files = df.select(sink.delivered_by, "_metadata.file_path").distinct()
    return (
        not delivery_files.groupBy(sink.delivered_by)
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _register_input_files(sink: Sink, path: str, **options: object) -> int:
    """Record and count the input files, failing on overwrites that a stream would not detect."""
    workspace = sink.workspace
    listing = new_files = stage(
        workspace.spark.read.load(path, "binaryFile", **options).drop("content")
    )
    if workspace.has("input_files"):
        known_files = workspace.read_table("input_files")
        new_files = listing.join(known_files, listing.columns, "left_anti")
        if changed_file := new_files.join(known_files, "path", "left_semi").first():
            raise ChangedInputError(
                f"{changed_file.path} has changed since the stream in {workspace.root} saw it. "
                "Give the stream a new output folder."
            )
    workspace.append_table("input_files", new_files)
    return max(1, get_staged_size(listing).rows)


def backfill(data_dir: str, sink: Sink, batches: int) -> DataFrame:
    """Stream unprocessed input into the sink without copying it, and return the result.

    Each call reads all files that have landed since the previous call, and an interrupted call
    resumes from its checkpoint. Overwriting a known file is an error. ``batches`` only controls how
    the input is grouped: by file if there are enough files and that splits no delivery that must
    arrive in a single batch, and otherwise by delivery.
    """
    spark = sink.workspace.spark
    table_path = input_path(data_dir, sink.input_table)
    register_files = partial(_register_input_files, sink)

    if sink.input_table == "trip_csv_lines" and not files.exists(spark, table_path):
        for name, recursive in _CSV_FOLDERS.items():
            if files.exists(spark, landing_dir := f"{data_dir}/{name}"):
                num_files = register_files(
                    landing_dir, pathGlobFilter="*.csv", recursiveFileLookup=recursive
                )
                run_available_now(
                    stream_csv_files(
                        landing_dir, sink, math.ceil(num_files / batches), recursive
                    )
                )
                return sink.read()

    files.require_path(spark, table_path, f"Input table '{sink.input_table}'")
    num_files = register_files(table_path)
    if (
        sink.arrives_whole
        and num_files > 1
        and _deliveries_span_files(sink, table_path)
    ):
        run_available_now(stream_table(table_path, sink, steps=batches))
    else:
        run_available_now(
            stream_table(
                table_path,
                sink,
                math.ceil(num_files / batches),
                math.ceil(batches / num_files),
            )
        )
    return sink.read()


def backfill_by_group(data_dir: str, sink: Sink, group_key: Column) -> DataFrame:
    """Stream a stored table as one micro-batch per ``group_key`` value, in lexicographic order.

    Use this for sinks whose result depends on batch boundaries. The source files cannot guarantee
    those, so the sink's input columns are copied once into a directory per group, and these are
    moved into the landing directory one at a time. An interrupted call resumes where it left off.
    Later calls may append new groups, but must not change the groups that have already landed.
    """
    spark = sink.workspace.spark
    landing_dir = sink.workspace.path("waves")
    df = read_input(spark, data_dir, sink.input_table).select(
        *sink.input_columns, concat_ws("", lit("w"), F.hex(group_key)).alias("wave")
    )
    checksums = dict(
        df.groupBy("wave").agg(row_checksum(*sink.input_columns)).collect()
    )
    landed_groups = [
        name for name in files.list_names(spark, landing_dir) if name.startswith("w")
    ]
    landed_checksums = [
        (name, files.read_text(spark, f"{landing_dir}/{name}/_checksum"))
        for name in landed_groups
    ]
    if sorted(checksums.items())[: len(landed_checksums)] != landed_checksums:
        raise ChangedInputError(
            f"Rows were added to or taken from waves that the stream in {sink.workspace.root} has "
            "passed. Give it a new output folder."
        )

    def process_available() -> None:
        run_available_now(stream_table(f"{landing_dir}/*", sink))

    if not checksums:
        # Write an empty batch so that the sink still creates its tables.
        df.write.parquet(f"{landing_dir}/nothing", mode="ignore")
    if files.exists(spark, landing_dir):
        process_available()
    if pending_groups := sorted(checksums)[len(landed_checksums) :]:
        staging_path = files.new_staging_path(landing_dir)
        df.filter(col("wave") >= pending_groups[0]).write.partitionBy("wave").parquet(
            staging_path
        )
        for name in pending_groups:
            files.write_text(
                spark, f"{staging_path}/wave={name}/_checksum", checksums[name]
            )
            files.move(spark, f"{staging_path}/wave={name}", f"{landing_dir}/{name}")
            process_available()
    return sink.read()
