"""File listings as DataFrames, so that tasks can open raw files by path and seek within them."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from spokecast.operators.staging import get_staged_size, stage_with_metrics
from spokecast.sources import files
from spokecast.sources.task_files import digest_ranges, resolve_filesystem

# Whether to detect changes by content instead of modification time. Requires reading each file.
COMPARE_CONTENT_CONF = "spark.spokecast.compareContent"

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_TASK_BYTES = 64 << 20


def list_files(
    spark: SparkSession, folder: str, suffix: str, recursive: bool = False
) -> DataFrame:
    """List each file's relative ``name``, ``size``, ``modified`` time and base ``folder`` URI.

    As in Spark's file sources, files and subdirectories starting with ``.`` or ``_`` are ignored.
    Unlike in Spark, empty files are included so that failed downloads can be reported. If the path
    points to a file, only that file is listed.
    """
    files.require_path(spark, folder, f"The folder of {suffix} files")
    uri = files.to_uri(spark, folder)
    file_system, root = resolve_filesystem(uri)
    if (root_info := file_system.get_file_info(root)).is_file:
        uri = uri.rpartition("/")[0]
        root = root.rpartition("/")[0]
        file_infos = [root_info]
    else:
        file_infos = file_system.get_file_info(
            fs.FileSelector(root, recursive=recursive)
        )
    entries = []
    for info in file_infos:
        name = info.path.removeprefix(root).lstrip("/")
        is_hidden = any(part.startswith((".", "_")) for part in name.split("/"))
        if info.is_file and name.endswith(suffix) and not is_hidden:
            entries.append({"name": name, "size": info.size, "modified": info.mtime_ns})
    listing = spark.createDataFrame(pa.Table.from_pylist(entries, _LISTING_SCHEMA))
    return listing.withColumn("folder", lit(uri))


def repartition_by_size(df: DataFrame, size_expr: str) -> DataFrame:
    """Stage rows that each reference ``size_expr`` bytes of a file, and repartition by total bytes.

    Spark would size partitions by the rows themselves and assign them all to a single task.
    """
    df, metrics = stage_with_metrics(df, bytes=expr(f"coalesce(sum({size_expr}), 0)"))
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, metrics["bytes"] // _TASK_BYTES
    )
    return df.repartition(max(1, min(num_tasks, get_staged_size(df).rows)))


def is_content_comparison_enabled(spark: SparkSession) -> bool:
    """Return whether the session detects file changes by comparing content."""
    value = spark.conf.get(COMPARE_CONTENT_CONF, "false").lower()
    if value not in ("true", "false"):
        raise ValueError(f"{COMPARE_CONTENT_CONF} must be true or false, not {value!r}")
    return value == "true"


def with_version_stamps(
    listing: DataFrame, range_bytes: int = _TASK_BYTES
) -> DataFrame:
    """Add a numeric ``stamp`` column to a listing that changes when a file's content changes.

    The stamp is the modification time, or a content digest if ``is_content_comparison_enabled`` is
    true. A digest detects copies that preserve an old timestamp and ignores identical re-downloads.
    Large files are hashed in parallel by byte range.
    """
    if not is_content_comparison_enabled(listing.sparkSession):
        return listing.withColumn("stamp", col("modified"))
    file_keys = ["folder", "name", "size"]
    ranges = (
        listing.select(*file_keys)
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(size - 1, 0), {range_bytes}L)) AS start",
        )
        .selectExpr("*", f"least(start + {range_bytes}, size) AS end")
    )
    hashed = repartition_by_size(ranges, "end - start").mapInArrow(
        digest_ranges,
        "folder string, name string, size long, start long, end long, digest binary",
    )
    stamps = hashed.groupBy(*file_keys).agg(
        expr("bit_xor(xxhash64(start, digest)) AS stamp")
    )
    return listing.join(stamps, file_keys)
