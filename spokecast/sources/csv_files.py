"""Read CSV files of any size in parallel, including files with multiline quoted fields.

Spark's built-in reader assigns each multiline file to a single task. Here a first pass scans each
split for both possible initial states: inside or outside quotes. A window over each file's splits
then resolves the actual states, which gives each task's starting byte offset and record numbers.
Later scans read exactly those byte ranges, so the boundaries do not depend on session settings and
no text is shuffled or copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.operators.staging import stage
from spokecast.sources import csv_ranges
from spokecast.sources.listings import list_files, repartition_by_size

SPLIT_BYTES = 8 << 20

# A record longer than this indicates a stray opening quote.
MAX_RECORD_BYTES = 64 << 20

_FILE_COLUMNS = ("source_file", "folder", "name", "size")


def _compute_split_ranges(listing: DataFrame, split_bytes: int) -> DataFrame:
    """Return the byte range of the records ending in each split, and its file's ``is_readable``."""
    splits = listing.selectExpr(
        *_FILE_COLUMNS,
        f"explode(sequence(0L, greatest(size - 1, 0), {split_bytes}L)) AS start",
    ).selectExpr("*", f"least(start + {split_bytes}, size) AS end")
    split_stats = repartition_by_size(splits, "end - start").mapInArrow(
        csv_ranges.describe_splits, from_arrow_schema(csv_ranges.SPLIT_SCHEMA)
    )

    file_window = Window.partitionBy("source_file")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def agg_preceding(agg_sql: str) -> Column:
        return coalesce(expr(agg_sql).over(preceding_window), lit(0))

    # A split toggles or preserves the quote state, or resets it if both initial states converge.
    is_reset = "from_outside.ends_inside = from_inside.ends_inside"
    starts_inside = (
        col("switches") - agg_preceding(f"max(IF({is_reset}, switches, 0))")
    ) % 2 == 1
    is_valid = (
        f"is_text AND (own.first_end - span_start > {MAX_RECORD_BYTES}) IS NOT TRUE"
    )
    is_clean_eof = "own.last_end <=> size AND NOT own.ends_inside"
    return stage(
        split_stats.withColumn(
            "switches", agg_preceding("count_if(from_outside.ends_inside)")
        )
        .withColumn("starts_inside", starts_inside)
        .withColumn("own", expr("IF(starts_inside, from_inside, from_outside)"))
        .withColumn("span_start", agg_preceding("max(own.last_end)"))
        .select(
            *_FILE_COLUMNS,
            col("span_start").alias("start"),
            col("own.last_end").alias("end"),
            "own.first_end",
            agg_preceding("sum(own.lines)").alias("lines_before"),
            agg_preceding("sum(own.records)").alias("records_before"),
            expr(f"every({is_valid})").over(file_window).alias("is_sound"),
            expr(f"any({is_clean_eof})").over(file_window).alias("is_closed"),
        )
        .withColumn("is_readable", expr("is_sound AND is_closed"))
    )


def read_csv_files(listing: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the lines of the listed files, each of which must have a unique ``source_file``.

    A line ends at an unquoted LF, CRLF or CR, so it holds a complete record. ``line_no`` numbers a
    file's lines from 1, and ``record_no`` its non-empty lines from 0. ``opens_file`` flags line 1,
    which can be selected without reading the other lines. A byte-order mark is stripped.

    A file that is empty, is not UTF-8, ends inside quotes or has a record over 64 MB yields a single
    empty line, and therefore no header. The read fails if a file's size changes while it is read.
    """

    def read_lines(ranges: DataFrame, is_first_line: bool) -> DataFrame:
        lines = ranges.mapInArrow(
            csv_ranges.cut_records, from_arrow_schema(csv_ranges.RECORD_SCHEMA)
        )
        return lines.withColumn("opens_file", lit(is_first_line))

    ranges = _compute_split_ranges(listing, split_bytes)
    valid_ranges = repartition_by_size(
        ranges.where("is_readable AND end IS NOT NULL"), "end - start"
    )
    first_lines = read_lines(
        valid_ranges.where("start = 0").withColumn("end", col("first_end")), True
    )
    placeholders = ranges.where("NOT is_readable").selectExpr(
        "source_file", "1L AS line_no", "'' AS line_text", "true AS opens_file"
    )
    remaining_lines = read_lines(valid_ranges, False).where("line_no > 1")
    return remaining_lines.union(first_lines).unionByName(
        placeholders.distinct(), allowMissingColumns=True
    )


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    recursive: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the lines of a folder's ``*.csv`` files, using relative paths as ``source_file``."""
    listing = list_files(spark, folder, ".csv", recursive)
    return read_csv_files(listing.withColumn("source_file", col("name")), split_bytes)
