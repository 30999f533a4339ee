"""Parse, validate and sort trip CSV files with varying layouts, read as a DataFrame of lines.

Each file's header is parsed into a row of column indexes that is joined to its lines. A single
query plan therefore handles any number of layouts, and large files are parsed one task per split.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from spokecast.functions import text
from spokecast.operators.joins import lookup_join
from spokecast.operators.ranking import SortOrder, with_rank_and_slice
from spokecast.operators.staging import stage, stage_with_metrics
from spokecast.schemas import TRIP_FIELDS
from spokecast.sources import files, task_files

# Header names of each trip column in the legacy and current CSV formats.
HEADER_ALIASES = {
    "ride_id": ("ride_id",),
    "bike_type": ("rideable_type",),
    "start_time": ("starttime", "started_at"),
    "end_time": ("stoptime", "ended_at"),
    "duration": ("tripduration",),
    "start_station_id": ("start station id", "start_station_id"),
    "start_station_name": ("start station name", "start_station_name"),
    "start_lat": ("start station latitude", "start_lat"),
    "start_lng": ("start station longitude", "start_lng"),
    "end_station_id": ("end station id", "end_station_id"),
    "end_station_name": ("end station name", "end_station_name"),
    "end_lat": ("end station latitude", "end_lat"),
    "end_lng": ("end station longitude", "end_lng"),
    "user_type": ("usertype", "member_casual"),
    "bike_id": ("bikeid",),
    "birth_year": ("birth year",),
    "gender": ("gender",),
    "postal_code": ("postal code",),
}

# Accepted names of the column that raw files are sorted by, in priority order.
SORT_COLUMN_NAMES = ("start_station_name", "start station name", "start Station name")

# Cleaning needs to distinguish a column that is missing from a file from one that is null.
_LAYOUT_FLAGS = {
    "has_coordinates": ("start_lat", "start_lng", "end_lat", "end_lng"),
    "has_start_key": ("start_station_name", "start_lat", "start_lng"),
    "has_end_key": ("end_station_name", "end_lat", "end_lng"),
}

_HAS_TOO_MANY_FIELDS = "size(fields) > width"

# Partition key for one task's sorted lines of one file. A file's keys sort in line order.
_PART_KEY = "md5(source_file) || '-' || lpad(_slice, 10, '0')"

_PARSERS = {
    "string": text.parse_text,
    "double": text.parse_number,
    "timestamp_ntz": text.parse_time,
}


def _places(names: tuple[str, ...]) -> str:
    """Build SQL for the zero-based index of each name in the header, or null if it is missing."""
    return ", ".join(
        f"int(nullif(array_position(names, '{name}'), 0) - 1)" for name in names
    )


def _extra_columns_sql() -> str:
    """Build SQL for the position and name of each unrecognized header column."""
    known_names = tuple(name for names in HEADER_ALIASES.values() for name in names)
    numbered_sql = (
        "transform(names, (name, i) -> (i + 1 AS column_no, name AS column_name))"
    )
    return f"filter({numbered_sql}, field -> field.column_name NOT IN {known_names})"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's layout from its first non-empty line in ``lines``."""
    first_line = F.min(when(col("line_text") != "", struct("line_no", "line_text")))
    index_exprs = (
        f"array_min(array({_places(names)})) AS {column}_at"
        for column, names in HEADER_ALIASES.items()
    )
    flag_exprs = (
        " AND ".join(f"{column}_at IS NOT NULL" for column in required_columns)
        + f" AS {flag}"
        for flag, required_columns in _LAYOUT_FLAGS.items()
    )
    return (
        lines.groupBy("source_file")
        .agg(first_line.alias("first"))
        .withColumn("header", regexp_replace("first.line_text", "^\ufeff", ""))
        .withColumn("names", text.split_csv_line("header"))
        .selectExpr(
            "source_file",
            "first.line_no AS header_line",
            "size(names) AS width",
            f"coalesce({_places(SORT_COLUMN_NAMES)}) AS sort_index",
            f"{_extra_columns_sql()} AS extra_columns",
            *index_exprs,
        )
        .selectExpr("*", *flag_exprs)
    )


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer each CSV's ``header_line``, ``width``, ``<column>_at`` indexes and ``extra_columns``.

    The header is almost always line 1, which a scan can find without reading the remaining text.
    The rest of a file is searched only if that line is blank.
    """
    lines = lines.filter(col("source_file").endswith(".csv"))
    if "opens_file" in lines.columns:
        first_lines = lines.filter("opens_file")
    else:
        all_files = lines.select("source_file").distinct()
        first_lines = lines.filter("line_no <= 1").unionByName(
            all_files, allowMissingColumns=True
        )
    layouts, metrics = stage_with_metrics(
        _parse_headers(first_lines), blank_starts=expr("count_if(header_line IS NULL)")
    )
    if not metrics["blank_starts"]:
        return layouts
    missing_headers = layouts.filter("header_line IS NULL")
    candidates = lookup_join(
        lines, missing_headers, "source_file", "left_semi", salt_by=["line_no"]
    )
    return stage(
        layouts.filter("header_line IS NOT NULL").unionByName(
            _parse_headers(candidates)
        )
    )


def _split_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split non-empty lines, including headers, into ``fields`` and join their file's layout."""
    non_empty = lines.filter("line_text != ''")
    return lookup_join(
        non_empty, layouts, "source_file", salt_by=["line_no"]
    ).withColumns(
        {
            "fields": text.split_csv_line("line_text"),
            "is_data": expr("line_no > header_line"),
        }
    )


def parse_lines(
    lines: DataFrame, layouts: DataFrame, keep_extras: bool = False
) -> DataFrame:
    """Parse data lines into typed rows, with the flags that ``validate_files`` and cleaning need.

    With ``keep_extras``, ``extra_fields`` holds the ``column_no``, ``column_name`` and string
    ``value`` of each unrecognized column. It is an array, not a map, because names may repeat.
    """
    passthrough = [
        name
        for name in ("source_file", "line_no", "record_no")
        if name in lines.columns
    ]
    if keep_extras:
        value_sql = text.null_if_token_sql("get(fields, c.column_no - 1)")
        field_sql = f"(c.column_no AS column_no, c.column_name AS column_name, {value_sql} AS value)"
        passthrough.append(
            f"transform(extra_columns, c -> {field_sql}) AS extra_fields"
        )
    raw = (
        _split_lines(lines, layouts)
        .filter("is_data")
        .selectExpr(
            *passthrough,
            *(f"get(fields, {name}_at) AS {name}" for name in TRIP_FIELDS),
            *_LAYOUT_FLAGS,
            f"{_HAS_TOO_MANY_FIELDS} AS is_too_wide",
        )
    )
    typed = {name: _PARSERS[dtype](name) for name, dtype in TRIP_FIELDS.items()}
    return raw.withColumns(
        {**typed, "states_duration": text.parse_text("duration").isNotNull()}
    )


def validate_files(parsed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the ``is_readable`` and ``has_durations`` flags for each CSV file.

    A file is unreadable if it has no header, or if any line has more fields than the header, since
    its values may then be misaligned with their columns.
    """
    file_flags = parsed.groupBy("source_file").agg(
        F.max("is_too_wide").alias("is_too_wide"),
        F.max("states_duration").alias("has_durations"),
    )
    return stage(
        layouts.join(file_flags, "source_file", "left").selectExpr(
            "source_file",
            "header_line IS NOT NULL AND is_too_wide IS NOT TRUE AS is_readable",
            "has_durations IS TRUE AS has_durations",
        )
    )


def unreadable_files(file_status: DataFrame) -> DataFrame:
    """Return the names of the files that were skipped as unreadable."""
    return file_status.filter("NOT is_readable").select("source_file")


def filter_readable_trips(parsed: DataFrame, file_status: DataFrame) -> DataFrame:
    """Keep rows from readable files. Derive durations from timestamps only if a file has none."""
    elapsed_sql = "double(CAST(end_time - start_time AS decimal(18, 6)))"
    return (
        lookup_join(parsed, file_status, "source_file", salt_by=["line_no"])
        .filter("is_readable")
        .withColumn("duration", expr(f"IF(has_durations, duration, {elapsed_sql})"))
        .drop("is_too_wide", "states_duration", "is_readable", "has_durations")
    )


def write_sorted_parts(lines: DataFrame, order: SortOrder, parts: str) -> DataFrame:
    """Sort and write each file's lines, and return them with a zero-based ``position``.

    The sorted lines are written once, to the new directory ``parts``, and positions are derived
    from the row counts of its partitions.
    """

    def write_partitions(sorted_df: DataFrame) -> DataFrame:
        keyed = sorted_df.withColumn("piece", expr(_PART_KEY)).sortWithinPartitions(
            "piece", "_row"
        )
        keyed.write.partitionBy("piece").parquet(parts)
        return lines.sparkSession.read.schema(keyed.schema).parquet(parts)

    ranked = with_rank_and_slice(
        lines, ["source_file"], order, "rank", store=write_partitions
    )
    return ranked.withColumn("position", col("rank") - 1).drop("rank")


def sort_lines(lines: DataFrame, layouts: DataFrame, parts: str) -> DataFrame:
    """Write each file's non-empty lines to ``parts``, sorted by start station with the header first.

    Station names are unquoted but not trimmed, and nulls sort last.
    """
    keyed = _split_lines(lines, layouts).select(
        "source_file",
        "is_data",
        text.parse_text("get(fields, sort_index)").alias("station_name"),
        "line_no",
        "line_text",
        expr(f"{_HAS_TOO_MANY_FIELDS} AS is_too_wide"),
    )
    return write_sorted_parts(
        keyed, ["is_data", asc_nulls_last("station_name"), "line_no"], parts
    )


def find_unsortable_files(sorted_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the files that are unreadable or lack a sort column, each with its ``skip_reason``."""
    file_flags = sorted_lines.groupBy("source_file").agg(
        F.max("is_too_wide").alias("is_too_wide")
    )
    reason = """CASE WHEN header_line IS NULL OR is_too_wide THEN 'unreadable'
                     WHEN sort_index IS NULL THEN 'no_station_column' END AS skip_reason"""
    reasons = layouts.join(file_flags, "source_file", "left").selectExpr(
        "source_file", reason
    )
    return stage(reasons.filter("skip_reason IS NOT NULL"))


def write_sorted_files(sorted_lines: DataFrame, parts: str, output_dir: str) -> None:
    """Write each file in the result of ``write_sorted_parts`` as one CSV under its original name.

    Each file's partitions are already sorted, so they are concatenated in order in constant memory.
    """
    spark = sorted_lines.sparkSession
    file_parts = (
        sorted_lines.select("source_file", "_slice")
        .distinct()
        .groupBy("source_file")
        .agg(sort_array(collect_list(expr(_PART_KEY))).alias("pieces"))
    )
    concat_parts = partial(
        task_files.join_parts,
        parts=files.to_uri(spark, parts),
        target=files.to_uri(spark, output_dir),
    )
    repartitioned = file_parts.repartition(spark.sparkContext.defaultParallelism)
    repartitioned.mapInArrow(concat_parts, file_parts.schema).write.format("noop").mode(
        "append"
    ).save()
