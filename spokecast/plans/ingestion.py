"""Jobs that ingest trip data from downloaded archives and raw files into a cleaned table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spokecast.operators import cleaning
from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import cached
from spokecast.schemas import TRIP_COLUMNS, TRIP_FIELDS
from spokecast.session import new_scratch_path, run_concurrently
from spokecast.settings import SERVICE_AREA, Bounds
from spokecast.sources import archives, csv_files, files, trip_files
from spokecast.sources.tables import read_input
from spokecast.sources.workspace import Workspace

# The source file and line number break ties, so even a heavily duplicated trip can span output files.
TIME_ORDER = ("start_time", "source_file", "line_no")


class CleaningResult(NamedTuple):
    """Outputs of cleaning a set of trip files. ``trips`` retains the ``line_no`` column."""

    trips: DataFrame
    audit: DataFrame
    unreadable: DataFrame


@contextmanager
def cleaning_of(
    lines: DataFrame, area: Bounds = SERVICE_AREA, keep_extras: bool = False
) -> Iterator[CleaningResult]:
    """Clean trip files, keeping their parsed rows cached while the results are being written."""
    layouts = trip_files.infer_file_layouts(lines)
    passthrough_columns = ["line_no", "extra_fields"] if keep_extras else ["line_no"]
    with cached(trip_files.parse_lines(lines, layouts, keep_extras)) as parsed:
        file_statuses = trip_files.validate_files(parsed, layouts)
        flagged_trips = cleaning.with_reject_reason(
            trip_files.filter_readable_trips(parsed, file_statuses), area
        )
        yield CleaningResult(
            cleaning.clean_trips(flagged_trips, passthrough_columns),
            cleaning.cleaning_audit(flagged_trips, file_statuses),
            trip_files.unreadable_files(file_statuses),
        )


def publish_cleaned_trips(
    workspace: Workspace,
    lines: DataFrame,
    area: Bounds = SERVICE_AREA,
    keep_extras: bool = False,
) -> DataFrame:
    """Write the cleaned trips, the cleaning audit and the list of unreadable files.

    Trips are partitioned by year and sorted by start time.
    """
    drop_columns = [] if keep_extras else ["line_no"]
    with cleaning_of(lines, area, keep_extras) as result:
        return run_concurrently(
            workspace.spark,
            lambda: workspace.write_years(
                "cleaned_trips", result.trips, TIME_ORDER, drop_columns
            ),
            lambda: workspace.write_csv(
                "cleaning_audit", result.audit, ["source_file"]
            ),
            lambda: workspace.set_aside("unreadable_files", result.unreadable),
        )[0]


def land_archives(
    workspace: Workspace,
    downloads: DataFrame,
    first_month: str = archives.FIRST_MONTH,
    last_month: str = archives.LAST_MONTH,
) -> DataFrame:
    """Extract archives into ``landing`` and report corrupt archives and orphaned files."""
    landing_dir = workspace.path("landing")
    is_rerun = files.exists(workspace.spark, landing_dir)
    archive_selection = archives.select_archives(downloads, first_month, last_month)
    extraction_results = archives.extract_archives(
        downloads, archive_selection, landing_dir
    )
    corrupt_archives = extraction_results.filter("status = 'corrupt'").select(
        "archive_path"
    )
    workspace.set_aside("corrupt_archives", corrupt_archives)
    if is_rerun:
        workspace.set_aside(
            "unclaimed_files", archives.unclaimed_files(extraction_results, landing_dir)
        )
    return extraction_results


def unpack_trip_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = archives.FIRST_MONTH,
    last_month: str = archives.LAST_MONTH,
) -> DataFrame:
    """Extract one archive per feed and month into ``landing`` and return each archive's status.

    Corrupt archives are reported and skipped. A rerun skips files that are already extracted and
    reports those whose source archive is no longer selected.
    """
    workspace = Workspace(spark, out_dir)
    downloads = read_input(spark, data_dir, "trip_archives")
    return land_archives(workspace, downloads, first_month, last_month).drop(
        "landed_as"
    )


def _parse_typed_trips(
    workspace: Workspace, lines: DataFrame, keep_extras: bool
) -> DataFrame:
    layouts = trip_files.infer_file_layouts(lines)
    parsed = trip_files.parse_lines(lines, layouts, keep_extras)
    file_statuses = trip_files.validate_files(parsed, layouts)
    workspace.set_aside("unreadable_files", trip_files.unreadable_files(file_statuses))
    return trip_files.filter_readable_trips(parsed, file_statuses)


def read_trip_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_extras: bool = False,
) -> DataFrame:
    """Read all trip files into one typed, unvalidated table, using each file's own header.

    Unreadable files are reported and skipped. With ``keep_extras``, unrecognized columns are
    preserved in ``extra_fields``.
    """
    lines = read_input(spark, data_dir, "trip_csv_lines")
    trips = _parse_typed_trips(Workspace(spark, out_dir), lines, keep_extras)
    return trips.select(*TRIP_COLUMNS, *(["extra_fields"] if keep_extras else []))


def read_trip_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_bytes: int = csv_files.SPLIT_BYTES,
) -> DataFrame:
    """Read the CSV files directly under ``data_dir`` as typed trips with record numbers.

    Multiline quoted fields are supported and keep their line breaks. ``record_no`` identifies the
    source record regardless of how many lines earlier records span. Unreadable files are reported
    and skipped.
    """
    lines = csv_files.read_csv_folder(spark, data_dir, split_bytes=split_bytes)
    trips = _parse_typed_trips(Workspace(spark, out_dir), lines, keep_extras=False)
    return trips.select("source_file", "record_no", *TRIP_FIELDS)


def clean_trip_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    area: Bounds = SERVICE_AREA,
    keep_extras: bool = False,
) -> DataFrame:
    """Build the cleaned trip table from the trip files, with an audit of rejected rows.

    With ``keep_extras``, each trip also retains its ``line_no`` and any unrecognized columns in
    ``extra_fields``.
    """
    lines = read_input(spark, data_dir, "trip_csv_lines")
    return publish_cleaned_trips(Workspace(spark, out_dir), lines, area, keep_extras)


def trip_extra_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    area: Bounds = SERVICE_AREA,
) -> DataFrame:
    """Clean the trip files, preserving and listing any columns that a feed adds or misspells.

    Returns one row per cleaned trip and unrecognized column in its source file. Raw values are
    preserved, except that null tokens are converted to null.
    """
    return clean_trip_files(
        spark, data_dir, out_dir, area, keep_extras=True
    ).selectExpr(
        "source_file",
        "line_no",
        "inline(extra_fields)",
        "start_time",
        "start_station_name",
    )


def trip_file_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    area: Bounds = SERVICE_AREA,
) -> DataFrame:
    """Count rejected rows per trip file, attributing each to the first validation rule it fails."""
    lines = read_input(spark, data_dir, "trip_csv_lines")
    layouts = trip_files.infer_file_layouts(lines)
    unvalidated_columns = set(TRIP_FIELDS) - set(cleaning.VALIDATED_COLUMNS)
    with cached(
        trip_files.parse_lines(lines, layouts).drop(*unvalidated_columns)
    ) as parsed:
        file_statuses = trip_files.validate_files(parsed, layouts)
        flagged_trips = cleaning.with_reject_reason(
            trip_files.filter_readable_trips(parsed, file_statuses), area
        )
        audit = cleaning.cleaning_audit(flagged_trips, file_statuses)
        return Workspace(spark, out_dir).export(
            "cleaning_audit", audit, ["source_file"]
        )


def sort_trip_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sort each trip file by start station into ``sorted`` and return each data line's new position.

    Files that are unreadable or have no station column are reported and skipped.
    """
    workspace = Workspace(spark, out_dir)
    lines = read_input(spark, data_dir, "trip_csv_lines")
    layouts = trip_files.infer_file_layouts(lines)
    parts_dir = new_scratch_path(spark, "sorted-parts")
    sorted_lines = trip_files.sort_lines(lines, layouts, parts_dir)
    skipped_files = trip_files.find_unsortable_files(sorted_lines, layouts)
    output_lines = lookup_join(
        sorted_lines, skipped_files, "source_file", "left_anti", salt_by=["line_no"]
    )
    run_concurrently(
        spark,
        lambda: trip_files.write_sorted_files(
            output_lines, parts_dir, workspace.path("sorted")
        ),
        lambda: workspace.set_aside("unsorted_files", skipped_files),
    )
    return output_lines.filter("is_data").select(
        "source_file", "position", "line_no", "station_name"
    )


def trip_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    area: Bounds = SERVICE_AREA,
) -> DataFrame:
    """Split the typed trips into valid and quarantine tables and return the quarantined rows."""
    workspace = Workspace(spark, out_dir)
    flagged_trips = cleaning.with_reject_reason(
        read_input(spark, data_dir, "trips"), area
    )
    valid_trips = flagged_trips.filter("reject_reason IS NULL").drop("reject_reason")
    return run_concurrently(
        spark,
        lambda: workspace.write_table(
            "quarantine", flagged_trips.filter("reject_reason IS NOT NULL")
        ),
        lambda: workspace.write_table("valid_trips", valid_trips),
    )[0]
