"""Incremental store of cleaned trips and daily counts, synced with a folder of downloaded archives.

Each stored trip records its source archive, and a ledger tracks each selected archive's size,
version stamp and trip years. A refresh diffs the folder against the ledger, extracts only new
archives, and rewrites only the year partitions that gain or lose trips. A single commit then
updates all tables atomically.

``open_store`` exposes the tables ``trips``, ``station_days``, ``archives`` (the ledger) and
``files`` (the cleaning audit). The last two are partitioned by the year in the archive's file name.
Other jobs use the stored trips as their trip log.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from spokecast.operators import demand
from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import get_staged_size, stage
from spokecast.plans.ingestion import TIME_ORDER, cleaning_of
from spokecast.schemas import STATION_DAY_KEY
from spokecast.settings import SERVICE_AREA, Bounds
from spokecast.sources import archives, files
from spokecast.sources.listings import with_version_stamps
from spokecast.sources.snapshots import Snapshot
from spokecast.sources.workspace import SortOrder, Stage, Workspace

log = logging.getLogger(__name__)

# Join key for change detection: an archive is unchanged if all of these match its ledger entry.
_ARCHIVE_IDENTITY_COLUMNS = ["archive_path", "size", "stamp", "cleaned_for"]

# Members are at the archive root, so their file names contain no slash.
_ARCHIVE_PATH_SQL = "regexp_extract(source_file, '(?s)^(.*)/', 1)"
_ARCHIVE_YEAR_SQL = "int(left(substring_index(archive_path, '/', -1), 4))"


def open_store(workspace: Workspace) -> Snapshot:
    """Return the latest snapshot of the workspace's archive store."""
    return Snapshot.latest(workspace.spark, workspace.path("archive_store"))


def _years(column: str, *ledgers: DataFrame) -> set[int]:
    """Collect the distinct years in an array column across all given ledgers."""
    year_dfs = (
        ledger.selectExpr(f"explode({column})").distinct() for ledger in ledgers
    )
    return {year for df in year_dfs for (year,) in df.collect()}


def _build_ledger_entries(
    new_archives: DataFrame, extraction_results: DataFrame, trips: DataFrame
) -> DataFrame:
    statuses = extraction_results.select("archive_path", "status").distinct()
    trip_years = trips.groupBy("archive_path").agg(
        collect_set("year").alias("trip_years")
    )
    entries = new_archives.select(*_ARCHIVE_IDENTITY_COLUMNS).join(
        statuses, "archive_path"
    )
    return stage(
        entries.join(trip_years, "archive_path", "left").withColumn(
            "year", expr(_ARCHIVE_YEAR_SQL)
        )
    )


def _commit_changes(
    store: Snapshot, new_archives: DataFrame, removed_archives: DataFrame, area: Bounds
) -> Snapshot:
    """Commit a snapshot that adds rows from new archives and deletes rows from removed ones."""
    removed_paths = stage(removed_archives.select("archive_path"))

    def rewrite_partitions(
        snapshot: Snapshot,
        table: str,
        years: Collection[int],
        rows: DataFrame,
        order: SortOrder,
    ) -> Snapshot:
        if table in snapshot.tables:
            retained_rows = lookup_join(
                snapshot.read(table, years),
                removed_paths,
                "archive_path",
                "left_anti",
                order,
            )
            rows = rows.unionByName(retained_rows)
        return snapshot.with_years(table, years, rows, order)

    with files.scratch_folder(store.spark, "unpacked") as landing_dir:
        extraction_results = stage(archives.extract_members(new_archives, landing_dir))
        with cleaning_of(
            archives.read_extracted_files(extraction_results, landing_dir), area
        ) as cleaned:
            trips = cleaned.trips.withColumn("archive_path", expr(_ARCHIVE_PATH_SQL))
            audit = cleaned.audit.withColumn("archive_path", expr(_ARCHIVE_PATH_SQL))
            audit = audit.withColumn("year", expr(_ARCHIVE_YEAR_SQL))
            entries = _build_ledger_entries(new_archives, extraction_results, trips)
            trip_years = _years("trip_years", entries, removed_archives)
            archive_years = _years("array(year)", entries, removed_archives)
            store = rewrite_partitions(store, "trips", trip_years, trips, TIME_ORDER)
            store = rewrite_partitions(
                store, "files", archive_years, audit, ["source_file"]
            )
    store = rewrite_partitions(
        store, "archives", archive_years, entries, ["archive_path"]
    )
    station_days = demand.station_days(store.read("trips", trip_years)).withColumn(
        "year", F.year("date")
    )
    return store.with_years(
        "station_days", trip_years, station_days, STATION_DAY_KEY
    ).commit()


def _report_faults(store: Snapshot) -> None:
    """Report all corrupt archives and unreadable files in the snapshot, not just the new ones."""
    corrupt_archives = (
        store.read("archives").filter("status = 'corrupt'").select("archive_path")
    )
    unreadable_files = (
        store.read("files").filter("status = 'unreadable'").select("source_file")
    )
    store_workspace = Workspace(store.spark, store.root)
    for name, rows in {
        "corrupt_archives": corrupt_archives,
        "unreadable_files": unreadable_files,
    }.items():
        write_report = partial(store_workspace.set_aside, name, rows)
        store_workspace.refresh(
            Stage(f"{name}.csv", write_report, settings=store.version)
        )


def _diff_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return old and new counts per station-day in either snapshot, joining only changed years."""
    old_partitions = before.year_folders("station_days")
    new_partitions = after.year_folders("station_days")
    unchanged_years = {
        year for year, _ in old_partitions.items() & new_partitions.items()
    }
    changed_years = {*old_partitions, *new_partitions} - unchanged_years
    # On the first run there are no previous counts, so compare against an empty DataFrame.
    previous_counts = (
        before.read("station_days", changed_years)
        if old_partitions
        else after.read("station_days", ())
    )
    diff = demand.compare_counts(
        previous_counts, after.read("station_days", changed_years)
    )
    return diff.unionByName(
        after.read("station_days", unchanged_years).selectExpr(
            *STATION_DAY_KEY,
            "departure_count AS previous_count",
            "departure_count",
            "'unchanged' AS change",
        )
    )


def refresh_archive_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = archives.FIRST_MONTH,
    last_month: str = archives.LAST_MONTH,
    area: Bounds = SERVICE_AREA,
) -> DataFrame:
    """Sync the stored trips and counts with the folder's ZIP files and return a diff of the counts.

    The resulting store matches a full rebuild from the same archives. When a different archive is
    selected for a month, the previous archive's trips are deleted, even if the new one is corrupt.
    If nothing changed, nothing is extracted or written. An interrupted refresh leaves the store
    unchanged.
    """
    workspace = Workspace(spark, out_dir)
    downloads = archives.read_archive_folder(spark, data_dir)
    selection = archives.select_archives(downloads, first_month, last_month).filter(
        "is_chosen"
    )
    selected_archives = downloads.join(selection, "archive_path").withColumn(
        "cleaned_for", lit(repr(area))
    )
    selected_archives = stage(with_version_stamps(selected_archives))

    before = after = open_store(workspace)
    empty_ledger = selected_archives.selectExpr(
        *_ARCHIVE_IDENTITY_COLUMNS, "array(0) AS trip_years", "0 AS year"
    ).limit(0)
    ledger = before.read("archives") if before.version else empty_ledger
    new_archives = stage(
        selected_archives.join(ledger, _ARCHIVE_IDENTITY_COLUMNS, "left_anti")
    )
    removed_archives = stage(
        ledger.join(selected_archives, _ARCHIVE_IDENTITY_COLUMNS, "left_anti")
    )
    log.info(
        "%d archives are new, %d withdrawn",
        get_staged_size(new_archives).rows,
        get_staged_size(removed_archives).rows,
    )
    if (
        get_staged_size(new_archives).rows
        or get_staged_size(removed_archives).rows
        or not before.version
    ):
        after = _commit_changes(before, new_archives, removed_archives, area)
    _report_faults(after)
    return _diff_counts(before, after)
