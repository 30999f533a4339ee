"""Incremental updates of the daily counts from monthly deliveries, without a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spokecast.operators.joins import lookup_join
from spokecast.operators.ranking import compute_range_bounds
from spokecast.operators.staging import get_staged_size, stage
from spokecast.schemas import STATION_DAY_KEY
from spokecast.sources.tables import read_input
from spokecast.sources.upserts import UpsertTable, create_aggregate_table
from spokecast.sources.workspace import Workspace

_LEDGER_TABLE = "deliveries_so_far"


def open_count_table(workspace: Workspace) -> UpsertTable:
    """Open the upsert table of departure counts per station and day."""
    return create_aggregate_table(
        workspace.spark,
        workspace.path("merged_departures"),
        STATION_DAY_KEY,
        "date",
        departure_count="sum",
        file_count="sum",
        last_file="max",
    )


def get_merged_deliveries(workspace: Workspace) -> DataFrame:
    """Return the ``source_file`` of every delivery already merged into the stored counts."""
    next_version = open_count_table(workspace).next_version()
    ledger_paths = (
        [workspace.path(f"{_LEDGER_TABLE}/{next_version - 1}")] if next_version else []
    )
    return workspace.spark.read.schema("source_file string").parquet(*ledger_paths)


def merge_deliveries(workspace: Workspace, trips: DataFrame) -> None:
    """Upsert complete deliveries into the stored counts, skipping any that are already merged.

    Each ledger version lists all deliveries merged so far. It is written first but takes effect
    only once the matching table version is committed, so the two always stay consistent.
    """
    table = open_count_table(workspace)
    version = table.next_version()
    merged_files = get_merged_deliveries(workspace)
    if version:
        trips = lookup_join(
            trips, merged_files, "source_file", "left_anti", salt_by=["start_time"]
        )
    counts = stage(
        trips.groupBy(
            "source_file",
            expr("start_station_name AS station_name"),
            expr("date(start_time) AS date"),
        ).count()
    )
    if version and not get_staged_size(counts).rows:
        return
    ledger = counts.select("source_file").union(merged_files).distinct()
    workspace.write_table(f"{_LEDGER_TABLE}/{version}", ledger)
    updates = counts.dropna().selectExpr(
        *STATION_DAY_KEY,
        "count AS departure_count",
        "1L AS file_count",
        "source_file AS last_file",
    )
    table.upsert(updates, version)


def daily_departures_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the trip log's deliveries into the stored daily counts, and return those counts.

    Progress is committed in ``batches`` steps, oldest deliveries first. Each batch is cumulative,
    and the ledger filters out deliveries that are already merged. Late-arriving trips are counted
    on their start date.
    """
    workspace = Workspace(spark, out_dir)
    trips = read_input(spark, data_dir, "trips")
    for last_file in compute_range_bounds(trips, "source_file", batches)[:-1]:
        merge_deliveries(workspace, trips.filter(col("source_file") <= last_file))
    merge_deliveries(workspace, trips)
    return open_count_table(workspace).read()
