"""Jobs that count departures and publish the daily and hourly tables, partitioned by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokecast.operators import demand
from spokecast.schemas import STATION_DAY_KEY
from spokecast.session import run_concurrently
from spokecast.sources.tables import read_input
from spokecast.sources.workspace import Workspace

COUNT_PREVIEW_ROWS = 1_000
PREVIEW_ROWS = 10_000

# The two grains produce different rows, so each is written to its own table.
DAILY_TABLES = {"key": "daily_departures", "name": "daily_departures_by_name"}


def _publish_counts(
    workspace: Workspace, name: str, counts: DataFrame, order: tuple
) -> DataFrame:
    published = workspace.write_years(name, counts, order)
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_csv(
            f"{name}_preview", published, order, first=COUNT_PREVIEW_ROWS
        ),
        lambda: workspace.write_csv(
            f"{name}_summary", demand.summarize_counts(published)
        ),
    )
    return published


def publish_daily(
    workspace: Workspace, trips: DataFrame, grain: str = "key"
) -> DataFrame:
    """Write the daily table with a preview and summary statistics."""
    counts = demand.daily_counts(trips, grain)
    return _publish_counts(workspace, DAILY_TABLES[grain], counts, STATION_DAY_KEY)


def publish_hourly(workspace: Workspace, trips: DataFrame) -> DataFrame:
    """Write the hourly table with a preview and summary statistics."""
    counts = demand.hourly_counts(trips)
    return _publish_counts(
        workspace, "hourly_departures", counts, (*STATION_DAY_KEY, "hour")
    )


def publish_located(workspace: Workspace, trips: DataFrame) -> DataFrame:
    """Write station-days with positions and a preview, and report how many lack a position."""
    station_days, positions = demand.compute_days_and_positions(trips)
    name = "station_days_located"
    published = workspace.write_years(
        name, demand.attach_positions(station_days, positions), STATION_DAY_KEY
    )
    total_count, located_count, _ = run_concurrently(
        workspace.spark,
        station_days.count,
        published.count,
        lambda: workspace.write_csv(
            f"{name}_preview", published, STATION_DAY_KEY, first=PREVIEW_ROWS
        ),
    )
    workspace.report(
        name,
        {"rows": located_count, "rows_without_position": total_count - located_count},
    )
    return published


def daily_departures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, grain: str = "key"
) -> DataFrame:
    """Count and publish departures per station and day.

    Grain ``key`` groups by station name and position; grain ``name`` groups by name only.
    """
    return publish_daily(
        Workspace(spark, out_dir), read_input(spark, data_dir, "trips"), grain
    )


def hourly_departures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count and publish departures per station and wall-clock hour."""
    return publish_hourly(
        Workspace(spark, out_dir), read_input(spark, data_dir, "trips")
    )


def _union_summaries(tables: dict[str, DataFrame]) -> DataFrame:
    first, *others = (
        demand.summarize_counts(counts).select(lit(grain).alias("grain"), "*")
        for grain, counts in tables.items()
    )
    return first.unionByName(*others) if others else first


def publish_departures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, period: str = "both"
) -> DataFrame:
    """Publish the ``daily`` table, the ``hourly`` table or ``both``, and return summary stats."""
    publishers = {"daily": publish_daily, "hourly": publish_hourly}
    if period not in (*publishers, "both"):
        raise ValueError(
            f"The period must be 'daily', 'hourly' or 'both', not {period!r}"
        )
    workspace = Workspace(spark, out_dir)
    trips = read_input(spark, data_dir, "trips")
    selected_periods = publishers if period == "both" else [period]
    return _union_summaries(
        {name: publishers[name](workspace, trips) for name in selected_periods}
    )


def departure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the daily and hourly counts without publishing them."""
    trips = read_input(spark, data_dir, "trips")
    return _union_summaries(
        {"daily": demand.daily_counts(trips), "hourly": demand.station_hours(trips)}
    )


def station_days_located(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily departures joined with each station's median position."""
    return publish_located(
        Workspace(spark, out_dir), read_input(spark, data_dir, "trips")
    )


def active_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day with the number of stations that were active in its month."""
    return demand.attach_network_size(
        demand.station_days(read_input(spark, data_dir, "trips"))
    )


def approx_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's median position using a fixed-size sketch."""
    return demand.approx_median_positions(read_input(spark, data_dir, "trips"))
