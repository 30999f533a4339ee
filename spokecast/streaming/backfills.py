"""Backfill jobs that stream a stored input table into a sink and return the resulting table.

To keep a table up to date as new files land, pass the same sink to ``feeds.stream_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring

from spokecast.sources.tables import read_input
from spokecast.sources.workspace import Workspace
from spokecast.streaming import sinks, stateful
from spokecast.streaming.feeds import backfill, backfill_by_group


def _stream_workspace(
    spark: SparkSession, out_dir: str | None, stream: str
) -> Workspace:
    return Workspace(spark, Workspace(spark, out_dir).path(f"streams/{stream}"))


def stream_clean_trip_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Clean trip files as they land, appending valid trips and audit records exactly once."""
    sink = sinks.CleanedTrips(_stream_workspace(spark, out_dir, "cleaned_trips"))
    return backfill(data_dir, sink, batches)


def stream_daily_departures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain departure counts per station and day, including arbitrarily late trips."""
    sink = sinks.DailyDepartures(_stream_workspace(spark, out_dir, "daily_departures"))
    return backfill(data_dir, sink, batches)


def stream_hourly_departures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain departure counts per station and hour, including arbitrarily late trips."""
    sink = sinks.HourlyDepartures(
        _stream_workspace(spark, out_dir, "hourly_departures")
    )
    return backfill(data_dir, sink, batches)


def stream_station_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain the station registry and queue new stations for enrichment."""
    sink = sinks.StationRegistry(_stream_workspace(spark, out_dir, "station_registry"))
    return backfill(data_dir, sink, batches)


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert incoming API responses into the weather table, keeping the latest fetch."""
    sink = sinks.StationWeather(_stream_workspace(spark, out_dir, "weather"))
    return backfill(data_dir, sink, batches)


def stream_forecast_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Compare incoming trips with stored forecasts and flag days that are well below forecast."""
    forecasts = read_input(spark, data_dir, "station_forecasts")
    sink = sinks.ForecastMonitor(
        _stream_workspace(spark, out_dir, "forecast_monitor"), forecasts
    )
    return backfill(data_dir, sink, batches)


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grace_hours: int = 24,
) -> DataFrame:
    """Emit each station-hour once, when its window closes, and account for late trips.

    Trips are batched by delivery year, which is the prefix of the source file name. An hour is
    ``open`` until any trip has started ``grace_hours`` after its end. It then becomes
    ``published``, or ``missed`` if all of its trips arrived too late.
    """
    sink = stateful.ClosedHoursSink(
        _stream_workspace(spark, out_dir, "closed_hours"), grace_hours
    )
    return backfill_by_group(data_dir, sink, substring("source_file", 1, 4))


def stream_station_idle_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = 2,
    idle_hours: int = 24,
) -> DataFrame:
    """Track periods without departures, which may indicate an empty, broken or closed station.

    An idle period lasts longer than ``idle_hours``. Ongoing periods have a null ``idle_until``.
    """
    sink = stateful.IdlePeriodsSink(
        _stream_workspace(spark, out_dir, "idle_spells"), idle_hours
    )
    return backfill(data_dir, sink, batches)
