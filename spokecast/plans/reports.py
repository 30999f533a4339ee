"""Jobs that summarize trip data and demand over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokecast.functions.calendar import year_period
from spokecast.operators import demand, diagnostics, reports
from spokecast.settings import TEST_YEAR
from spokecast.sources.tables import read_input, read_trips_in_periods
from spokecast.sources.workspace import Workspace


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and station ID counts of the trip table."""
    return reports.summarize_trips(read_input(spark, data_dir, "trips"))


def yearly_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export trip counts, active stations and growth per year."""
    yearly_stats = reports.compute_yearly_growth(read_input(spark, data_dir, "trips"))
    return Workspace(spark, out_dir).export("yearly_statistics", yearly_stats, ["year"])


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departures per station-day for each day of the week."""
    return reports.compute_weekday_means(
        demand.station_days(read_input(spark, data_dir, "trips"))
    )


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departures per station-day for each month, split by weekday and weekend."""
    return reports.compute_monthly_means(
        demand.station_days(read_input(spark, data_dir, "trips"))
    )


def daily_pattern_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a summary of weekday and weekend demand and of the busiest days and months."""
    summary = reports.daily_patterns(
        demand.station_days(read_input(spark, data_dir, "trips"))
    )
    return Workspace(spark, out_dir).export("daily_patterns", summary)


def holiday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's departures with the other days in the same month."""
    return reports.compute_holiday_effect(
        demand.count_system_daily_departures(read_input(spark, data_dir, "trips"))
    )


def typical_hourly_profile(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Compute mean system-wide departures per hour for weekdays and weekends in ``year``."""
    trips = read_trips_in_periods(spark, data_dir, year_period(year))
    return diagnostics.compute_hourly_profile(
        demand.count_system_hourly_departures(trips), year
    )


def station_activity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a summary of departure concentration across stations and of network growth."""
    summary = reports.station_activity(
        demand.compute_station_totals(read_input(spark, data_dir, "trips"))
    )
    return Workspace(spark, out_dir).export("station_activity", summary)


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations in each bin of lifetime departures."""
    return reports.count_by_activity_band(
        demand.compute_station_totals(read_input(spark, data_dir, "trips"))
    )
