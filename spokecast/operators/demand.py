"""Aggregate departures by station and period, and compute station positions.

The count tables are sparse: a period without departures has no row, so means are taken over active
periods. Counts are partially aggregated before the shuffle, so busy stations do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hour,
    percentile_approx,
    trunc,
    when,
)

from spokecast.functions.calendar import DAY_ATTRIBUTES, calendar_columns, time_category
from spokecast.functions.geo import in_bounds, to_millidegrees
from spokecast.operators.joins import lookup_join
from spokecast.operators.quantiles import exact_quantiles, weighted_quantiles
from spokecast.operators.staging import stage
from spokecast.schemas import POSITION_COLUMNS, STATION_DAY_KEY
from spokecast.settings import SERVICE_AREA, Bounds

_MEDIAN_POSITION = {"latitude": ("start_lat", 0.5), "longitude": ("start_lng", 0.5)}
_HOURLY_ATTRIBUTES = tuple(name for name in DAY_ATTRIBUTES if name != "day_name")


def departures(trips: DataFrame) -> DataFrame:
    """Keep trips with a start time and station; add ``station_name``, ``date`` and ``hour``."""
    return trips.filter(
        "start_time IS NOT NULL AND start_station_name IS NOT NULL"
    ).withColumns(
        {
            "station_name": expr("start_station_name"),
            "date": expr("date(start_time)"),
            "hour": hour("start_time"),
        }
    )


def _count_by(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(expr("count(1) AS departure_count"))


def station_days(trips: DataFrame) -> DataFrame:
    """Count departures per station name and date, the grain of all models and reports."""
    return _count_by(departures(trips), *STATION_DAY_KEY)


def station_hours(trips: DataFrame) -> DataFrame:
    """Count departures per station name, date and hour."""
    return _count_by(departures(trips), *STATION_DAY_KEY, "hour")


def count_system_daily_departures(trips: DataFrame) -> DataFrame:
    """Count departures per date across all stations."""
    return _count_by(departures(trips), "date")


def count_system_hourly_departures(trips: DataFrame) -> DataFrame:
    """Count departures per date and hour across all stations."""
    return _count_by(departures(trips), "date", "hour")


def compute_station_totals(trips: DataFrame) -> DataFrame:
    """Return each station's lifetime ``departure_count`` and its first and last active year."""
    return (
        departures(trips)
        .groupBy("station_name")
        .agg(
            expr("count(1) AS departure_count"),
            expr("year(min(start_time)) AS first_year"),
            expr("year(max(start_time)) AS last_year"),
        )
    )


def daily_counts(trips: DataFrame, grain: str = "key") -> DataFrame:
    """Build the published daily count table, with calendar columns.

    Grain ``key`` groups by station name and rounded position, so a station that moved or has noisy
    coordinates can have several rows per date. Grain ``name`` gives one row per station name and
    date.
    """
    if grain not in ("key", "name"):
        raise ValueError(f"The grain must be 'key' or 'name', not {grain!r}")
    position_keys = (
        [to_millidegrees("start_lat"), to_millidegrees("start_lng")]
        if grain == "key"
        else []
    )
    counts = _count_by(departures(trips), *STATION_DAY_KEY, *position_keys)
    return counts.withColumns(calendar_columns("date")).select(
        *STATION_DAY_KEY, *DAY_ATTRIBUTES, "departure_count"
    )


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Build the published hourly count table, with calendar and time-of-day columns."""
    time_columns = {
        **calendar_columns("date", _HOURLY_ATTRIBUTES),
        "time_category": time_category("hour"),
    }
    counts = station_hours(trips).withColumns(time_columns)
    return counts.select(*STATION_DAY_KEY, "hour", *time_columns, "departure_count")


def filter_departures_in_area(
    trips: DataFrame, area: Bounds = SERVICE_AREA
) -> DataFrame:
    """Return departures whose start coordinates fall within ``area``."""
    return departures(trips).filter(in_bounds("start_lat", "start_lng", area))


def compute_station_positions(
    trips: DataFrame, area: Bounds = SERVICE_AREA
) -> DataFrame:
    """Compute each station's exact median start position, which is robust to outliers."""
    area_departures = filter_departures_in_area(trips, area)
    return stage(exact_quantiles(area_departures, ["station_name"], _MEDIAN_POSITION))


def compute_days_and_positions(
    trips: DataFrame, area: Bounds = SERVICE_AREA
) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``station_days`` and ``compute_station_positions`` from one scan."""
    coord_columns = ("start_lat", "start_lng")
    in_area = in_bounds("start_lat", "start_lng", area)
    group_columns = ("date", *coord_columns)
    counts = stage(
        departures(trips)
        .withColumns({coord: when(in_area, col(coord)) for coord in coord_columns})
        .groupingSets(
            [["station_name", column] for column in group_columns],
            "station_name",
            *group_columns,
        )
        .count()
    )
    daily_demand = counts.filter("date IS NOT NULL").selectExpr(
        *STATION_DAY_KEY, "count AS departure_count"
    )
    return daily_demand, stage(
        weighted_quantiles(counts, ["station_name"], _MEDIAN_POSITION)
    )


def approx_median_positions(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each station's median start position in one pass (rank error ``1/accuracy``)."""
    return (
        filter_departures_in_area(trips)
        .groupBy("station_name")
        .agg(
            count("*").alias("departure_count"),
            percentile_approx("start_lat", 0.5, accuracy).alias("latitude"),
            percentile_approx("start_lng", 0.5, accuracy).alias("longitude"),
        )
    )


def attach_positions(daily_demand: DataFrame, positions: DataFrame) -> DataFrame:
    """Add position and calendar columns to station-days, dropping stations without a position."""
    value_columns = [
        name for name in daily_demand.columns if name not in STATION_DAY_KEY
    ]
    located_days = lookup_join(daily_demand, positions, "station_name").select(
        *STATION_DAY_KEY, *POSITION_COLUMNS, *value_columns
    )
    return located_days.withColumns(calendar_columns("date"))


def build_located_days(trips: DataFrame) -> DataFrame:
    """Aggregate trips into station-days with position and calendar columns."""
    return attach_positions(*compute_days_and_positions(trips))


def filter_to_located_stations(daily_demand: DataFrame, trips: DataFrame) -> DataFrame:
    """Filter station-days to stations that have a position, without computing the position."""
    located_stations = (
        filter_departures_in_area(trips).select("station_name").distinct()
    )
    return lookup_join(daily_demand, located_stations, "station_name", "left_semi")


def attach_network_size(daily_demand: DataFrame) -> DataFrame:
    """Add ``active_stations_this_month``, the distinct count of station names in that month."""
    days_with_month = stage(daily_demand).withColumn(
        "month_start", trunc("date", "month")
    )
    network_sizes = days_with_month.groupBy("month_start").agg(
        count_distinct("station_name").alias("active_stations_this_month")
    )
    return lookup_join(
        days_with_month, network_sizes, "month_start", salt_by=["station_name"]
    ).drop("month_start")


def compare_counts(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join two daily tables, fill missing counts with 0 and classify each change."""
    previous_counts = previous.selectExpr(
        *STATION_DAY_KEY, "departure_count AS previous_count"
    )
    joined = previous_counts.join(
        current.select(*STATION_DAY_KEY, "departure_count"),
        list(STATION_DAY_KEY),
        "full",
    )
    change_sql = """CASE WHEN previous_count = 0 THEN 'added'
                     WHEN departure_count = 0 THEN 'removed'
                     WHEN previous_count = departure_count THEN 'unchanged'
                     ELSE 'changed' END"""
    return joined.fillna(0).withColumn("change", expr(change_sql))


def summarize_counts(counts: DataFrame) -> DataFrame:
    """Return one row of summary statistics for a daily or hourly count table.

    The exact median is safe to compute in a single task: with n trips in total, there are fewer
    than sqrt(2n) distinct positive counts.
    """
    frequencies = counts.groupBy("station_name", "departure_count").agg(
        expr("count(1) AS records"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
    )
    return frequencies.selectExpr(
        "coalesce(sum(records), 0) AS record_count",
        "count(DISTINCT station_name) AS station_count",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "datediff(max(last_date), min(first_date)) AS span_days",
        "sum(departure_count * records) AS total_departures",
        "sum(departure_count * records) / sum(records) AS mean_departures",
        "percentile(departure_count, 0.5, records) AS median_departures",
        "max(departure_count) AS max_departures",
        "min(departure_count) AS min_departures",
    )
