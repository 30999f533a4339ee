"""Build the station siting grid and add scenario features and observed demand to its cells."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from spokecast.functions.calendar import DAY_ATTRIBUTES, calendar_columns, in_year
from spokecast.functions.geo import grid_edge, grid_id
from spokecast.operators.demand import station_days, compute_station_positions
from spokecast.operators.joins import lookup_join
from spokecast.schemas import BBOX_COLUMNS, CENTER_COLUMNS, WEATHER_COLUMNS
from spokecast.settings import GridSpec

# Approximate, but sufficient for reporting grid dimensions.
KM_PER_DEGREE = 111

# Fallback when the scenario date has no observations: a dry, warm summer day.
DEFAULT_WEATHER = {
    "temperature_2m_max": 28,
    "temperature_2m_min": 20,
    "temperature_2m_mean": 24,
    "precipitation_sum": 0,
    "rain_sum": 0,
    "snowfall_sum": 0,
    "precipitation_hours": 0,
    "windspeed_10m_max": 15,
    "windgusts_10m_max": 25,
}


def build_grid_cells(spark: SparkSession, grid: GridSpec = GridSpec()) -> DataFrame:
    """Generate all cells with centres and bounds, in row-major order from the south-west."""
    row, column = col("grid_row"), col("grid_col")
    return (
        spark.range(grid.rows * grid.columns)
        .selectExpr(
            "id AS grid_id",
            f"int(id DIV {grid.columns}) AS grid_row",
            f"int(id % {grid.columns}) AS grid_col",
        )
        .withColumns(
            {
                "lat_min": grid_edge(row, grid.bounds.lat_min, grid.step),
                "lat_max": grid_edge(row + 1, grid.bounds.lat_min, grid.step),
                "lon_min": grid_edge(column, grid.bounds.lon_min, grid.step),
                "lon_max": grid_edge(column + 1, grid.bounds.lon_min, grid.step),
            }
        )
        .transform(with_centers)
        .select("grid_id", "grid_row", "grid_col", *CENTER_COLUMNS, *BBOX_COLUMNS)
    )


def with_centers(cells: DataFrame) -> DataFrame:
    """Add the centre coordinates of each cell's bounding box."""
    return cells.selectExpr(
        "*",
        "(lat_min + lat_max) / 2 AS center_lat",
        "(lon_min + lon_max) / 2 AS center_lon",
    )


def get_scenario_weather(
    days_with_weather: DataFrame, date: dt.date
) -> dict[str, float | None]:
    """Return mean weather across the stations active on ``date``, or the default if none were."""
    station_count, *means = (
        days_with_weather.filter(col("date") == date)
        .selectExpr("count(1)", *(f"avg({name})" for name in WEATHER_COLUMNS))
        .first()
    )
    return (
        dict(zip(WEATHER_COLUMNS, means, strict=True))
        if station_count
        else DEFAULT_WEATHER
    )


def with_scenario(
    cells: DataFrame, date: dt.date, weather: dict[str, float | None]
) -> DataFrame:
    """Add the same calendar and weather values to every cell, so only spatial features vary."""
    calendar_exprs = calendar_columns("date", (*DAY_ATTRIBUTES, "is_holiday"))
    weather_exprs = {
        name: lit(weather[name]).cast("double") for name in WEATHER_COLUMNS
    }
    return cells.withColumn("date", lit(date)).withColumns(
        {**calendar_exprs, **weather_exprs}
    )


def compute_station_demand(trips: DataFrame, year: int) -> DataFrame:
    """Return position, active days and mean departures per active day for a year's stations."""
    station_stats = (
        station_days(trips.filter(in_year("start_time", year)))
        .groupBy("station_name")
        .agg(
            count("*").alias("active_days"),
            avg("departure_count").alias("avg_departures"),
        )
    )
    return lookup_join(station_stats, compute_station_positions(trips), "station_name")


def assign_grid_ids(stations: DataFrame, grid: GridSpec = GridSpec()) -> DataFrame:
    """Add each station's ``grid_id``, or null if it is outside the grid."""
    return stations.withColumn("grid_id", grid_id("latitude", "longitude", grid))


def summarize_grid_coverage(
    positions: DataFrame, grid: GridSpec = GridSpec()
) -> DataFrame:
    """Return one row with the stations' bounding box and centroid, and the grid's dimensions."""
    bounds = grid.bounds
    lon_scale = math.cos(math.radians((bounds.lat_min + bounds.lat_max) / 2))
    return assign_grid_ids(positions, grid).selectExpr(
        "count(1) AS station_count",
        "count(grid_id) AS stations_on_grid",
        "min(latitude) AS lat_min",
        "max(latitude) AS lat_max",
        "min(longitude) AS lon_min",
        "max(longitude) AS lon_max",
        "avg(latitude) AS center_lat",
        "avg(longitude) AS center_lon",
        f"{grid.rows * grid.columns}L AS cell_count",
        "count(DISTINCT grid_id) AS cells_with_stations",
        f"{(bounds.lat_max - bounds.lat_min) * KM_PER_DEGREE}D AS grid_height_km",
        f"{(bounds.lon_max - bounds.lon_min) * KM_PER_DEGREE * lon_scale}D AS grid_width_km",
    )


def with_observed_demand(
    cells: DataFrame, station_demand: DataFrame, join_key: str
) -> DataFrame:
    """Add each cell's ``station_count`` and ``actual_demand`` (sum of ``avg_departures``)."""
    cell_demand = (
        station_demand.filter(f"{join_key} IS NOT NULL")
        .groupBy(join_key)
        .agg(
            F.sum("avg_departures").alias("actual_demand"),
            count("*").alias("station_count"),
        )
    )
    return lookup_join(cells, cell_demand, join_key, "left").fillna(
        0, ["actual_demand", "station_count"]
    )


def count_trip_ends_per_cell(
    trips: DataFrame, grid: GridSpec = GridSpec()
) -> DataFrame:
    """Count trip starts and ends per cell in a single scan, including those without a station."""
    endpoints = trips.selectExpr(
        """inline(array((true AS is_start, start_lat AS lat, start_lng AS lon),
                        (false AS is_start, end_lat AS lat, end_lng AS lon)))"""
    )
    return (
        endpoints.groupBy(grid_id("lat", "lon", grid).alias("grid_id"))
        .agg(
            expr("count_if(is_start) AS start_count"),
            expr("count_if(NOT is_start) AS end_count"),
        )
        .filter("grid_id IS NOT NULL")
        .withColumn("net_inflow", expr("end_count - start_count"))
    )
