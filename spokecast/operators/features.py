"""Build the feature table: station-days with holidays, neighbourhood popularity and weather."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from spokecast.functions.calendar import DAY_ATTRIBUTES, calendar_columns, is_holiday
from spokecast.operators.joins import lookup_join
from spokecast.operators.quantiles import exact_quantile
from spokecast.operators.spatial import aggregate_within_radius
from spokecast.operators.staging import stage
from spokecast.schemas import POSITION_COLUMNS, STATION_DAY_KEY, WEATHER_COLUMNS
from spokecast.settings import NEIGHBOR_RADIUS_KM, YearSplit

FEATURE_COLUMNS = (
    *STATION_DAY_KEY,
    *POSITION_COLUMNS,
    "departure_count",
    *DAY_ATTRIBUTES,
    "is_holiday",
    "nearby_avg_popularity",
    *WEATHER_COLUMNS,
)


def attach_weather(station_days: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Left join weather by station and date, leaving nulls where there is no reading."""
    if weather is None:
        return station_days.selectExpr(
            "*", *(f"double(NULL) AS {name}" for name in WEATHER_COLUMNS)
        )
    # Hint a sort-merge join: Spark sizes weather by its compressed payloads and might broadcast it.
    readings = weather.select(*STATION_DAY_KEY, *WEATHER_COLUMNS).hint("merge")
    return station_days.join(readings, list(STATION_DAY_KEY), "left")


def compute_area_popularity(
    located_days: DataFrame,
    cutoff_date: dt.date = YearSplit().history_end,
    radius_km: float = NEIGHBOR_RADIUS_KM,
) -> DataFrame:
    """Compute each station's neighbourhood popularity from departures through ``cutoff_date``.

    ``nearby_avg_popularity`` is the unweighted mean of the neighbours' mean daily departures, or
    the station's own mean if it has no neighbours. Stations opened after the cutoff are excluded
    as neighbours, and their value is imputed with the median over stations that have history.
    """
    stations = stage(
        located_days.groupBy("station_name", *POSITION_COLUMNS).agg(
            avg(when(col("date") <= cutoff_date, col("departure_count"))).alias(
                "avg_departures"
            )
        )
    )
    stations_with_history = stations.filter("avg_departures IS NOT NULL")
    nearby_totals = aggregate_within_radius(
        stations_with_history, "avg_departures", radius_km
    )
    popularity = stage(
        stations.join(nearby_totals, list(POSITION_COLUMNS), "left").selectExpr(
            "station_name",
            "avg_departures",
            "IF(avg_departures IS NULL, NULL, points_within - 1) AS nearby_station_count",
            """coalesce(try_divide(value_within - avg_departures, points_within - 1),
                        avg_departures) AS nearby_avg_popularity""",
        )
    )
    column = "nearby_avg_popularity"
    median = exact_quantile(popularity, column, 0.5)
    return popularity.withColumn(column, coalesce(column, median))


def build_feature_table(
    days_with_weather: DataFrame,
    popularity: DataFrame,
    extra_holidays: Collection[dt.date] = (),
) -> DataFrame:
    """Add popularity and holiday features to station-days that have positions and weather."""
    return (
        lookup_join(days_with_weather, popularity, "station_name")
        .withColumn("is_holiday", is_holiday("date", extra_holidays))
        .select(*FEATURE_COLUMNS)
    )


def build_future_features(
    historical_features: DataFrame,
    weather: DataFrame | None,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Build unlabelled features for each station in ``historical_features`` over a date range.

    ``has_weather`` is true if a reading exists for the station-day, even if its values are null.
    """
    stations = historical_features.select(
        "station_name", *POSITION_COLUMNS, "nearby_avg_popularity"
    )
    # Each station explodes into many rows, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        historical_features.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    future_days = (
        stations.distinct()
        .repartition(num_partitions, "station_name")
        .withColumn("date", explode(sequence(lit(start_date), lit(end_date))))
        .withColumns(calendar_columns("date", (*DAY_ATTRIBUTES, "is_holiday")))
    )
    if weather is None:
        return attach_weather(future_days, None).withColumn("has_weather", lit(False))
    readings = weather.selectExpr(
        *STATION_DAY_KEY, *WEATHER_COLUMNS, "true AS has_weather"
    ).hint("merge")
    return future_days.join(readings, list(STATION_DAY_KEY), "left").fillna(
        {"has_weather": False}
    )


def attach_surroundings(features: DataFrame, poi_features: DataFrame) -> DataFrame:
    """Left join point-of-interest features by station, filling missing values with 0."""
    join_keys = ("station_name", *POSITION_COLUMNS)
    poi_columns = [name for name in poi_features.columns if name not in join_keys]
    joined = lookup_join(features, poi_features, join_keys, "left")
    return joined.select(*features.columns, *poi_columns).fillna(0, poi_columns)


_WEATHER_COVERAGE = (
    "count(temperature_2m_mean) AS rows_with_weather",
    "count_if(temperature_2m_mean IS NULL) AS rows_without_weather",
)


def weather_coverage(days_with_weather: DataFrame) -> DataFrame:
    """Return one row with the counts of station-days with and without weather."""
    return days_with_weather.selectExpr(*_WEATHER_COVERAGE)


def coverage(features: DataFrame) -> DataFrame:
    """Summarize weather coverage, holiday and weekend shares, and popularity range in one row."""
    if set(WEATHER_COLUMNS).isdisjoint(features.columns):
        features = attach_weather(features, None)
    return features.selectExpr(
        "count(1) AS row_count",
        *_WEATHER_COVERAGE,
        "count_if(is_holiday = 1) AS holiday_rows",
        "count_if(is_weekend = 1) AS weekend_rows",
        "100 * avg(is_holiday) AS holiday_pct",
        "100 * avg(is_weekend) AS weekend_pct",
        "min(nearby_avg_popularity) AS min_popularity",
        "avg(nearby_avg_popularity) AS mean_popularity",
        "max(nearby_avg_popularity) AS max_popularity",
    )


def summarize_missing_weather(
    station_days: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count each station's days with and without weather, and report the missing date range."""
    covered_days = (
        readings.select(*STATION_DAY_KEY).distinct().withColumn("is_done", lit(True))
    )
    return (
        station_days.join(covered_days.hint("merge"), list(STATION_DAY_KEY), "left")
        .groupBy("station_name")
        .agg(
            expr("count(1) AS days_needed"),
            expr("count(is_done) AS days_done"),
            expr("count_if(is_done IS NULL) AS days_pending"),
            expr("min(date) FILTER (WHERE is_done IS NULL) AS first_pending"),
            expr("max(date) FILTER (WHERE is_done IS NULL) AS last_pending"),
        )
    )


def weather_requests(
    located_days: DataFrame, readings: DataFrame, span_years: int = 2
) -> DataFrame:
    """Batch days missing weather into requests of at most ``span_years``, numbered per station.

    Date ranges run consecutively from a station's first pending day, and ranges with no pending
    days are omitted. A range that would start on February 29 in a non-leap year starts on the 28th,
    as do all later ranges.
    """
    if span_years < 1:
        raise ValueError(f"A request must span at least a year: {span_years}")

    def span_start_sql(span: str) -> str:
        months = 12 * span_years
        offset_date = (
            f"add_months(add_months(first_date, {months}), {months} * ({span} - 1))"
        )
        return f"IF({span} = 0, first_date, {offset_date})"

    station_window = Window.partitionBy("station_name")
    covered_days = readings.select(*STATION_DAY_KEY).distinct().hint("merge")
    approx_span = f"int((year(date) - year(first_date)) DIV {span_years})"
    return (
        located_days.select(*STATION_DAY_KEY, *POSITION_COLUMNS)
        .join(covered_days, list(STATION_DAY_KEY), "left_anti")
        .withColumn("first_date", F.min("date").over(station_window))
        .withColumn("last_date", F.max("date").over(station_window))
        .withColumn(
            "span", expr(f"{approx_span} - int(date < {span_start_sql(approx_span)})")
        )
        .groupBy("station_name", *POSITION_COLUMNS, "first_date", "last_date", "span")
        .count()
        .select(
            "station_name",
            row_number().over(station_window.orderBy("span")).alias("request_no"),
            *POSITION_COLUMNS,
            expr(f"{span_start_sql('span')} AS start_date"),
            expr(f"least(last_date, {span_start_sql('span + 1')} - 1) AS end_date"),
            expr("count AS days_pending"),
        )
    )
