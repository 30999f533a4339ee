"""Diagnose overestimated forecasts using holidays, weather, low activity and capacity limits.

Ratios are compared with integer percentage thresholds by cross-multiplying counts, so
floating-point error cannot misclassify a value that is exactly on a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from spokecast.functions.calendar import day_name, holiday_name, is_weekend
from spokecast.operators.ranking import top_k

# A day is flagged as low activity below this percentage of mean daily departures.
LOW_ACTIVITY_PCT = 80

# A rush hour is flagged as weak below this percentage of its average departures.
RUSH_HOURS = (8, 9, 17, 18)
WEAK_HOUR_PCT = 70

# A peak is flat if the coefficient of variation of its busiest hours is below this percentage.
PEAK_HOURS = 3
FLAT_PEAK_PCT = 5


def get_most_overestimated_days(
    daily_errors: DataFrame, k: int = 6, low_activity_pct: int = LOW_ACTIVITY_PCT
) -> DataFrame:
    """Return each model's top ``k`` dates by signed error, with a low-activity flag."""
    model_window = Window.partitionBy("model_name")
    day_count = count("*").over(model_window)
    total_actual = F.sum("actual").over(model_window)
    flagged = daily_errors.withColumn(
        "is_low_activity",
        col("actual") * day_count * 100 < total_actual * low_activity_pct,
    )
    return top_k(
        flagged, ["model_name"], [F.round("error", 6).desc(), "date"], k, "error_rank"
    )


def with_day_context(worst_days: DataFrame, days_with_weather: DataFrame) -> DataFrame:
    """Add the day name, holiday name and mean weather across each date's active stations."""
    daily_weather = days_with_weather.groupBy("date").agg(
        avg("temperature_2m_mean").alias("avg_temperature"),
        avg("precipitation_sum").alias("avg_precipitation"),
    )
    return worst_days.join(daily_weather, "date", "left").select(
        "model_name",
        "error_rank",
        "date",
        day_name("date").alias("day_name"),
        coalesce(holiday_name("date"), lit("No")).alias("holiday_name"),
        "actual",
        "predicted",
        "error",
        "error_pct",
        "avg_temperature",
        "avg_precipitation",
        "is_low_activity",
    )


def compute_hourly_profile(hourly_demand: DataFrame, year: int) -> DataFrame:
    """Compute mean system-wide departures per hour for a year's weekdays and weekends.

    The denominator includes every date of that day type, even with no departures in that hour.
    """
    first_hour = F.min("hour").over(Window.partitionBy("date"))
    return (
        hourly_demand.filter(f"year(date) = {year}")
        .withColumns(
            {"opens_date": col("hour") == first_hour, "is_weekend": is_weekend("date")}
        )
        .groupBy("is_weekend", "hour")
        .agg(
            expr("sum(departure_count) AS total_departures"),
            expr(
                "sum(count_if(opens_date)) OVER (PARTITION BY is_weekend) AS day_count"
            ),
        )
        .withColumn("avg_departures", expr("total_departures / day_count"))
    )


def flag_capacity_warnings(
    worst_days: DataFrame,
    hourly_demand: DataFrame,
    hourly_profile: DataFrame,
    weak_hour_pct: int = WEAK_HOUR_PCT,
    flat_peak_pct: int = FLAT_PEAK_PCT,
) -> DataFrame:
    """Return the peak hour, weak rush hours and a flat-peak flag for each model and date.

    Stations that run out of bikes both reduce rush-hour departures and cap the busiest hours.
    """
    is_weak = (
        f"hour IN {RUSH_HOURS}"
        f" AND departure_count * day_count * 100 < total_departures * {weak_hour_pct}"
    )
    daily_stats = (
        hourly_demand.withColumn("is_weekend", is_weekend("date"))
        .join(hourly_profile, ["is_weekend", "hour"], "left")
        .groupBy("date")
        .agg(
            expr("min_by(hour, (-departure_count, hour)) AS peak_hour"),
            expr("max(departure_count) AS peak_departures"),
            expr(f"array_sort(collect_list(IF({is_weak}, hour, NULL))) AS weak_hours"),
            expr(
                f"""slice(sort_array(collect_list(double(departure_count)), false), 1, {PEAK_HOURS})
                    AS peaks"""
            ),
        )
    )
    peak_sum = "aggregate(peaks, 0D, (total, count) -> total + count)"
    peak_sum_squares = "aggregate(peaks, 0D, (total, count) -> total + count * count)"
    is_flat = f"""size(peaks) = {PEAK_HOURS}
        AND pow(100, 2) * ({PEAK_HOURS} * {peak_sum_squares} - pow({peak_sum}, 2))
            < pow({flat_peak_pct} * {peak_sum}, 2)"""
    return (
        worst_days.join(daily_stats, "date")
        .selectExpr(
            "model_name",
            "date",
            "peak_hour",
            "peak_departures",
            "weak_hours",
            f"{is_flat} AS is_flat_peak",
        )
        .withColumn("has_warning", expr("size(weak_hours) > 0 OR is_flat_peak"))
    )


def diagnose_year(
    daily_errors: DataFrame,
    days_with_weather: DataFrame,
    hourly_demand: DataFrame,
    year: int,
) -> DataFrame:
    """Enrich a year's daily errors with rank, calendar and weather data, and capacity warnings."""
    join_keys = ["model_name", "date"]
    ranked = with_day_context(
        get_most_overestimated_days(daily_errors, k=366), days_with_weather
    )
    warnings = flag_capacity_warnings(
        daily_errors, hourly_demand, compute_hourly_profile(hourly_demand, year)
    )
    enriched = daily_errors.join(
        ranked.drop("actual", "predicted", "error", "error_pct"), join_keys
    )
    return enriched.join(warnings, join_keys)
