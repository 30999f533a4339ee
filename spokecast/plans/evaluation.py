"""Jobs that evaluate stored station forecasts and diagnose the most overestimated days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.functions.calendar import year_period
from spokecast.operators import demand, diagnostics, evaluation
from spokecast.operators.staging import stage, stage_with_metrics
from spokecast.plans.features import build_active_days_with_weather
from spokecast.settings import TEST_YEAR
from spokecast.sources.tables import read_input, read_trips_in_periods
from spokecast.sources.workspace import Workspace


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_input(spark, data_dir, "station_forecasts")
    trips = read_trips_in_periods(
        spark, data_dir, evaluation.get_forecast_period(forecasts)
    )
    return evaluation.join_with_actuals(forecasts, demand.station_days(trips))


def _load_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scored_rows(_load_residuals(spark, data_dir))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = evaluation.compute_accuracy_metrics(
        _load_residuals(spark, data_dir), ["model_name"]
    )
    return metrics.filter("valid_records > 0")


def forecast_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export forecasts and their residuals for days with departures."""
    return Workspace(spark, out_dir).export(
        "forecast_residuals", _load_scored_rows(spark, data_dir)
    )


def forecast_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each model's total, absolute, squared and percentage errors."""
    return Workspace(spark, out_dir).export(
        "forecast_metrics", _metrics(spark, data_dir)
    )


def forecast_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of each model's predictions with that of actual demand."""
    return evaluation.summarize_distributions(_load_scored_rows(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise percentage improvement between models on seven metrics."""
    return evaluation.compare_models(_metrics(spark, data_dir))


def daily_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual departures per model and day."""
    return evaluation.compute_daily_errors(_load_scored_rows(spark, data_dir))


def station_capacity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by demand shortfall against the forecast to find candidates for more docks."""
    return evaluation.rank_capacity_candidates(_load_scored_rows(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each model's absolute error using a sketch."""
    return evaluation.estimate_error_quantiles(_load_scored_rows(spark, data_dir))


def overestimated_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 6
) -> DataFrame:
    """Export each model's most overestimated days with holiday, weather and activity context."""
    trips = read_input(spark, data_dir, "trips")
    payloads = read_input(spark, data_dir, "weather_payloads")
    worst_days, date_range = stage_with_metrics(
        diagnostics.get_most_overestimated_days(
            daily_forecast_error(spark, data_dir), k
        ),
        first=F.min("date"),
        last=F.max("date"),
    )
    start_date = date_range["first"] or dt.date.max
    end_date = date_range["last"] or dt.date.min
    days_with_context = diagnostics.with_day_context(
        worst_days,
        build_active_days_with_weather(trips, payloads, start_date, end_date),
    )
    return Workspace(spark, out_dir).export(
        "overestimated_days", days_with_context, ["model_name", "error_rank"]
    )


def capacity_signals(
    spark: SparkSession, data_dir: str, k: int = 6, year: int = TEST_YEAR
) -> DataFrame:
    """Check the most overestimated days for a flat peak or rush hours below the year's profile."""
    forecasts = read_input(spark, data_dir, "station_forecasts")
    trips = read_trips_in_periods(
        spark, data_dir, evaluation.get_forecast_period(forecasts), year_period(year)
    )
    hourly_counts = stage(demand.count_system_hourly_departures(trips))
    scored_forecasts = evaluation.scored_rows(
        evaluation.join_with_actuals(forecasts, demand.station_days(trips))
    )
    worst_days = diagnostics.get_most_overestimated_days(
        evaluation.compute_daily_errors(scored_forecasts), k
    )
    return diagnostics.flag_capacity_warnings(
        worst_days,
        hourly_counts,
        diagnostics.compute_hourly_profile(hourly_counts, year),
    )
