"""Evaluate forecasts against observed departures. A positive error is an overestimate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnull,
    percentile_approx,
    trunc,
    when,
)

from spokecast.functions.calendar import Period
from spokecast.functions.numeric import is_finite, percent
from spokecast.operators.joins import lookup_join
from spokecast.operators.quantiles import exact_quantiles
from spokecast.operators.ranking import with_rank
from spokecast.operators.staging import stage
from spokecast.schemas import STATION_DAY_KEY

# Accuracy metrics over actual y, prediction p and error e. All three are null on unscored rows.
METRICS = {
    "valid_records": "count(e)",
    "skipped_records": "count_if(e IS NULL)",
    "total_actual": "sum(y)",
    "total_predicted": "sum(p)",
    "total_error": "sum(e)",
    "total_error_pct": "try_divide(100 * sum(e), sum(y))",
    "total_absolute_error": "sum(abs(e))",
    "total_squared_error": "sum(e * e)",
    "overall_accuracy": "100 * (1 - try_divide(sum(abs(e)), sum(y)))",
    "mae": "avg(abs(e))",
    "rmse": "sqrt(avg(e * e))",
    "r2": "IF(min(y) < max(y), 1 - avg(e * e) / var_pop(y), NULL)",
    "mape": "100 * avg(abs(e) / greatest(y, 1))",
    "mpe": "100 * avg(e / greatest(y, 1))",
}
_MEAN_AGGREGATES = {"actual_mean": "avg(y)", "predicted_mean": "avg(p)"}

# Improvement of other_value over base_value for each compared metric.
_LOWER_IS_BETTER = "base_value - other_value"
_HIGHER_IS_BETTER = "other_value - base_value"
_NEARER_ZERO_IS_BETTER = "abs(base_value) - abs(other_value)"
IMPROVEMENT_EXPRS = {
    "mae": _LOWER_IS_BETTER,
    "rmse": _LOWER_IS_BETTER,
    "r2": _HIGHER_IS_BETTER,
    "mape": _LOWER_IS_BETTER,
    "mpe": _NEARER_ZERO_IS_BETTER,
    "total_error_pct": _NEARER_ZERO_IS_BETTER,
    "overall_accuracy": _HIGHER_IS_BETTER,
}


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop duplicate forecast rows and replace non-finite predictions with null."""
    predicted = when(is_finite("predicted_departures"), col("predicted_departures"))
    return forecasts.distinct().select(
        "model_name",
        "station_name",
        F.expr("forecast_date AS date"),
        predicted.alias("predicted_departure_count"),
    )


def get_forecast_period(forecasts: DataFrame) -> Period:
    """Return the first and last forecast date, or an empty period if there are no forecasts."""
    start_date, end_date = forecasts.agg(
        F.min("forecast_date"), F.max("forecast_date")
    ).first()
    return start_date or dt.date.max, end_date or dt.date.min


def with_residuals(predictions: DataFrame, scored: str = "true") -> DataFrame:
    """Add ``error``, ``absolute_error`` and ``percentage_error`` for rows matching ``scored``."""
    error_sql = f"IF({scored}, predicted_departure_count - departure_count, NULL)"
    return predictions.selectExpr(
        "*",
        f"{error_sql} AS error",
        f"abs({error_sql}) AS absolute_error",
        f"try_divide(100 * {error_sql}, departure_count) AS percentage_error",
    )


def join_with_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left join distinct forecasts to actuals and add residuals, null if either is missing."""
    joined = deduplicate_forecasts(forecasts).join(
        actuals, list(STATION_DAY_KEY), "left"
    )
    return with_residuals(
        joined.select(
            "model_name",
            *STATION_DAY_KEY,
            "departure_count",
            "predicted_departure_count",
        )
    )


def scored_rows(residuals: DataFrame) -> DataFrame:
    """Return rows with a non-null ``error``."""
    return residuals.filter("error IS NOT NULL")


def compute_accuracy_metrics(
    residuals: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy metrics per group or overall. Rows with a null error count as skipped."""
    errors = stage(
        residuals.selectExpr(
            *group_columns,
            "error AS e",
            "IF(error IS NULL, NULL, departure_count) AS y",
            "IF(error IS NULL, NULL, predicted_departure_count) AS p",
        )
    )
    aggregates = errors.groupBy(*group_columns).agg(
        *(
            F.expr(f"{expr} AS {name}")
            for name, expr in {**METRICS, **_MEAN_AGGREGATES}.items()
        )
    )
    medians = exact_quantiles(errors, group_columns, {"median_ae": ("abs(e)", 0.5)})
    if group_columns:
        metrics = aggregates.join(medians, list(group_columns), "left")
    else:
        metrics = aggregates.withColumn("median_ae", medians.scalar())
    return metrics.select(*group_columns, *METRICS, "median_ae", *_MEAN_AGGREGATES)


def summarize_distributions(scored: DataFrame) -> DataFrame:
    """Compute summary statistics of actual and predicted counts for each model."""
    value_columns = {
        "actual": "departure_count",
        "predicted": "predicted_departure_count",
    }
    agg_functions = {"mean": "avg", "stddev": "stddev_pop", "min": "min", "max": "max"}
    scored = stage(scored.select("model_name", *value_columns.values()))
    stats = scored.groupBy("model_name").agg(
        *(
            F.expr(f"{function}({column}) AS {prefix}_{stat}")
            for stat, function in agg_functions.items()
            for prefix, column in value_columns.items()
        )
    )
    median_specs = {
        f"{prefix}_median": (column, 0.5) for prefix, column in value_columns.items()
    }
    return stats.join(
        exact_quantiles(scored, ["model_name"], median_specs), "model_name"
    )


def compare_models(metrics: DataFrame) -> DataFrame:
    """Compute the pairwise percentage gain between models per metric; positive means better.

    The input has one row per model, and the self-join only produces the model pairs being compared.
    """
    metric_values = stage(metrics).unpivot(
        "model_name", list(IMPROVEMENT_EXPRS), "metric", "value"
    )
    base = metric_values.toDF("base_model", "metric", "base_value")
    other = metric_values.toDF("other_model", "metric", "other_value")
    when_clauses = " ".join(
        f"WHEN '{metric}' THEN {gain}" for metric, gain in IMPROVEMENT_EXPRS.items()
    )
    return (
        base.join(other, "metric")
        .filter("base_model != other_model")
        .select("base_model", "other_model", "metric", "base_value", "other_value")
        .withColumn(
            "gain_pct", percent(f"CASE metric {when_clauses} END", F.abs("base_value"))
        )
    )


def compute_daily_errors(scored: DataFrame) -> DataFrame:
    """Sum predicted and actual departures over scored stations per model and date; add errors."""
    return (
        scored.groupBy("model_name", "date")
        .agg(
            F.expr("count(1) AS station_count"),
            F.expr("sum(departure_count) AS actual"),
            F.expr("sum(predicted_departure_count) AS predicted"),
        )
        .withColumn("error", F.expr("predicted - actual"))
        .withColumn("error_pct", percent("error", "actual"))
    )


def compute_monthly_accuracy(
    residuals: DataFrame, train: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute accuracy per group and month, split by whether the station appears in ``train``.

    ``mean_rmse`` is the baseline RMSE from always predicting the training mean.
    """
    known_stations = train.selectExpr("station_name", "true AS is_known").distinct()
    training_mean = train.agg(avg("departure_count")).scalar()
    return (
        lookup_join(residuals, known_stations, "station_name", "left")
        .withColumn("off_the_mean", col("departure_count") - training_mean)
        .groupBy(
            *group_columns,
            trunc("date", "month").alias("month_start"),
            isnull("is_known").alias("is_new_station"),
        )
        .agg(
            F.expr("count(1) AS scored_rows"),
            F.expr("count(DISTINCT station_name) AS station_count"),
            F.expr("sum(departure_count) AS total_actual"),
            F.expr("sqrt(avg(off_the_mean * off_the_mean)) AS mean_rmse"),
            F.expr("sum(predicted_departure_count) AS total_predicted"),
            F.expr("avg(absolute_error) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def rank_capacity_candidates(scored: DataFrame) -> DataFrame:
    """Rank stations for each model by unmet demand, the sum of positive forecast errors."""
    station_stats = scored.groupBy("model_name", "station_name").agg(
        F.expr("count(1) AS scored_days"),
        F.expr("count_if(error > 0) AS days_overestimated"),
        F.expr("100D * count_if(error > 0) / count(1) AS overestimated_pct"),
        F.expr("sum(departure_count) AS actual"),
        F.expr("sum(greatest(error, 0D)) AS unmet_demand"),
    )
    order_by = [F.round("unmet_demand", 6).desc(), "station_name"]
    return with_rank(station_stats, ["model_name"], order_by, "candidate_rank")


def estimate_error_quantiles(scored: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of the absolute error per model (rank error ``1/accuracy``)."""
    quantiles = percentile_approx("absolute_error", [0.5, 0.9, 0.99], accuracy)
    return (
        scored.groupBy("model_name")
        .agg(count("*").alias("scored_rows"), quantiles.alias("at"))
        .selectExpr(
            "model_name", "scored_rows", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )
