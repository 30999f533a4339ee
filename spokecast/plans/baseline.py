"""Jobs that build and evaluate the seasonal baseline forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokecast.operators import baseline, demand, evaluation
from spokecast.operators.staging import stage
from spokecast.session import run_concurrently
from spokecast.settings import YearSplit
from spokecast.sources.tables import read_input
from spokecast.sources.workspace import Workspace


def publish_forecasts(
    workspace: Workspace, model_name: str, predictions: DataFrame
) -> None:
    """Write a model's daily forecasts to its partition of the table read by the evaluation jobs."""
    forecasts = predictions.selectExpr(
        "station_name",
        "date AS forecast_date",
        "predicted_departure_count AS predicted_departures",
    )
    workspace.write_table(f"own_forecasts/model_name={model_name}", forecasts)


def publish_scored_forecasts(
    workspace: Workspace, model_name: str, residuals: DataFrame
) -> None:
    """Publish scored forecasts, setting the prediction to null where ``error`` is null."""
    masked_prediction = expr("IF(error IS NULL, NULL, predicted_departure_count)")
    publish_forecasts(
        workspace,
        model_name,
        residuals.withColumn("predicted_departure_count", masked_prediction),
    )


def publish_baseline(workspace: Workspace, predictions: DataFrame) -> DataFrame:
    """Export baseline predictions, along with accuracy metrics for the rows that have history."""
    predictions = stage(predictions)
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_csv("baseline_predictions", predictions),
        lambda: workspace.write_csv(
            "baseline_metrics", evaluation.compute_accuracy_metrics(predictions)
        ),
        lambda: publish_scored_forecasts(workspace, "baseline", predictions),
    )
    return predictions


def baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Forecast the test year by allocating a growth-adjusted total using historical shares."""
    station_days = demand.station_days(read_input(spark, data_dir, "trips"))
    return publish_baseline(
        Workspace(spark, out_dir), baseline.forecast(station_days, split)
    )


def baseline_accuracy(
    spark: SparkSession, data_dir: str, split: YearSplit = YearSplit()
) -> DataFrame:
    """Evaluate the baseline on days with history, using the same metrics as the other models."""
    station_days = demand.station_days(read_input(spark, data_dir, "trips"))
    return evaluation.compute_accuracy_metrics(baseline.forecast(station_days, split))


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    test_years: tuple[int, ...] = baseline.BACKTEST_YEARS,
) -> DataFrame:
    """Backtest the baseline, forecasting each test year from the preceding years."""
    return baseline.backtest(
        demand.station_days(read_input(spark, data_dir, "trips")), test_years
    )
