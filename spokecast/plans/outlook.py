"""Demand forecasting for dates that have no trip data yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokecast.models.boosting import load_model, predict
from spokecast.operators import features
from spokecast.plans.baseline import publish_forecasts
from spokecast.plans.features import stored_features
from spokecast.plans.training import ensure_model
from spokecast.schemas import POSITION_COLUMNS, STATION_DAY_KEY
from spokecast.settings import FORECAST_PERIOD, Boosting, YearSplit
from spokecast.sources import weather
from spokecast.sources.tables import find_input
from spokecast.sources.workspace import Workspace

MODEL_NAME = "location_outlook"

_OUTLOOK_COLUMNS = (
    *STATION_DAY_KEY,
    *POSITION_COLUMNS,
    "nearby_avg_popularity",
    "is_holiday",
    "has_weather",
    "predicted_departure_count",
)


def station_demand_outlook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_date: dt.date = FORECAST_PERIOD[0],
    last_date: dt.date = FORECAST_PERIOD[1],
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Forecast daily demand over a date range for every station active in the test year.

    Scores each day with the saved location model, imputing missing weather with the training
    medians. A model is trained only if the output directory has none, and a saved model is never
    modified. Forecasts are published to the evaluation jobs under the name ``location_outlook``.
    """
    if first_date > last_date:
        raise ValueError(
            f"The period ends before it starts: {first_date} to {last_date}"
        )
    workspace = Workspace(spark, out_dir)
    test_features = stored_features(workspace, data_dir, False, split).filter(
        f"year = {split.test_year}"
    )
    model = load_model(
        spark, ensure_model(workspace, data_dir, "location", boosting, split)
    )
    payloads = find_input(spark, data_dir, "weather_payloads")
    period = (first_date, last_date)
    weather_readings = (
        None
        if payloads is None
        else weather.build_weather_for_period(payloads, *period)
    )
    predictions = predict(
        model,
        features.build_future_features(test_features, weather_readings, *period),
        clip=True,
    )
    forecasts = workspace.write_years(
        "demand_outlook", predictions.select(*_OUTLOOK_COLUMNS, "year")
    ).drop("year")
    publish_forecasts(workspace, MODEL_NAME, forecasts)
    return forecasts
