"""Seasonal baseline: extrapolate the annual total linearly and allocate it by historical share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, expr, lit, month, when

from spokecast.functions.numeric import percent
from spokecast.operators.evaluation import with_residuals
from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import stage
from spokecast.schemas import STATION_DAY_KEY
from spokecast.settings import YearSplit

# Eligible test years: each follows at least two normal years and is unaffected by the pandemic.
BACKTEST_YEARS = (2017, 2018, 2019, 2022, 2023, 2024)


def _with_history(daily_demand: DataFrame, split: YearSplit) -> DataFrame:
    """Add ``history``: the station's total departures on the same calendar day in prior years.

    Each window partition has one row per year, so one shuffle covers any number of test years.
    """
    prior_years_window = (
        Window.partitionBy("station_name", month("date"), dayofmonth("date"))
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    included_count = when(
        ~col("year").isin(*split.skipped_years), col("departure_count")
    )
    history = coalesce(F.sum(included_count).over(prior_years_window), lit(0))
    counts = daily_demand.select(
        *STATION_DAY_KEY, "departure_count", F.year("date").alias("year")
    )
    return stage(counts.withColumn("history", history))


def estimate_growth(
    daily_demand: DataFrame, test_years: Sequence[int], split: YearSplit = YearSplit()
) -> DataFrame:
    """Estimate the simple annual ``growth_rate`` and ``estimated_total`` for each test ``year``."""
    if min(test_years) < split.first_year + 2:
        raise ValueError(
            f"Growth needs two earlier years; the first one is {split.first_year}"
        )

    def year_total_sql(year: int) -> str:
        return f"coalesce(sum(departure_count) FILTER (WHERE year(date) = {year}), 0)"

    year_structs = ", ".join(
        f"({year} AS year, {year_total_sql(year - 1)} AS latest)" for year in test_years
    )
    totals = daily_demand.selectExpr(
        f"{year_total_sql(split.first_year)} AS earliest",
        f"array({year_structs}) AS years",
    )
    growth_sql = (
        f"try_divide(latest - earliest, earliest) / (year - 1 - {split.first_year})"
    )
    return totals.selectExpr("earliest", "inline(years)").selectExpr(
        "year",
        f"{growth_sql} AS growth_rate",
        f"latest * (1 + {growth_sql}) AS estimated_total",
    )


def _predict(days_with_history: DataFrame, estimates: DataFrame) -> DataFrame:
    """Allocate each year's estimated total to its station-days in proportion to ``history``."""
    history_totals = days_with_history.groupBy("year").agg(
        F.sum("history").alias("all_history")
    )
    is_valid = "(history > 0 AND estimated_total > 0) IS TRUE"
    return lookup_join(
        days_with_history,
        estimates.join(history_totals, "year"),
        "year",
        salt_by=STATION_DAY_KEY,
    ).selectExpr(
        "year",
        *STATION_DAY_KEY,
        "departure_count",
        f"IF({is_valid}, estimated_total * history / all_history, 0D) AS predicted_departure_count",
        f"{is_valid} AS is_valid",
    )


def forecast(daily_demand: DataFrame, split: YearSplit = YearSplit()) -> DataFrame:
    """Return predictions and residuals for the test year's station-days.

    Rows without history get ``is_valid`` false, a prediction of 0 and null residuals.
    """
    daily_demand = _with_history(
        daily_demand.filter(f"year(date) <= {split.test_year}"), split
    )
    predictions = _predict(
        daily_demand, estimate_growth(daily_demand, [split.test_year], split)
    )
    return with_residuals(predictions.drop("year"), scored="is_valid")


def backtest(
    daily_demand: DataFrame,
    test_years: Sequence[int] = BACKTEST_YEARS,
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Predict each test year from prior years and return one row of accuracy metrics per year."""
    daily_demand = _with_history(
        daily_demand.filter(f"year(date) <= {max(test_years)}"), split
    )
    estimates = stage(estimate_growth(daily_demand, test_years, split))
    metrics = (
        with_residuals(_predict(daily_demand, estimates), scored="is_valid")
        .groupBy("year")
        .agg(
            expr("count_if(is_valid) AS valid_records"),
            expr("count_if(NOT is_valid) AS skipped_records"),
            expr("avg(absolute_error) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            percent("sum(error)", expr("sum(IF(is_valid, departure_count, 0))")).alias(
                "total_error_pct"
            ),
        )
    )
    return (
        estimates.join(metrics, "year", "left")
        .fillna(0, ["valid_records", "skipped_records"])
        .withColumnRenamed("year", "test_year")
    )
