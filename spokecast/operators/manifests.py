"""Yearly summaries of a dataset's tables, and reconciliation of their totals."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
)

# The column and predicate behind each coverage metric. Only some tables have these columns.
_COVERAGE_CHECKS = {
    "rows_with_weather": ("temperature_2m_mean", "IS NOT NULL"),
    "rows_with_amenities": ("total_amenities", "> 0"),
}


def _describe(name: str, df: DataFrame) -> DataFrame:
    if "departure_count" not in df.columns:
        df = df.selectExpr(
            "year",
            "date(start_time) AS date",
            "start_station_name AS station_name",
            "bigint(start_station_name IS NOT NULL) AS departure_count",
        )
    coverage_exprs = {
        metric: (
            f"count_if({column} {predicate})"
            if column in df.columns
            else "bigint(NULL)"
        )
        for metric, (column, predicate) in _COVERAGE_CHECKS.items()
    }
    return df.groupBy(lit(name).alias("table_name"), "year").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_distinct("station_name").alias("station_count"),
        F.sum("departure_count").alias("departures"),
        *(F.expr(expr).alias(metric) for metric, expr in coverage_exprs.items()),
    )


def manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the rows, dates, stations and departures of each trip or count table by ``year``."""
    return reduce(DataFrame.union, (_describe(*item) for item in tables.items()))


def find_table_mismatches(
    manifest_df: DataFrame, table_names: Collection[str]
) -> DataFrame:
    """Return the years where departure or station counts differ, with each table's ``totals``.

    A year may be missing from a table only if that year has no departures.
    """
    totals = struct("table_name", "departures", "station_count")
    return (
        manifest_df.filter("departures != 0 OR station_count != 0")
        .groupBy("year")
        .agg(
            count_distinct("departures", "station_count").alias("versions"),
            sort_array(collect_list(totals)).alias("totals"),
        )
        .filter(f"versions > 1 OR size(totals) < {len(table_names)}")
        .drop("versions")
    )
