"""Descriptive reports on trips and demand over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    trunc,
    try_divide,
    year,
)

from spokecast.functions.calendar import calendar_columns, holiday_name
from spokecast.functions.numeric import percent
from spokecast.operators.quantiles import exact_quantiles
from spokecast.operators.ranking import with_running_totals
from spokecast.operators.staging import stage_with_metrics

# Lower bin edges for lifetime departures. An optional edge is used only if a station exceeds it.
ACTIVITY_EDGES = (0, 10_000, 50_000, 100_000)
OPTIONAL_ACTIVITY_EDGES = (200_000, 500_000, 1_000_000)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Return the trip count, start time range and exact distinct counts of station IDs."""
    return trips.selectExpr(
        "count(1) AS trip_count",
        "min(start_time) AS first_start",
        "max(start_time) AS last_start",
        "count(DISTINCT start_station_id) AS start_station_ids",
        "count(DISTINCT end_station_id) AS end_station_ids",
    )


def compute_yearly_growth(trips: DataFrame) -> DataFrame:
    """Compute yearly departures, active stations and growth over the previous year in the data.

    Trips with a null station name are included in the departure totals.
    """
    yearly_totals = (
        trips.filter("start_time IS NOT NULL")
        .groupBy(year("start_time").alias("year"))
        .agg(
            count("*").alias("total_departures"),
            count_distinct("start_station_name").alias("active_stations"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per year.
    prev_total = lag("total_departures").over(Window.orderBy("year"))
    growth_pct = percent(col("total_departures") - prev_total, prev_total)
    return yearly_totals.withColumn("growth_pct", growth_pct).selectExpr(
        "*",
        """coalesce(
             concat(IF(growth_pct < 0, '-', '+'),
                    CAST(bround(abs(growth_pct), 1) AS decimal(30, 1)), '%'),
             '-') AS growth_rate""",
        "bigint(rint(try_divide(total_departures, active_stations))) AS avg_departures_per_station",
    )


def compute_weekday_means(station_days: DataFrame) -> DataFrame:
    """Compute mean departures per station-day for each day of the week."""
    group_cols = ("day_of_week", "day_name")
    return (
        station_days.withColumns(calendar_columns("date", group_cols))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("station_days"),
            avg("departure_count").alias("avg_departures"),
        )
    )


def compute_monthly_means(station_days: DataFrame) -> DataFrame:
    """Compute mean weekday and weekend departures per station-day for each calendar month."""
    return (
        station_days.withColumns(calendar_columns("date", ("month", "is_weekend")))
        .groupBy("month")
        .agg(
            expr("avg(departure_count) FILTER (WHERE is_weekend = 0) AS weekday_avg"),
            expr("avg(departure_count) FILTER (WHERE is_weekend = 1) AS weekend_avg"),
        )
    )


def daily_patterns(station_days: DataFrame) -> DataFrame:
    """Summarize weekday and weekend demand in a single row.

    Includes the busiest and quietest days of the week and the busiest months.
    """
    group_cols = ("month", "day_of_week", "day_name", "is_weekend")
    calendar_totals = (
        station_days.withColumns(calendar_columns("date", group_cols))
        .groupBy(*group_cols)
        .agg(
            expr("count(1) AS days"),
            expr("sum(departure_count) AS total"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )

    def window_mean_sql(keys: str) -> str:
        return f"sum(total) OVER (PARTITION BY {keys}) / sum(days) OVER (PARTITION BY {keys})"

    def filtered_mean_sql(is_weekend: int) -> str:
        filter_clause = f"FILTER (WHERE is_weekend = {is_weekend})"
        return f"(sum(total) {filter_clause} / sum(days) {filter_clause})"

    def busiest_month_sql(is_weekend: int) -> str:
        return f"min_by(month, (-month_avg, month)) FILTER (WHERE is_weekend = {is_weekend})"

    return calendar_totals.selectExpr(
        "*",
        f"{window_mean_sql('day_of_week')} AS day_avg",
        f"{window_mean_sql('is_weekend, month')} AS month_avg",
    ).selectExpr(
        "coalesce(sum(days), 0) AS station_days",
        "coalesce(sum(total), 0) AS total_departures",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "sum(total) / sum(days) AS overall_avg",
        f"{filtered_mean_sql(0)} AS weekday_avg",
        f"{filtered_mean_sql(1)} AS weekend_avg",
        f"{filtered_mean_sql(0)} / {filtered_mean_sql(1)} AS weekday_weekend_ratio",
        "min_by(day_name, (-day_avg, day_of_week)) AS busiest_day",
        "min_by(day_name, (day_avg, day_of_week)) AS quietest_day",
        f"{busiest_month_sql(0)} AS busiest_weekday_month",
        f"{busiest_month_sql(1)} AS busiest_weekend_month",
    )


def compute_holiday_effect(daily_totals: DataFrame) -> DataFrame:
    """Compare each holiday's departures with the non-holiday mean for the same month."""
    non_holiday_avg = expr("avg(IF(holiday_name IS NULL, departure_count, NULL))")
    return (
        daily_totals.select(
            "date", holiday_name("date").alias("holiday_name"), "departure_count"
        )
        .withColumn(
            "ordinary_avg",
            non_holiday_avg.over(Window.partitionBy(trunc("date", "month"))),
        )
        .filter("holiday_name IS NOT NULL")
        .withColumn("demand_ratio", try_divide("departure_count", "ordinary_avg"))
    )


def station_activity(station_totals: DataFrame, share_pct: int = 80) -> DataFrame:
    """Summarize demand concentration across stations and network growth in a single row."""
    station_totals, year_range = stage_with_metrics(
        station_totals, first=F.min("first_year"), last=F.max("last_year")
    )
    ranked = with_running_totals(
        station_totals,
        [],
        [desc("departure_count"), "station_name"],
        {"stations": lit(1), "trips": "departure_count"},
    )
    total_departures = F.sum("departure_count")
    station_count = count("*")
    reaches_share = f"trips_so_far * 100 >= trips_in_all * {share_pct}"
    stations_for_share = expr(f"min(stations_so_far) FILTER (WHERE {reaches_share})")
    is_median_row = "abs(2 * stations_so_far - 1 - stations_in_all) <= 1"
    first_year_count = F.sum((col("first_year") == year_range["first"]).cast("int"))
    last_year_count = F.sum((col("last_year") == year_range["last"]).cast("int"))
    return ranked.agg(
        station_count.alias("station_count"),
        total_departures.alias("total_departures"),
        expr("avg(departure_count) AS mean_total"),
        expr(f"avg(departure_count) FILTER (WHERE {is_median_row}) AS median_total"),
        expr("max(departure_count) AS max_total"),
        expr("min(departure_count) AS min_total"),
        expr("min_by(station_name, stations_so_far) AS busiest_station"),
        *(
            percent(
                f"sum(IF(stations_so_far <= {k}, departure_count, 0))", total_departures
            ).alias(f"top{k}_pct")
            for k in (10, 20)
        ),
        stations_for_share.alias(f"stations_for_{share_pct}"),
        percent(stations_for_share, station_count).alias(
            f"stations_for_{share_pct}_pct"
        ),
        first_year_count.alias("first_year_stations"),
        last_year_count.alias("last_year_stations"),
        percent(last_year_count - first_year_count, first_year_count).alias(
            "station_growth_pct"
        ),
    )


def _format_edge_label(edge: int) -> str:
    for unit, suffix in ((1_000_000, "M"), (1_000, "K")):
        if edge and edge % unit == 0:
            return f"{edge // unit}{suffix}"
    return str(edge)


def count_by_activity_band(
    station_totals: DataFrame,
    edges: Sequence[int] = ACTIVITY_EDGES,
    optional_edges: Sequence[int] = OPTIONAL_ACTIVITY_EDGES,
) -> DataFrame:
    """Count stations per bin of lifetime departures.

    Bins exclude their lower edge and include their upper edge. The last bin is open-ended.
    """

    def is_shown_sql(edge: int | None) -> str:
        return (
            f"(max(departure_count) > {edge})"
            if edge in optional_edges
            else str(edge in edges)
        )

    lower_edges = [*edges, *optional_edges]
    bin_structs = []
    for index, (low, high) in enumerate(
        zip(lower_edges, [*lower_edges[1:], None], strict=True)
    ):
        in_bin = f"departure_count > {low}" + (
            f" AND departure_count <= {high}" if high else ""
        )
        label_suffix = (
            f"IF({is_shown_sql(high)}, '-{_format_edge_label(high or 0)}', '+')"
        )
        bin_structs.append(
            f"""struct({index} AS bin_index, '{_format_edge_label(low)}' || {label_suffix} AS bin_label,
                       count_if({in_bin}) AS station_count, {is_shown_sql(low)} AS is_shown)"""
        )
    bin_counts = station_totals.selectExpr(
        f"array({', '.join(bin_structs)}) AS bands"
    ).select(inline("bands"))
    return bin_counts.filter("is_shown").drop("is_shown")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles, one row per column."""
    stack_args = ", ".join(f"'{column}', double({column})" for column in columns)
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    stats = unpivoted.groupBy("column_name").agg(
        expr("count(value) AS value_count"),
        expr("avg(value) AS mean"),
        expr("stddev_samp(value) AS stddev"),
        expr("min(value) AS min"),
        expr("max(value) AS max"),
    )
    quartiles = exact_quantiles(
        unpivoted,
        ["column_name"],
        {name: ("value", quantile) for name, quantile in QUARTILES.items()},
    )
    names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return (
        names_df.join(stats, "column_name", "left")
        .join(quartiles, "column_name", "left")
        .fillna({"value_count": 0})
        .select(
            "column_name", "value_count", "mean", "stddev", "min", *QUARTILES, "max"
        )
    )
