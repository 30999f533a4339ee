"""Jobs that enrich station-days with weather, popularity and POI features, and profile them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from spokecast.functions.calendar import in_date_range
from spokecast.operators import demand, features, places, reports, stations
from spokecast.operators.staging import stage, stage_with_metrics
from spokecast.plans.demand import PREVIEW_ROWS
from spokecast.plans.places import stored_surroundings
from spokecast.schemas import POSITION_COLUMNS, STATION_DAY_KEY, WEATHER_COLUMNS
from spokecast.session import run_concurrently
from spokecast.settings import NEIGHBOR_RADIUS_KM, YearSplit
from spokecast.sources import weather
from spokecast.sources.tables import find_input, resolve_input_paths, read_input
from spokecast.sources.workspace import Stage, Workspace

_STATION_WEATHER_COLUMNS = (
    *STATION_DAY_KEY,
    *POSITION_COLUMNS,
    "departure_count",
    *WEATHER_COLUMNS,
)


def build_active_days_with_weather(
    trips: DataFrame, payloads: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Join weather to the active days in a date range, for stations with a known position."""
    station_days = demand.station_days(
        trips.filter(in_date_range("start_time", first, last))
    )
    readings = weather.build_weather_for_period(payloads, first, last)
    return features.attach_weather(
        demand.filter_to_located_stations(station_days, trips), readings
    )


def build_features(
    trips: DataFrame,
    payloads: DataFrame | None,
    poi_features_fn: Callable[[DataFrame], DataFrame] | None = None,
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Build the feature table, adding POI features if ``poi_features_fn`` is given.

    ``poi_features_fn`` receives the station positions. Without payloads, all weather is null.
    """
    station_days, positions = demand.compute_days_and_positions(trips)
    located_days = demand.attach_positions(station_days, positions)

    def compute_popularity() -> DataFrame:
        return stage(features.compute_area_popularity(located_days, split.history_end))

    def compute_poi_features() -> DataFrame | None:
        return None if poi_features_fn is None else stage(poi_features_fn(positions))

    popularity, poi_features = run_concurrently(
        trips.sparkSession, compute_popularity, compute_poi_features
    )
    readings = None if payloads is None else weather.build_station_weather(payloads)
    feature_table = features.build_feature_table(
        features.attach_weather(located_days, readings), popularity
    )
    return (
        feature_table
        if poi_features is None
        else features.attach_surroundings(feature_table, poi_features)
    )


def load_features(
    spark: SparkSession,
    data_dir: str,
    with_places: bool = False,
    split: YearSplit = YearSplit(),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run ``build_features`` on a data folder, caching POI features in ``workspace`` if given."""
    trips = read_input(spark, data_dir, "trips")
    poi_features_fn = None
    if with_places and workspace:
        poi_features_fn = partial(stored_surroundings, workspace, data_dir)
    elif with_places:
        pois = read_input(spark, data_dir, "pois")
        poi_features_fn = partial(places.station_surroundings, pois=pois)
    payloads = find_input(spark, data_dir, "weather_payloads")
    return build_features(trips, payloads, poi_features_fn, split)


def _publish(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write station-days partitioned by year, then a preview and the report from ``summarize``."""
    published = workspace.write_years(name, rows.withColumn("year", year("date")))
    published = published.select(*rows.columns)
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_csv(
            f"{name}_preview", published, STATION_DAY_KEY, first=PREVIEW_ROWS
        ),
        lambda: workspace.report(name, summarize(published)),
    )
    return published


def publish_days_with_weather(workspace: Workspace, rows: DataFrame) -> DataFrame:
    """Write the station-days with weather, and report their weather coverage."""
    return _publish(workspace, "station_days_weather", rows, features.weather_coverage)


def publish_features(workspace: Workspace, rows: DataFrame) -> DataFrame:
    """Write the feature table, and report its weather coverage and holiday and weekend shares."""
    return _publish(workspace, "demand_features", rows, features.coverage)


def publish_features_with_places(workspace: Workspace, rows: DataFrame) -> DataFrame:
    """Write the feature table with POI features, and summarize those over distinct stations."""

    def summarize(published: DataFrame) -> DataFrame:
        return places.summarize_surroundings(published.dropDuplicates(["station_name"]))

    return _publish(workspace, "demand_features_poi", rows, summarize)


def stored_features(
    workspace: Workspace,
    data_dir: str,
    with_places: bool,
    split: YearSplit = YearSplit(),
    rebuild: bool = False,
) -> DataFrame:
    """Return the workspace's feature table, building it if missing, stale or ``rebuild`` is set.

    The table is stale if its inputs or the history cutoff date have changed. Checking the cutoff
    prevents test-year demand from leaking into a model.
    """
    spark = workspace.spark
    input_names = ["trips", "weather_payloads"]
    name, publish = "demand_features", publish_features
    if with_places:
        name, publish = "demand_features_poi", publish_features_with_places
        input_names.append("pois")
    feature_stage = Stage(
        name,
        lambda: publish(
            workspace, load_features(spark, data_dir, with_places, split, workspace)
        ),
        resolve_input_paths(spark, data_dir, *input_names),
        split.history_end,
    )
    (workspace.build if rebuild else workspace.refresh)(feature_stage)
    return workspace.read_table(name)


def weather_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and upsert the weather per station and day, keeping the most recently fetched reading.

    Payloads that yield no daily readings are reported and skipped.
    """
    payloads = read_input(spark, data_dir, "weather_payloads")
    readings = weather.upsert_weather(Workspace(spark, out_dir), payloads)
    return readings.select(*STATION_DAY_KEY, "request_id", *WEATHER_COLUMNS)


def station_days_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the station-days that have a position, left-joined with their weather.

    A rerun with the same output folder parses only new payloads.
    """
    workspace = Workspace(spark, out_dir)
    trips = read_input(spark, data_dir, "trips")
    payloads = read_input(spark, data_dir, "weather_payloads")
    located_days, readings = run_concurrently(
        spark,
        lambda: demand.build_located_days(trips),
        lambda: weather.upsert_weather(workspace, payloads),
    )
    days_with_weather = features.attach_weather(located_days, readings).select(
        *_STATION_WEATHER_COLUMNS
    )
    return publish_days_with_weather(workspace, days_with_weather)


def weather_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize the days with missing weather per station, so that data collection can resume."""
    station_days = demand.station_days(read_input(spark, data_dir, "trips"))
    parsed_payloads = weather.parse_payloads(
        read_input(spark, data_dir, "weather_payloads")
    )
    backlog, progress = stage_with_metrics(
        features.summarize_missing_weather(
            station_days, weather.explode_weather_readings(parsed_payloads)
        ),
        finished_stations=expr("count_if(days_pending = 0)"),
        remaining_stations=expr("count_if(days_pending > 0)"),
    )
    Workspace(spark, out_dir).report("weather_backlog", progress)
    return backlog


def weather_request_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, span_years: int = 2
) -> DataFrame:
    """Publish the requests needed to backfill all missing weather data."""
    workspace = Workspace(spark, out_dir)
    located_days = demand.build_located_days(read_input(spark, data_dir, "trips"))
    parsed_payloads = weather.parse_payloads(
        read_input(spark, data_dir, "weather_payloads")
    )
    requests = features.weather_requests(
        located_days, weather.explode_weather_readings(parsed_payloads), span_years
    )
    plan = workspace.write_table("weather_request_plan", requests)
    summary = plan.selectExpr(
        "count(1) AS requests", "count_if(request_no = 1) AS stations"
    )
    workspace.report("weather_request_plan", summary)
    return plan


def neighbor_popularity(
    spark: SparkSession,
    data_dir: str,
    split: YearSplit = YearSplit(),
    radius_km: float = NEIGHBOR_RADIUS_KM,
) -> DataFrame:
    """Compute the popularity of each station's neighbors from demand before the test year."""
    located_days = demand.build_located_days(read_input(spark, data_dir, "trips"))
    return features.compute_area_popularity(located_days, split.history_end, radius_km)


def demand_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Publish the feature table: station-days with calendar, popularity and available weather."""
    return stored_features(
        Workspace(spark, out_dir), data_dir, False, split, rebuild=True
    )


def demand_features_poi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Publish the feature table enriched with each station's POI features.

    A rerun with the same output folder reuses the cached POI features, unless the POI input has
    changed.
    """
    return stored_features(
        Workspace(spark, out_dir), data_dir, True, split, rebuild=True
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for demand, position and weather over all station-days."""
    columns = ("departure_count", *POSITION_COLUMNS, *WEATHER_COLUMNS)
    located_days = demand.build_located_days(read_input(spark, data_dir, "trips"))
    readings = weather.build_station_weather(
        read_input(spark, data_dir, "weather_payloads")
    )
    feature_values = stage(
        features.attach_weather(located_days, readings).select(*columns)
    )
    return reports.describe_columns(feature_values, columns)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feature table's weather coverage, holiday and weekend shares and popularity."""
    return features.coverage(load_features(spark, data_dir))


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's daily departures with temperature, precipitation and wind."""
    trips = read_input(spark, data_dir, "trips")
    station_days = demand.filter_to_located_stations(demand.station_days(trips), trips)
    readings = weather.build_station_weather(
        read_input(spark, data_dir, "weather_payloads")
    )
    return stations.compute_weather_correlations(
        features.attach_weather(station_days, readings)
    )
