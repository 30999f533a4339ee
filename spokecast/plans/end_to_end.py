"""Multi-stage pipelines from raw trip files to a final table.

Each stage reads the persisted output of its upstream stages. Rerunning a job with the same output
folder skips completed stages and reruns those that are incomplete or whose inputs or settings
have changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from spokecast.models.boosting import load_model, predict
from spokecast.models.matrix import split_by_year
from spokecast.operators import baseline, features, places, siting
from spokecast.operators import grid as cells
from spokecast.plans import demand as demand_jobs
from spokecast.plans import features as feature_jobs
from spokecast.plans import grid as grid_jobs
from spokecast.plans.baseline import publish_baseline
from spokecast.plans.ingestion import land_archives, publish_cleaned_trips
from spokecast.plans.places import stored_surroundings
from spokecast.plans.training import model_path, build_training_stage
from spokecast.schemas import (
    CENTER_COLUMNS,
    POSITION_COLUMNS,
    STATION_DAY_KEY,
    WEATHER_COLUMNS,
)
from spokecast.settings import SCENARIO_DATE, Boosting, GridSpec, YearSplit
from spokecast.sources import archives, weather
from spokecast.sources.tables import find_input, resolve_input_paths, read_input
from spokecast.sources.workspace import Stage, Workspace


def _refresh_cleaned_trips(workspace: Workspace, data_dir: str) -> None:
    def clean_trips() -> None:
        publish_cleaned_trips(
            workspace, read_input(workspace.spark, data_dir, "trip_csv_lines")
        )

    input_paths = resolve_input_paths(workspace.spark, data_dir, "trip_csv_lines")
    workspace.refresh(Stage("cleaned_trips", clean_trips, input_paths))


def _build_cleaned_trips_stage(
    workspace: Workspace,
    output: str,
    publish: Callable[[Workspace, DataFrame], DataFrame],
) -> Stage:
    def run() -> None:
        publish(workspace, workspace.read_table("cleaned_trips"))

    return Stage(output, run, [workspace.path("cleaned_trips")])


def files_to_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Run the pipeline from raw trip files to the feature table with POI features."""
    workspace = Workspace(spark, out_dir)
    read_table = workspace.read_table
    build_count_stage = partial(_build_cleaned_trips_stage, workspace)

    def add_weather() -> None:
        payloads = find_input(spark, data_dir, "weather_payloads")
        readings = (
            None if payloads is None else weather.upsert_weather(workspace, payloads)
        )
        station_days = features.attach_weather(
            read_table("station_days_located"), readings
        )
        feature_jobs.publish_days_with_weather(workspace, station_days)

    def add_features() -> None:
        station_days = read_table("station_days_weather")
        popularity = features.compute_area_popularity(station_days, split.history_end)
        feature_jobs.publish_features(
            workspace, features.build_feature_table(station_days, popularity)
        )

    def add_poi_features() -> None:
        feature_table = read_table("demand_features")
        positions = feature_table.select("station_name", *POSITION_COLUMNS).distinct()
        poi_features = stored_surroundings(workspace, data_dir, positions)
        enriched = features.attach_surroundings(feature_table, poi_features)
        feature_jobs.publish_features_with_places(workspace, enriched)

    _refresh_cleaned_trips(workspace, data_dir)
    workspace.refresh(
        build_count_stage("daily_departures", demand_jobs.publish_daily),
        build_count_stage("hourly_departures", demand_jobs.publish_hourly),
        build_count_stage("station_days_located", demand_jobs.publish_located),
    )
    input_paths = [
        workspace.path("cleaned_trips"),
        *resolve_input_paths(spark, data_dir, "weather_payloads"),
    ]
    input_paths_with_pois = [
        *input_paths,
        *resolve_input_paths(spark, data_dir, "pois"),
    ]
    workspace.refresh(Stage("station_days_weather", add_weather, input_paths))
    workspace.refresh(
        Stage("demand_features", add_features, input_paths, split.history_end)
    )
    workspace.refresh(
        Stage(
            "demand_features_poi",
            add_poi_features,
            input_paths_with_pois,
            split.history_end,
        )
    )
    return read_table("demand_features_poi")


def files_to_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Run the pipeline from raw trip files to the scored baseline forecast."""
    workspace = Workspace(spark, out_dir)
    daily_table = demand_jobs.DAILY_TABLES["name"]

    def run_forecast() -> None:
        predictions = baseline.forecast(workspace.read_table(daily_table), split)
        publish_baseline(
            workspace, workspace.write_table("baseline_forecast", predictions)
        )

    _refresh_cleaned_trips(workspace, data_dir)
    count_by_name = partial(demand_jobs.publish_daily, grain="name")
    workspace.refresh(_build_cleaned_trips_stage(workspace, daily_table, count_by_name))
    workspace.refresh(
        Stage("baseline_forecast", run_forecast, [workspace.path(daily_table)], split)
    )
    return workspace.read_table("baseline_forecast")


def archives_to_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Train a model without weather from ZIP archives alone and return predictions for both splits.

    The features and model are written to the ``without_weather`` subfolder so that downstream jobs
    don't mistake them for the versions with weather. Predictions are null if the training set is
    empty.
    """
    workspace = Workspace(spark, out_dir)
    no_weather_workspace = Workspace(spark, workspace.path("without_weather"))

    def extract_archives() -> None:
        downloads = read_input(spark, data_dir, "trip_archives")
        workspace.write_table("archive_members", land_archives(workspace, downloads))

    def clean_trips() -> None:
        members = workspace.read_table("archive_members")
        publish_cleaned_trips(
            workspace, archives.read_extracted_files(members, workspace.path("landing"))
        )

    def add_features() -> None:
        feature_table = feature_jobs.build_features(
            workspace.read_table("cleaned_trips"), None, split=split
        )
        feature_jobs.publish_features(
            no_weather_workspace, feature_table.drop(*WEATHER_COLUMNS)
        )

    input_paths = resolve_input_paths(spark, data_dir, "trip_archives")
    trips_path = workspace.path("cleaned_trips")
    workspace.refresh(Stage("archive_members", extract_archives, input_paths))
    workspace.refresh(
        Stage("cleaned_trips", clean_trips, [workspace.path("archive_members")])
    )
    no_weather_workspace.refresh(
        Stage("demand_features", add_features, [trips_path], split.history_end)
    )
    no_weather_workspace.refresh(
        build_training_stage(no_weather_workspace, "location", boosting, split)
    )
    dataset = split_by_year(no_weather_workspace.read_table("demand_features"), split)
    has_training_data = not dataset.filter("split = 'train'").isEmpty()
    predictions = predict(
        load_model(spark, model_path(no_weather_workspace, "location")),
        dataset,
        clip=True,
    )
    return predictions.selectExpr(
        *STATION_DAY_KEY,
        "split",
        *POSITION_COLUMNS,
        "nearby_avg_popularity",
        "departure_count",
        f"IF({has_training_data}, predicted_departure_count, NULL) AS predicted_departure_count",
    )


def files_to_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: GridSpec = GridSpec(),
    date: dt.date = SCENARIO_DATE,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Run the pipeline from raw trip files to a grid ranked by predicted and observed demand."""
    workspace = Workspace(spark, out_dir)
    read_table = workspace.read_table
    feature_table = files_to_features(spark, data_dir, workspace.root, split)

    def build_grid_features() -> None:
        pois = read_input(spark, data_dir, "pois")
        poi_features = places.surroundings(
            cells.build_grid_cells(spark, grid), pois, CENTER_COLUMNS
        )
        grid_features = cells.with_scenario(
            poi_features, date, cells.get_scenario_weather(feature_table, date)
        )
        workspace.write_table("grid_features", grid_features)

    def score_grid() -> None:
        stations = (
            feature_table.filter(col("year") == split.test_year)
            .groupBy("station_name", *POSITION_COLUMNS)
            .agg(avg("departure_count").alias("avg_departures"))
        )
        assigned_stations = grid_jobs.assign_stations_to_grid(workspace, stations, grid)
        cells_with_demand = cells.with_observed_demand(
            read_table("grid_features"), assigned_stations, "grid_id"
        )
        grid_jobs.publish_scored_grid(
            workspace, model_path(workspace, "poi_only"), cells_with_demand
        )

    def compare_rankings() -> None:
        scored_cells = read_table("scored_grid").withColumnRenamed("grid_id", "cell_id")
        workspace.write_csv(
            "top_cell_coverage",
            siting.compute_top_k_coverage(scored_cells),
            ["ranked_by", "k"],
        )
        overlap = siting.find_top_k_agreement(scored_cells)
        workspace.write_csv("top_cell_overlap", overlap, ["k", "predicted_rank"])

    input_paths = [
        workspace.path("demand_features_poi"),
        *resolve_input_paths(spark, data_dir, "pois"),
    ]
    workspace.refresh(
        build_training_stage(workspace, "poi_only", boosting, split),
        Stage("grid_features", build_grid_features, input_paths, (grid, date)),
    )
    scoring_input_paths = [
        model_path(workspace, "poi_only"),
        workspace.path("grid_features"),
    ]
    workspace.refresh(Stage("scored_grid", score_grid, scoring_input_paths))
    workspace.refresh(
        Stage("top_cell_overlap.csv", compare_rankings, [workspace.path("scored_grid")])
    )
    tiered_cells = siting.with_demand_tiers(
        read_table("scored_grid").select(*grid_jobs.SCORED_CELL_COLUMNS)
    )
    return siting.with_top_k_membership(tiered_cells.drop("marker_size"), "grid_id")
