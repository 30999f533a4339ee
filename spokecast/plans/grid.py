"""Jobs that build features for the siting grid and score its cells for new stations."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, expr

from spokecast.models.boosting import load_model, predict
from spokecast.operators import demand, maps, places, siting
from spokecast.operators import grid as cells
from spokecast.operators.staging import stage, stage_with_metrics
from spokecast.plans.features import build_active_days_with_weather
from spokecast.plans.training import ensure_model
from spokecast.schemas import BBOX_COLUMNS, CENTER_COLUMNS, SURROUNDINGS_COLUMNS
from spokecast.session import run_concurrently
from spokecast.settings import SCENARIO_DATE, TEST_YEAR, Boosting, GridSpec, YearSplit
from spokecast.sources.tables import find_input, resolve_input_paths, read_input
from spokecast.sources.workspace import Workspace

PREVIEW_ROWS = 100

_DEMAND_COLUMNS = ("predicted_demand", "actual_demand", "station_count")
SCORED_CELL_COLUMNS = ("grid_id", *CENTER_COLUMNS, *_DEMAND_COLUMNS, "is_opportunity")


def _build_cell_centers(spark: SparkSession, grid: GridSpec) -> DataFrame:
    return cells.build_grid_cells(spark, grid).select("grid_id", *CENTER_COLUMNS)


def _publish(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    stored = workspace.write_table(name, df)
    workspace.write_csv(f"{name}_preview", stored, ["grid_id"], first=PREVIEW_ROWS)
    return stored


def _load_scenario_weather(spark: SparkSession, data_dir: str, date: dt.date) -> dict:
    payloads = find_input(spark, data_dir, "weather_payloads")
    if payloads is None:
        return cells.DEFAULT_WEATHER
    trips = read_input(spark, data_dir, "trips")
    return cells.get_scenario_weather(
        build_active_days_with_weather(trips, payloads, date, date), date
    )


def assign_stations_to_grid(
    workspace: Workspace, stations: DataFrame, grid: GridSpec
) -> DataFrame:
    """Assign each station to a grid cell and report how many fall outside the grid."""
    assigned_stations, metrics = stage_with_metrics(
        cells.assign_grid_ids(stations, grid),
        stations_assigned=count("grid_id"),
        stations_off_grid=expr("count_if(grid_id IS NULL)"),
    )
    workspace.report("grid_stations", metrics)
    return assigned_stations


def _load_stations_on_grid(
    workspace: Workspace, data_dir: str, grid: GridSpec, year: int
) -> DataFrame:
    stations = cells.compute_station_demand(
        read_input(workspace.spark, data_dir, "trips"), year
    )
    return assign_stations_to_grid(workspace, stations, grid)


def publish_scored_grid(
    workspace: Workspace, model_dir: str, cell_features: DataFrame
) -> DataFrame:
    """Score cells with a saved model and write their predicted and observed demand.

    The model must already exist and is not modified.
    """
    model = load_model(workspace.spark, model_dir)
    predictions = predict(
        model, cell_features, clip=True, column="predicted_demand"
    ).select(
        "grid_id",
        *CENTER_COLUMNS,
        *BBOX_COLUMNS,
        *SURROUNDINGS_COLUMNS,
        *_DEMAND_COLUMNS,
    )
    flagged = siting.flag_opportunities(stage(predictions)).drop("threshold")
    scored = workspace.write_table("scored_grid", flagged).select(
        *SCORED_CELL_COLUMNS, *SURROUNDINGS_COLUMNS
    )
    opportunities = scored.filter("is_opportunity")
    sort_keys = [desc("predicted_demand"), "grid_id"]
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_csv("grid_comparison", scored, sort_keys),
        lambda: workspace.write_csv("grid_opportunities", opportunities, sort_keys),
    )
    return scored.select(*SCORED_CELL_COLUMNS)


def network_extent(
    spark: SparkSession, data_dir: str, grid: GridSpec = GridSpec()
) -> DataFrame:
    """Check that the siting grid covers the station network and compute the map center."""
    return cells.summarize_grid_coverage(
        demand.compute_station_positions(read_input(spark, data_dir, "trips")), grid
    )


def grid_scenario_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: GridSpec = GridSpec(),
    date: dt.date = SCENARIO_DATE,
) -> DataFrame:
    """Write the siting grid with the calendar features and mean weather for ``date`` on every cell."""
    scenario_weather = _load_scenario_weather(spark, data_dir, date)
    cell_features = cells.with_scenario(
        cells.build_grid_cells(spark, grid), date, scenario_weather
    )
    return _publish(Workspace(spark, out_dir), "grid_scenario", cell_features)


def grid_poi_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: GridSpec = GridSpec(),
) -> DataFrame:
    """Write the POI counts and park area within walking distance of each cell center.

    Reruns in the same output directory are incremental: only missing cells are computed, unless the
    POI input has changed, in which case all cells are recomputed.
    """
    workspace = Workspace(spark, out_dir)
    pois = read_input(spark, data_dir, "pois")
    enrich = partial(places.surroundings, pois=pois, position=CENTER_COLUMNS)
    poi_paths = resolve_input_paths(spark, data_dir, "pois")
    enriched = workspace.extend_table(
        "cell_surroundings", _build_cell_centers(spark, grid), enrich, poi_paths
    )
    return _publish(workspace, "grid_poi_features", enriched)


def grid_poi_layers(
    spark: SparkSession, data_dir: str, grid: GridSpec = GridSpec()
) -> DataFrame:
    """Build the POI density map layers, with marker sizes and the ten densest cells."""
    pois = read_input(spark, data_dir, "pois")
    return maps.build_grid_layers(
        places.surroundings(_build_cell_centers(spark, grid), pois, CENTER_COLUMNS)
    )


def grid_actual_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: GridSpec = GridSpec(),
    year: int = TEST_YEAR,
) -> DataFrame:
    """Sum mean station demand per grid cell for ``year`` and report the off-grid station count."""
    assigned_stations = _load_stations_on_grid(
        Workspace(spark, out_dir), data_dir, grid, year
    )
    return cells.with_observed_demand(
        _build_cell_centers(spark, grid), assigned_stations, "grid_id"
    )


def trip_end_heatmap(
    spark: SparkSession, data_dir: str, grid: GridSpec = GridSpec()
) -> DataFrame:
    """Count the trips that start and end in each cell, including those away from stations."""
    return cells.count_trip_ends_per_cell(read_input(spark, data_dir, "trips"), grid)


def grid_demand_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    grid: GridSpec = GridSpec(),
    date: dt.date = SCENARIO_DATE,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Score each cell with the POI-only model and flag high-demand cells that have no station.

    Uses the model in ``model_dir`` if given. Otherwise uses the model in the output directory,
    training one if none exists there. A saved model is never modified.
    """
    workspace = Workspace(spark, out_dir)

    def resolve_model_dir() -> str:
        return model_dir or ensure_model(
            workspace, data_dir, "poi_only", boosting, split
        )

    def build_cell_features() -> DataFrame:
        pois = read_input(spark, data_dir, "pois")
        poi_features = places.surroundings(
            cells.build_grid_cells(spark, grid), pois, CENTER_COLUMNS
        )
        cell_features = cells.with_scenario(
            poi_features, date, _load_scenario_weather(spark, data_dir, date)
        )
        assigned_stations = _load_stations_on_grid(
            workspace, data_dir, grid, split.test_year
        )
        return stage(
            cells.with_observed_demand(cell_features, assigned_stations, "grid_id")
        )

    return publish_scored_grid(
        workspace, *run_concurrently(spark, resolve_model_dir, build_cell_features)
    )
