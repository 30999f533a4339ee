"""Jobs that analyze points of interest (POIs) and build station-level POI features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokecast.operators import demand, grid, maps, places, stations
from spokecast.schemas import CENTER_COLUMNS, NEARBY_COUNT_COLUMNS, POSITION_COLUMNS
from spokecast.session import run_concurrently
from spokecast.sources.tables import resolve_input_paths, read_input
from spokecast.sources.workspace import Workspace

_TYPE_EXPORT_CATEGORIES = (
    "subway_stations",
    "shops",
    "restaurants",
    "universities",
    "offices",
)


def stored_surroundings(
    workspace: Workspace, data_dir: str, positions: DataFrame
) -> DataFrame:
    """Incrementally update and return the stations' POI features.

    Only new and relocated stations are computed, unless the POI input has changed.
    """
    spark = workspace.spark
    enrich = partial(
        places.station_surroundings, pois=read_input(spark, data_dir, "pois")
    )
    poi_paths = resolve_input_paths(spark, data_dir, "pois")
    return workspace.extend_table("station_surroundings", positions, enrich, poi_paths)


def _load_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = demand.compute_station_positions(read_input(spark, data_dir, "trips"))
    return places.station_surroundings(positions, read_input(spark, data_dir, "pois"))


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.compute_station_history(
        demand.station_days(read_input(spark, data_dir, "trips"))
    )


def _load_history_and_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    station_days, positions = demand.compute_days_and_positions(
        read_input(spark, data_dir, "trips")
    )
    poi_features = places.station_surroundings(
        positions, read_input(spark, data_dir, "pois")
    )
    return stations.compute_station_history(station_days).join(
        poi_features, "station_name"
    )


def poi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify POIs by their map tags into the ten categories relevant to demand."""
    return places.categorize(read_input(spark, data_dir, "pois"))


def park_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each park's area from its polygon, excluding holes."""
    return places.parks(read_input(spark, data_dir, "pois")).select(
        "poi_id", "area_sqm"
    )


def station_poi_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the POI counts and park area within walking distance of each station.

    Reruns in the same output directory are incremental: only missing stations are computed, unless
    the POI input has changed, in which case all stations are recomputed.
    """
    positions = demand.compute_station_positions(read_input(spark, data_dir, "trips"))
    return stored_surroundings(Workspace(spark, out_dir), data_dir, positions)


def station_parks_by_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parks near each station, flagging those where only the bounding box is in range."""
    positions = demand.compute_station_positions(read_input(spark, data_dir, "trips"))
    return places.match_parks_by_outline(positions, read_input(spark, data_dir, "pois"))


def poi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the POI features of stations with those of all siting grid cells."""
    centers = grid.build_grid_cells(spark).select("grid_id", *CENTER_COLUMNS)
    station_features, cell_features = run_concurrently(
        spark,
        lambda: _load_surroundings(spark, data_dir),
        lambda: places.surroundings(
            centers, read_input(spark, data_dir, "pois"), CENTER_COLUMNS
        ),
    )

    def summarize(place_kind: str, poi_features: DataFrame) -> DataFrame:
        return places.summarize_surroundings(poi_features).select(
            lit(place_kind).alias("place_kind"), "*"
        )

    return summarize("station", station_features).unionByName(
        summarize("cell", cell_features)
    )


def station_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify stations by nearby POIs, export the types and return them with mean daily demand."""
    workspace = Workspace(spark, out_dir)
    classified = stations.classify(_load_history_and_surroundings(spark, data_dir))
    with_markers = stations.with_demand_markers(classified)
    base_columns = ("station_name", *POSITION_COLUMNS, "station_type")
    export_df = with_markers.select(
        *base_columns, *(NEARBY_COUNT_COLUMNS[name] for name in _TYPE_EXPORT_CATEGORIES)
    )
    run_concurrently(
        spark,
        lambda: workspace.write_csv("station_types", export_df),
        lambda: workspace.report(
            "station_types", dict(stations.count_by_type(with_markers).collect())
        ),
    )
    return with_markers.select(*base_columns, "avg_departures", "marker_size")


def station_type_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by type and list the top transit, retail and campus stations."""
    return stations.get_type_leaders(
        stations.classify(_load_surroundings(spark, data_dir))
    )


def station_poi_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station map layers, with marker sizes and the top ten stations per layer."""
    return maps.build_station_layers(_load_surroundings(spark, data_dir))


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station with coordinates by lifetime demand, years in service and nearby POIs."""
    return stations.build_profiles(_load_history_and_surroundings(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top stations by total departures, mean departures and nearby POI count."""
    return stations.get_top_stations(station_profiles(spark, data_dir))


def poi_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate station POI features with mean daily demand."""
    return stations.compute_poi_correlations(station_profiles(spark, data_dir))


def poi_top_overlap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the overlap between the top ``k`` stations by POI features and by demand."""
    return stations.find_top_k_overlap(
        _load_history_and_surroundings(spark, data_dir), k
    )


def search_stations(
    spark: SparkSession, data_dir: str, pattern: str = "mit"
) -> DataFrame:
    """Return the demand history of stations whose name matches ``pattern``, ignoring case."""
    return stations.search(_load_history(spark, data_dir), pattern)


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean daily demand of established and newer stations."""
    return stations.cohorts(_load_history(spark, data_dir))
