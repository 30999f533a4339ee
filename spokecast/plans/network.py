"""Jobs that analyze station connectivity by trips, shared IDs and distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokecast.operators import demand, network
from spokecast.operators.joins import lookup_join
from spokecast.settings import NEIGHBOR_RADIUS_KM
from spokecast.sources.tables import read_input


def station_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the travel corridors between stations, with volume, share and typical ride time."""
    return network.summarize_corridors(read_input(spark, data_dir, "trips"))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net flow and the number of bikes and docks required."""
    return network.net_flow(read_input(spark, data_dir, "trips"))


def bike_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer monthly bike rebalancing moves into and out of each station."""
    return network.summarize_monthly_rebalancing(
        network.detect_bike_moves(read_input(spark, data_dir, "trips"))
    )


def station_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coordinates recorded for each station name, which split its rows in the daily table."""
    return network.build_position_history(read_input(spark, data_dir, "trips"))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station names linked by shared IDs, since both names and IDs change over time."""
    return network.find_identity_groups(read_input(spark, data_dir, "trips"))


def station_neighborhoods(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Find connected service areas and isolated stations."""
    station_days, positions = demand.compute_days_and_positions(
        read_input(spark, data_dir, "trips")
    )
    totals = station_days.groupBy("station_name").agg(
        F.sum("departure_count").alias("departure_count")
    )
    return network.find_service_areas(
        lookup_join(totals, positions, "station_name"), radius_km
    )


def approx_network_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of stations, routes and bikes per month, per year and overall."""
    return network.estimate_distinct_usage(read_input(spark, data_dir, "trips"))
