"""Jobs that compare an external study's cell forecasts with the existing station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, desc, expr

from spokecast.operators import grid, siting
from spokecast.operators.staging import stage, stage_with_metrics
from spokecast.schemas import POSITION_COLUMNS
from spokecast.session import run_concurrently
from spokecast.settings import TEST_YEAR
from spokecast.sources.tables import read_input
from spokecast.sources.workspace import Workspace

REPORTED_CANDIDATES = 20


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return siting.filter_scored_cells(read_input(spark, data_dir, "cell_forecasts"))


def _load_station_demand(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return grid.compute_station_demand(read_input(spark, data_dir, "trips"), year)


def _load_cell_comparison(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    cells = _cells(spark, data_dir)
    stations = _load_station_demand(spark, data_dir, year)
    return siting.compare_cells(cells, siting.assign_stations_to_cells(stations, cells))


def cell_demand_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Export each cell's predicted and observed demand, with its tier and marker size.

    Stations that match no cell with a forecast are reported separately.
    """
    workspace = Workspace(spark, out_dir)
    cells = _cells(spark, data_dir)
    stations = stage(_load_station_demand(spark, data_dir, year))
    assigned_stations = stage(siting.assign_stations_to_cells(stations, cells))
    comparison = siting.with_demand_tiers(
        siting.compare_cells(cells, assigned_stations)
    )
    unmatched = stations.join(assigned_stations, "station_name", "left_anti").select(
        "station_name", *POSITION_COLUMNS
    )
    sort_keys = [desc("predicted_demand"), "cell_id"]
    run_concurrently(
        spark,
        lambda: workspace.write_csv("cell_comparison", comparison, sort_keys),
        lambda: workspace.set_aside("stations_in_no_cell", unmatched),
    )
    return comparison


def cell_demand_summary(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Compare total predicted and observed demand over the study area."""
    return siting.summarize_cells(_load_cell_comparison(spark, data_dir, year))


def expansion_opportunities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TEST_YEAR,
    quantile: float = siting.OPPORTUNITY_QUANTILE,
) -> DataFrame:
    """Rank and export cells with no station and high predicted demand (top quartile by default)."""
    workspace = Workspace(spark, out_dir)
    candidates = siting.find_opportunities(
        _load_cell_comparison(spark, data_dir, year), quantile
    )
    ranked, metrics = stage_with_metrics(
        siting.rank_opportunities(candidates),
        candidates=count("*"),
        mean_predicted_demand=avg("predicted_demand"),
        best_cells=expr(f"""sort_array(collect_list(
                  IF(opportunity_rank <= {REPORTED_CANDIDATES}, (opportunity_rank, cell_id), NULL)
                )).cell_id"""),
    )
    workspace.write_csv("expansion_opportunities", ranked, ["opportunity_rank"])
    workspace.report("expansion_opportunities", metrics)
    return ranked


def spaced_site_selection(
    spark: SparkSession,
    data_dir: str,
    sites: int = 20,
    spacing_km: float = 1.0,
    year: int = TEST_YEAR,
) -> DataFrame:
    """Select the top expansion candidates, subject to a minimum spacing of ``spacing_km``."""
    candidates = siting.find_opportunities(_load_cell_comparison(spark, data_dir, year))
    return siting.select_spaced_sites(candidates, sites, spacing_km)


def top_cell_coverage(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Compute station coverage of the top cells by prediction, observed demand and station count."""
    return siting.compute_top_k_coverage(_load_cell_comparison(spark, data_dir, year))


def top_cell_overlap(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """List the cells that rank in the top k by both predicted demand and station count."""
    return siting.find_top_k_agreement(_load_cell_comparison(spark, data_dir, year))


def top_cell_difference(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Summarize the top cells where the forecast and station network rankings differ."""
    return siting.summarize_top_k_disagreement(
        _load_cell_comparison(spark, data_dir, year)
    )


def relocation_candidates(
    spark: SparkSession, data_dir: str, year: int = TEST_YEAR
) -> DataFrame:
    """Rank stations by ascending usage, with each one's cell forecast and nearest neighbor."""
    stations = stage(_load_station_demand(spark, data_dir, year))
    return siting.rank_least_used_stations(stations, _cells(spark, data_dir))
