"""Compare predicted and observed demand per grid cell, and select sites for new stations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    forall,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from spokecast.functions.geo import haversine_km
from spokecast.functions.numeric import is_finite, percent
from spokecast.operators.grid import with_centers, with_observed_demand
from spokecast.operators.maps import marker_size
from spokecast.operators.quantiles import exact_quantile
from spokecast.operators.ranking import top_k, with_rank
from spokecast.operators.spatial import box_join, with_nearest_neighbor
from spokecast.operators.staging import stage_with_metrics
from spokecast.schemas import CENTER_COLUMNS

# Exclusive lower bound of each tier in predicted departures per day, highest first.
DEMAND_TIERS = {"Very High": 60, "High": 40, "Medium": 25, "Low": 15, "Very Low": 0}

# To be an opportunity, a cell's prediction must exceed this quantile across all cells.
OPPORTUNITY_QUANTILE = 0.75

# Values of k used in top-k comparisons.
TOP_K_VALUES = (20, 100)

# Round observed demand so that floating-point summation order cannot affect tie-breaking.
RANKINGS = {
    "predicted_demand": "predicted_demand",
    "actual_demand": "round(actual_demand, 6)",
    "station_count": "double(station_count)",
}

_CELL_METRIC_COLUMNS = ("predicted_demand", "actual_demand", "station_count")


def filter_scored_cells(cell_forecasts: DataFrame) -> DataFrame:
    """Return the cells that have a finite prediction."""
    return cell_forecasts.filter(is_finite("predicted_demand"))


def assign_stations_to_cells(stations: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the ``cell_id`` and ``predicted_demand`` of the cell containing each station.

    Cells include only their lower edges, can be any size, and may overlap or leave gaps. A station
    in several cells is assigned the lowest ``cell_id``; a station in no cell is dropped.
    """
    points = stations.selectExpr(
        "*",
        "latitude AS south",
        "latitude AS north",
        "longitude AS west",
        "longitude AS east",
    )
    return (
        box_join(cells, points, "cell_id")
        .filter("latitude < lat_max AND longitude < lon_max")
        .groupBy(*stations.columns)
        .agg(
            F.min("cell_id").alias("cell_id"),
            min_by("predicted_demand", "cell_id").alias("predicted_demand"),
        )
    )


def compare_cells(cells: DataFrame, assigned_stations: DataFrame) -> DataFrame:
    """Return each cell's centre, predicted demand, observed demand and station count."""
    predictions = with_centers(cells).select(
        "cell_id", *CENTER_COLUMNS, "predicted_demand"
    )
    return with_observed_demand(predictions, assigned_stations, "cell_id")


def with_demand_tiers(
    cell_metrics: DataFrame, tiers: Mapping[str, float] = DEMAND_TIERS
) -> DataFrame:
    """Add ``demand_tier`` and ``marker_size`` for cells with a positive prediction."""
    tier_cases = (
        when(col("predicted_demand") > threshold, tier)
        for tier, threshold in tiers.items()
    )
    cell_metrics, stats = stage_with_metrics(
        cell_metrics, largest=F.max("predicted_demand")
    )
    size = marker_size("predicted_demand", lit(0.0), lit(stats["largest"]), 20)
    return cell_metrics.withColumns(
        {
            "demand_tier": coalesce(*tier_cases),
            "marker_size": when(col("predicted_demand") > 0, size),
        }
    )


def flag_opportunities(
    cell_metrics: DataFrame, quantile: float = OPPORTUNITY_QUANTILE
) -> DataFrame:
    """Add ``is_opportunity``, true for cells with no station and a prediction above ``threshold``.

    The added ``threshold`` column is the given quantile of predicted demand across all cells.
    """
    threshold = exact_quantile(cell_metrics, "predicted_demand", quantile)
    return cell_metrics.withColumn("threshold", threshold).withColumn(
        "is_opportunity", expr("station_count = 0 AND predicted_demand > threshold")
    )


def find_opportunities(
    cell_metrics: DataFrame, quantile: float = OPPORTUNITY_QUANTILE
) -> DataFrame:
    """Return the cells that are candidates for a new station."""
    candidates = flag_opportunities(cell_metrics, quantile).filter("is_opportunity")
    return candidates.select(
        "cell_id", *CENTER_COLUMNS, "predicted_demand", "threshold"
    )


def _candidate_sort_order() -> list[Column | str]:
    return [desc("predicted_demand"), "cell_id"]


def rank_opportunities(candidates: DataFrame) -> DataFrame:
    """Rank candidates by descending predicted demand, breaking ties by ``cell_id``."""
    return with_rank(candidates, [], _candidate_sort_order(), "opportunity_rank")


def _meets_min_spacing(
    cell: Column, selected_sites: Column, spacing_km: float
) -> Column:
    def exceeds_spacing(site: Column) -> Column:
        coords = (point[axis] for point in (cell, site) for axis in CENTER_COLUMNS)
        return haversine_km(*coords) > spacing_km

    return forall(selected_sites, exceeds_spacing)


def select_spaced_sites(
    candidates: DataFrame,
    max_sites: int = 20,
    spacing_km: float = 1.0,
    page_size: int = 2000,
) -> DataFrame:
    """Greedily select top-ranked candidates, skipping any within ``spacing_km`` of a selected site.

    Selection is sequential but only needs the best remaining candidates. Each iteration fetches a
    page of them with a distributed top-k and scans it in order. Every candidate on that page is
    then either selected or too close to a selected site, so the spacing filter excludes the whole
    page and the next iteration resumes after it.
    """

    def append_if_eligible(acc: Column, candidate: Column) -> Column:
        is_eligible = (F.size(acc) < max_sites) & _meets_min_spacing(
            candidate, acc, spacing_km
        )
        return when(is_eligible, array_append(acc, candidate)).otherwise(acc)

    cell = struct(
        expr("-predicted_demand AS priority"),
        "cell_id",
        *CENTER_COLUMNS,
        "predicted_demand",
    )
    remaining = candidates
    selected_sites = F.slice("page", 1, 0)
    while True:
        page_result, progress = stage_with_metrics(
            remaining.orderBy(*_candidate_sort_order())
            .limit(page_size)
            .agg(sort_array(collect_list(cell)).alias("page"))
            .withColumn("taken", selected_sites)
            .withColumn("taken", aggregate("page", "taken", append_if_eligible)),
            is_done=expr(
                f"bool_and(size(taken) >= {max_sites} OR size(page) < {page_size})"
            ),
        )
        if progress["is_done"]:
            sites_df = page_result.selectExpr("posexplode(taken) AS (position, site)")
            return sites_df.selectExpr("position + 1 AS pick_order", "site.*").drop(
                "priority"
            )
        selected_sites = page_result.select("taken").scalar()
        remaining = candidates.withColumn("taken", selected_sites).filter(
            _meets_min_spacing(cell, col("taken"), spacing_km)
        )


def summarize_cells(cell_metrics: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for predicted and observed demand."""
    median = exact_quantile(cell_metrics, "predicted_demand", 0.5)
    predicted_aggs = {"total": "sum", "min": "min", "max": "max", "mean": "avg"}
    actual_aggs = {"total": "sum", "min": "min", "max": "max"}
    summary = cell_metrics.selectExpr(
        "count(1) AS cell_count",
        "count_if(station_count > 0) AS cells_with_stations",
        *(
            f"{func}(predicted_demand) AS {name}_predicted"
            for name, func in predicted_aggs.items()
        ),
        "double(NULL) AS median_predicted",
        *(
            f"{func}(actual_demand) AS {name}_actual"
            for name, func in actual_aggs.items()
        ),
        "try_divide(sum(predicted_demand), sum(actual_demand)) AS predicted_to_actual",
    )
    return summary.withColumn("median_predicted", median)


def _build_top_k_lists(
    cell_metrics: DataFrame, rankings: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Return one row per ranking, ``k`` and top-k cell, with the cell's ``rank``."""
    stack_args = ", ".join(f"'{name}', {RANKINGS[name]}" for name in rankings)
    unpivoted = cell_metrics.selectExpr(
        "cell_id",
        *_CELL_METRIC_COLUMNS,
        f"stack({len(rankings)}, {stack_args}) AS (ranked_by, score)",
    )
    return (
        top_k(
            unpivoted, ["ranked_by"], [desc("score"), "cell_id"], max(k_values), "rank"
        )
        .withColumn("k", explode(lit(list(k_values))))
        .filter("rank <= k")
    )


def _cell_summary_exprs(condition: str = "true") -> list[str]:
    return [
        f"count_if({condition}) AS cell_count",
        f"count_if({condition} AND station_count > 0) AS cells_with_stations",
        f"avg(station_count) FILTER (WHERE {condition}) AS avg_stations",
        f"avg(predicted_demand) FILTER (WHERE {condition}) AS avg_predicted",
        f"avg(actual_demand) FILTER (WHERE {condition}) AS avg_actual",
    ]


def compute_top_k_coverage(
    cell_metrics: DataFrame, k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Compute station coverage and share of observed demand for each ranking's top-k cells."""
    total_demand = cell_metrics.agg(F.sum("actual_demand")).scalar()
    return (
        _build_top_k_lists(cell_metrics, list(RANKINGS), k_values)
        .groupBy("ranked_by", "k")
        .agg(
            *map(expr, _cell_summary_exprs()), F.sum("actual_demand").alias("captured")
        )
        .withColumn("actual_captured_pct", percent("captured", total_demand))
        .drop("captured")
    )


def _join_forecast_and_network_ranks(
    cell_metrics: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Return the cells in the top k by predicted demand or station count, for each ``k``.

    A rank is null if the cell is outside the top k for that ranking.
    """
    return (
        _build_top_k_lists(
            cell_metrics, ["predicted_demand", "station_count"], k_values
        )
        .groupBy("k", "cell_id", *_CELL_METRIC_COLUMNS)
        .agg(
            expr(
                "min(rank) FILTER (WHERE ranked_by = 'predicted_demand') AS predicted_rank"
            ),
            expr(
                "min(rank) FILTER (WHERE ranked_by = 'station_count') AS station_rank"
            ),
        )
    )


def find_top_k_agreement(
    cell_metrics: DataFrame, k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Return the cells in the top k by both predicted demand and station count."""
    return (
        _join_forecast_and_network_ranks(cell_metrics, k_values)
        .filter("predicted_rank IS NOT NULL AND station_rank IS NOT NULL")
        .selectExpr(
            "k",
            "cell_id",
            "predicted_rank",
            "station_rank",
            *_CELL_METRIC_COLUMNS,
            "try_divide(actual_demand, predicted_demand) AS actual_to_predicted",
            "100D * count(1) OVER (PARTITION BY k) / k AS overlap_pct",
        )
    )


def summarize_top_k_disagreement(
    cell_metrics: DataFrame, k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Summarize the cells in the top k by only predicted demand or only station count, per ``k``."""
    side_conditions = {
        "predicted_only": "station_rank IS NULL",
        "stations_only": "predicted_rank IS NULL",
    }
    structs_sql = ", ".join(
        f"struct({k} AS k, '{side}' AS side, {', '.join(_cell_summary_exprs(f'k = {k} AND {condition}'))})"
        for k in k_values
        for side, condition in side_conditions.items()
    )
    return (
        _join_forecast_and_network_ranks(cell_metrics, k_values)
        .selectExpr(f"array({structs_sql}) AS sides")
        .select(inline("sides"))
        .withColumn("actual_to_predicted", try_divide("avg_actual", "avg_predicted"))
    )


def with_top_k_membership(
    cell_metrics: DataFrame, key_col: str, k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Rank all cells by predicted demand and by station count, and label their top-k membership."""
    metric_by_rank_col = {
        "predicted_rank": "predicted_demand",
        "station_rank": "station_count",
    }
    for rank_col, metric_col in metric_by_rank_col.items():
        ranked = with_rank(cell_metrics, [], [desc(metric_col), key_col], rank_col)
        cell_metrics = ranked.withColumn(rank_col, col(rank_col).cast("int"))
    membership_exprs = (
        f"""CASE WHEN predicted_rank <= {k} THEN IF(station_rank <= {k}, 'both', 'predicted_only')
                 ELSE IF(station_rank <= {k}, 'stations_only', 'neither') END AS top{k}_side"""
        for k in k_values
    )
    return cell_metrics.selectExpr("*", *membership_exprs)


def rank_least_used_stations(stations: DataFrame, cells: DataFrame) -> DataFrame:
    """Rank stations by ascending mean departures, with their cell forecast and nearest neighbour."""
    assigned = assign_stations_to_cells(stations, cells).select(
        "station_name", "cell_id", "predicted_demand"
    )
    enriched = with_nearest_neighbor(stations, "station_name").join(
        assigned, "station_name", "left"
    )
    ranked = with_rank(
        enriched, [], ["avg_departures", "station_name"], "candidate_rank"
    )
    return ranked.selectExpr(
        "station_name",
        "active_days",
        "avg_departures",
        "candidate_rank",
        "cell_id",
        "predicted_demand",
        "nearest AS nearest_station",
        "nearest_km",
    )
