"""Map layer tables: one row per marker, with its size and top-k rank."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from spokecast.operators.joins import lookup_join
from spokecast.operators.places import TOTAL_COUNT_SQL
from spokecast.operators.ranking import top_k
from spokecast.operators.staging import stage
from spokecast.schemas import NEARBY_COUNT_COLUMNS, PARK_AREA_COLUMN

# Marker radii for the minimum value, for a layer whose values are all equal, and for zero values.
MIN_MARKER_SIZE = 5.0
UNIFORM_MARKER_SIZE = 10.0
EMPTY_MARKER_SIZE = 3.0

# Number of top-ranked markers per layer.
TOP_MARKER_COUNT = 10

# Round park areas so that floating-point summation order cannot break ties.
STATION_LAYERS = {**NEARBY_COUNT_COLUMNS, "parks": f"round({PARK_AREA_COLUMN})"}
GRID_LAYERS = {
    **NEARBY_COUNT_COLUMNS,
    "parks": PARK_AREA_COLUMN,
    "total": TOTAL_COUNT_SQL,
}


def marker_size(value_col: str, low: Column, high: Column, size_range: float) -> Column:
    """Scale linearly over ``size_range`` from ``low`` to ``high``; use a uniform size if equal."""
    scaled = MIN_MARKER_SIZE + try_divide(
        size_range * (col(value_col) - low), high - low
    )
    return when(low == high, UNIFORM_MARKER_SIZE).otherwise(scaled)


def unpivot_layers(
    sites: DataFrame, key_col: str, layers: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per site and layer, with columns ``layer``, the site key and ``value``."""
    stack_args = ", ".join(
        f"'{layer}', double({expr})" for layer, expr in layers.items()
    )
    stacked = sites.selectExpr(
        key_col, f"stack({len(layers)}, {stack_args}) AS (layer, value)"
    )
    return stacked.select("layer", key_col, "value")


def _with_layer_stats(values: DataFrame, key_col: str) -> DataFrame:
    """Add each layer's ``low`` and ``high`` value, and the ``top_rank`` of its top sites."""
    top_sites = top_k(
        values, ["layer"], [desc("value"), key_col], TOP_MARKER_COUNT, "top_rank"
    )
    ranges = values.groupBy("layer").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    rank_maps = top_sites.groupBy("layer").agg(
        map_from_entries(collect_list(struct(key_col, "top_rank"))).alias("ranks")
    )
    return lookup_join(
        values, ranges.join(rank_maps, "layer"), "layer", salt_by=[key_col]
    ).withColumn("top_rank", try_element_at("ranks", key_col))


def build_station_layers(stations: DataFrame) -> DataFrame:
    """Build one layer per POI category, each containing every station."""
    values = unpivot_layers(stage(stations), "station_name", STATION_LAYERS)
    size = when(F.expr("value = 0 AND low != high"), EMPTY_MARKER_SIZE).otherwise(
        marker_size("value", col("low"), col("high"), 15)
    )
    return _with_layer_stats(values, "station_name").select(
        *values.columns, size.alias("marker_size"), "top_rank"
    )


def build_grid_layers(cells: DataFrame) -> DataFrame:
    """Build one layer per POI category and one for the total, excluding empty cells."""
    values = unpivot_layers(stage(cells), "grid_id", GRID_LAYERS).filter("value > 0")
    return _with_layer_stats(values, "grid_id").select(
        *values.columns,
        marker_size("value", lit(0.0), col("high"), 25).alias("marker_size"),
        F.expr("IF(layer = 'total', top_rank, NULL) AS top_rank"),
    )
