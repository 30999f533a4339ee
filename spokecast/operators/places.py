"""Points of interest (POIs): categories, park areas and proximity features for sites."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from spokecast.functions.geo import haversine_km, bounding_box_around
from spokecast.functions.outlines import (
    HAS_FINITE_BOX,
    polygon_area_sqm,
    polygon_intersects_box,
    clean_polygon,
)
from spokecast.operators.joins import fan_out_join, lookup_join
from spokecast.operators.spatial import box_join, prefilter_boxes
from spokecast.operators.staging import get_staged_size, stage
from spokecast.schemas import (
    BBOX_COLUMNS,
    NEARBY_COUNT_COLUMNS,
    PARK_AREA_COLUMN,
    POSITION_COLUMNS,
    SURROUNDINGS_COLUMNS,
)
from spokecast.settings import WALKING_DISTANCE_METERS

# The map tag predicate for each category. A POI can match several categories.
CATEGORY_TAGS = {
    "subway_stations": "tags['railway'] = 'station' OR tags['station'] = 'subway'",
    "bus_stops": "tags['highway'] = 'bus_stop'",
    "restaurants": "tags['amenity'] IN ('restaurant', 'cafe', 'fast_food')",
    "shops": "tags['shop'] IS NOT NULL",
    "offices": "tags['office'] IS NOT NULL",
    "parks": "tags['leisure'] = 'park'",
    "universities": "tags['amenity'] = 'university'",
    "schools": "tags['amenity'] = 'school'",
    "hospitals": "tags['amenity'] = 'hospital'",
    "banks": "tags['amenity'] = 'bank'",
}

# The predicate on nearby POI counts that sets each flag.
AREA_FLAGS = {
    "is_transit_hub": "nearby_subway_stations_count > 0",
    "is_commercial_area": "nearby_shops_count > 10",
    "is_near_university": "nearby_universities_count > 0",
}

TOTAL_COUNT_SQL = f"({' + '.join(NEARBY_COUNT_COLUMNS.values())})"

# POI measures that are summed for each nearby site.
_MEASURE_COLUMNS = (*NEARBY_COUNT_COLUMNS, "area_sqm")

# A patch (a grid cell of about 25 m) with at least this many points is pre-aggregated for the join.
_PATCH_DEGREES = 2.0**-12
_DENSE_PATCH_POINTS = 16
# Below this many candidate pairs, detecting dense patches costs more than it can save.
_FEW_PAIRS = 50_000_000


def categorize(pois: DataFrame) -> DataFrame:
    """Return one row per POI and category that its tags match."""
    category_exprs = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in CATEGORY_TAGS.items()
    )
    return pois.selectExpr(
        "poi_id",
        f"explode(array({category_exprs})) AS category",
        "tags['name'] AS poi_name",
    ).filter("category IS NOT NULL")


def _with_park_area(pois: DataFrame) -> DataFrame:
    outline = when(expr(CATEGORY_TAGS["parks"]), clean_polygon("polygons"))
    return pois.withColumn("outline", outline).withColumn(
        "area_sqm", polygon_area_sqm("outline")
    )


def parks(pois: DataFrame) -> DataFrame:
    """Return the parks with their bounding box, ``outline`` and ``area_sqm``."""
    park_pois = pois.filter(CATEGORY_TAGS["parks"])
    return _with_park_area(park_pois).select(
        "poi_id", *BBOX_COLUMNS, "outline", "area_sqm"
    )


def surroundings(
    sites: DataFrame,
    pois: DataFrame,
    position: Sequence[str] = POSITION_COLUMNS,
    meters: float = WALKING_DISTANCE_METERS,
    shape: str = "square",
) -> DataFrame:
    """Add the count of nearby POIs per category, and the park area, to each site.

    A POI is nearby if its bounding box intersects the ``square`` or ``circle`` that extends
    ``meters`` from the site. This is exact for points but can overcount irregular shapes;
    ``match_parks_by_outline`` identifies those cases. A nearby park contributes its whole area.

    POIs are read once, and those far from every site are filtered out during the scan.
    """
    if shape not in ("square", "circle"):
        raise ValueError(f"The shape must be 'square' or 'circle', not {shape!r}")
    sites = stage(sites)
    search_boxes = sites.select(*position).withColumns(
        bounding_box_around(*position, meters)
    )
    valid_pois = pois.filter(" OR ".join(CATEGORY_TAGS.values())).filter(HAS_FINITE_BOX)
    candidates = _with_park_area(
        prefilter_boxes(valid_pois, search_boxes, "poi_id")
    ).selectExpr(
        "poi_id",
        *BBOX_COLUMNS,
        "area_sqm",
        *(f"bigint({CATEGORY_TAGS[name]}) AS {name}" for name in NEARBY_COUNT_COLUMNS),
    )
    if shape == "square":
        nearby = _aggregate_places_in_squares(
            stage(candidates), search_boxes.distinct(), get_staged_size(sites).rows
        )
    else:
        nearby = box_join(candidates, search_boxes.distinct(), "poi_id")
        lat, lon = position
        nearest_lat = f"greatest(lat_min, least(lat_max, {lat}))"
        nearest_lon = f"greatest(lon_min, least(lon_max, {lon}))"
        nearby = nearby.filter(
            haversine_km(lat, lon, nearest_lat, nearest_lon) <= meters / 1000
        )
    totals = nearby.groupBy(*position).agg(
        *(F.sum(name).alias(column) for name, column in NEARBY_COUNT_COLUMNS.items()),
        F.sum("area_sqm").alias(PARK_AREA_COLUMN),
    )
    joined = sites.join(totals, list(position), "left").select(
        *sites.columns, *SURROUNDINGS_COLUMNS
    )
    return joined.fillna(0, list(SURROUNDINGS_COLUMNS))


def _aggregate_places_in_squares(
    pois: DataFrame, search_boxes: DataFrame, max_boxes: int
) -> DataFrame:
    """Return partial aggregates per search box that sum to the totals of the POIs it intersects.

    A dense patch fully contained in a box yields one pre-aggregated row. Its individual points are
    joined only to the boxes it partially overlaps, about a tenth of those it intersects.
    """
    if get_staged_size(pois).rows * max_boxes < _FEW_PAIRS:
        return box_join(pois, search_boxes, "poi_id")
    cell_exprs = ", ".join(
        f"rint({bound} / {_PATCH_DEGREES}D)" for bound in ("lat_min", "lon_min")
    )
    pois = pois.selectExpr(
        "*",
        f"IF(lat_min = lat_max AND lon_min = lon_max, xxhash64({cell_exprs}), NULL) AS patch",
    )
    patch_sizes = pois.filter("patch IS NOT NULL").groupBy("patch").count()
    dense_patches = stage(
        patch_sizes.filter(col("count") >= _DENSE_PATCH_POINTS).drop("count")
    )
    if not get_staged_size(dense_patches).rows:
        return box_join(pois, search_boxes, "poi_id")

    sparse_pois, dense_pois = (
        lookup_join(pois, dense_patches, "patch", how, ["poi_id"])
        for how in ("left_anti", "left_semi")
    )
    patch_totals = dense_pois.groupBy("patch").agg(
        *(F.min(bound).alias(bound) for bound in ("lat_min", "lon_min")),
        *(F.max(bound).alias(bound) for bound in ("lat_max", "lon_max")),
        *(F.sum(measure).alias(measure) for measure in _MEASURE_COLUMNS),
    )
    overlaps = box_join(stage(patch_totals), search_boxes, "patch")
    is_contained = expr(
        "lat_min >= south AND lat_max <= north AND lon_min >= west AND lon_max <= east"
    )
    partial_overlaps = overlaps.filter(~is_contained).select(
        "patch", *search_boxes.columns
    )
    parts = (
        box_join(sparse_pois, search_boxes, "poi_id"),
        overlaps.filter(is_contained),
        fan_out_join(dense_pois, partial_overlaps, ["patch"], ["poi_id"]).filter(
            is_contained
        ),
    )
    return reduce(
        DataFrame.union,
        (part.select(*search_boxes.columns, *_MEASURE_COLUMNS) for part in parts),
    )


def with_area_flags(sites: DataFrame) -> DataFrame:
    """Add ``total_amenities`` and the three 0/1 flags derived from a site's nearby POI counts."""
    return sites.selectExpr(
        "*",
        "nearby_restaurants_count + nearby_shops_count + nearby_banks_count AS total_amenities",
        *(f"int({predicate}) AS {flag}" for flag, predicate in AREA_FLAGS.items()),
    )


def station_surroundings(positions: DataFrame, pois: DataFrame) -> DataFrame:
    """Enrich stations with nearby POI counts, the amenity total and area flags."""
    return with_area_flags(surroundings(positions, pois))


def match_parks_by_outline(
    positions: DataFrame, pois: DataFrame, meters: float = WALKING_DISTANCE_METERS
) -> DataFrame:
    """Return each station's nearby parks and whether their polygons also intersect its search box."""
    park_polygons = _with_park_area(pois.filter(CATEGORY_TAGS["parks"])).selectExpr(
        "poi_id",
        *BBOX_COLUMNS,
        "outline",
        "area_sqm",
        "(size(polygons) > 0) IS NOT TRUE AS is_point",
    )
    intersects = col("is_point") | polygon_intersects_box("outline")
    search_boxes = positions.withColumns(bounding_box_around(*POSITION_COLUMNS, meters))
    return box_join(
        park_polygons.filter(HAS_FINITE_BOX), search_boxes, "poi_id"
    ).select("station_name", "poi_id", "area_sqm", intersects.alias("touches_outline"))


def summarize_surroundings(sites: DataFrame) -> DataFrame:
    """Return one row with the mean POI counts and park area, and the number of sites per flag."""
    return sites.selectExpr(
        "count(1) AS place_count",
        f"count_if({TOTAL_COUNT_SQL} > 0) AS places_with_poi",
        f"avg({TOTAL_COUNT_SQL}) AS avg_total_poi",
        *(
            f"avg({column}) AS avg_{name}"
            for name, column in NEARBY_COUNT_COLUMNS.items()
        ),
        f"avg({PARK_AREA_COLUMN}) AS avg_parks_area_sqm",
        f"count_if({AREA_FLAGS['is_transit_hub']}) AS transit_hubs",
        f"count_if({AREA_FLAGS['is_commercial_area']}) AS commercial_areas",
        f"count_if({AREA_FLAGS['is_near_university']}) AS near_university",
    )
