"""Distances, bounding boxes, grid cells and station keys, computed from coordinates in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    concat_ws,
    cos,
    expr,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from spokecast.functions.numeric import as_column
from spokecast.settings import Bounds, GridSpec

# Earth radius for distances between stations (km) and for map geometry (meters).
EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_METERS = 6_371_009.0


def in_bounds(lat: str, lon: str, bounds: Bounds) -> Column:
    """Check whether a point is within the inclusive bounds. NaN is out of bounds."""
    return expr(
        f"{lat} BETWEEN {bounds.lat_min}D AND {bounds.lat_max}D"
        f" AND {lon} BETWEEN {bounds.lon_min}D AND {bounds.lon_max}D"
    )


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance between two points in kilometers."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    sin_lat = sin(radians(lat2 - lat1) / 2)
    sin_lon = sin(radians(lon2 - lon1) / 2)
    hav = sin_lat * sin_lat + cos(radians(lat1)) * cos(radians(lat2)) * (
        sin_lon * sin_lon
    )
    return atan2(sqrt(hav), sqrt(F.abs(1 - hav))) * (2 * EARTH_RADIUS_KM)


def bounding_box_around(lat: str, lon: str, meters: float) -> dict[str, Column]:
    """Return the edges of a bounding box extending ``meters`` from the point in each direction."""
    lat_delta = f"{math.degrees(meters / EARTH_RADIUS_METERS)}D"
    lon_delta = f"{lat_delta} / cos(radians({lat}))"
    return {
        "south": expr(f"{lat} - {lat_delta}"),
        "north": expr(f"{lat} + {lat_delta}"),
        "west": expr(f"{lon} - {lon_delta}"),
        "east": expr(f"{lon} + {lon_delta}"),
    }


def to_millidegrees(coordinate: str) -> Column:
    """Convert to whole millidegrees (about 100 m), rounding half to even. NaN becomes null."""
    return expr(f"nanvl(rint({coordinate} * 1000), NULL)")


def station_key(name: str, lat: str, lon: str) -> Column:
    """Build a ``name_lat_lng`` key that distinguishes locations sharing a station name."""
    coordinates = [
        coalesce((to_millidegrees(axis) / 1000).cast("string"), lit("nan"))
        for axis in (lat, lon)
    ]
    return concat_ws("_", coalesce(name, lit("unknown")), *coordinates)


def grid_edge(index: Column, origin: float, step: float) -> Column:
    """Return the lower edge of a grid row or column."""
    return index * step + origin


def _grid_index(coordinate: str, origin: float, step: float, num_cells: int) -> Column:
    value = col(coordinate)
    estimate = floor((value - origin) / step)
    # Floating-point division can be off by one cell on a boundary, so check against the edges.
    too_high = (value < grid_edge(estimate, origin, step)).cast("int")
    too_low = (value >= grid_edge(estimate + 1, origin, step)).cast("int")
    return when(
        (value >= origin) & (value < num_cells * step + origin),
        estimate - too_high + too_low,
    )


def grid_id(lat: str, lon: str, grid: GridSpec) -> Column:
    """Return the point's cell id, or null if outside the grid. Lower edges are inclusive."""
    row = _grid_index(lat, grid.bounds.lat_min, grid.step, grid.rows)
    column = _grid_index(lon, grid.bounds.lon_min, grid.step, grid.columns)
    return row * grid.columns + column
