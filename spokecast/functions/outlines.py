"""Area calculation and intersection tests for park geometries.

A geometry is a multipolygon: an array of polygons (``piece`` in the SQL). A polygon is an array of
rings, with the exterior ring first and its holes after it. A ring is an array of
``struct<lon, lat>``. It may have either winding order and does not need to be closed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokecast.functions.geo import EARTH_RADIUS_METERS
from spokecast.schemas import BBOX_COLUMNS

HAS_FINITE_BOX = " AND ".join(f"abs({edge}) < double('inf')" for edge in BBOX_COLUMNS)

_METERS_PER_DEGREE = math.radians(EARTH_RADIUS_METERS)

# The vertex after `a`, wrapping around. Only valid inside an (a, i) lambda over `ring`.
_NEXT_VERTEX_SQL = "ring[(i + 1) % size(ring)]"


def clean_polygon(geometry: str) -> Column:
    """Drop null or empty polygons, and vertices with a null or non-finite coordinate."""
    return expr(f"""transform(filter({geometry}, piece -> size(piece) > 0), piece ->
              transform(piece, ring -> coalesce(
                filter(ring, a -> abs(a.lon) < double('inf') AND abs(a.lat) < double('inf')),
                array())))""")


def polygon_area_sqm(geometry: str) -> Column:
    """Return the area of a cleaned geometry in square meters, excluding holes.

    Returns 0 if the geometry or its bounding box is missing. Applies the shoelace formula in a
    planar projection centered on the row's bounding box, which is accurate to well within one
    percent at the scale of a city park.
    """
    ring_area = f"""abs(aggregate(
        transform(ring, (a, i) ->
          (a.lon - lon_min) * ({_NEXT_VERTEX_SQL}.lat - lat_min) - ({_NEXT_VERTEX_SQL}.lon - lon_min) * (a.lat - lat_min)),
        0D, (total, term) -> total + term)) / 2"""
    polygon_area = f"""greatest(0D, aggregate(
        transform(piece, (ring, n) -> IF(n = 0, 1, -1) * {ring_area}),
        0D, (total, area) -> total + area))"""
    return expr(f"""IF({HAS_FINITE_BOX} AND {geometry} IS NOT NULL,
               aggregate({geometry}, 0D, (total, piece) -> total + {polygon_area})
                 * {_METERS_PER_DEGREE**2}D * abs(cos(radians((lat_min + lat_max) / 2))),
               0D)""")


def polygon_intersects_box(geometry: str) -> Column:
    """Check whether a cleaned geometry intersects the row's south/north/west/east bounding box.

    If no edge of a ring intersects the box, the box is entirely inside or outside that ring, so a
    point-in-polygon test on one corner is enough.
    """
    # The sign of each cross product tells which side of the edge's line the corner is on.
    cross_products = ", ".join(
        f"({_NEXT_VERTEX_SQL}.lon - a.lon) * ({lat} - a.lat) - ({_NEXT_VERTEX_SQL}.lat - a.lat) * ({lon} - a.lon)"
        for lat in ("south", "north")
        for lon in ("west", "east")
    )
    ring_intersects_box = f"""array_contains(transform(ring, (a, i) ->
        least(a.lon, {_NEXT_VERTEX_SQL}.lon) <= east AND greatest(a.lon, {_NEXT_VERTEX_SQL}.lon) >= west
        AND least(a.lat, {_NEXT_VERTEX_SQL}.lat) <= north AND greatest(a.lat, {_NEXT_VERTEX_SQL}.lat) >= south
        AND least({cross_products}) <= 0 AND greatest({cross_products}) >= 0), true)"""
    ring_contains_corner = f"""size(filter(ring, (a, i) ->
        (a.lat > south) != ({_NEXT_VERTEX_SQL}.lat > south)
        AND west < a.lon + try_divide(({_NEXT_VERTEX_SQL}.lon - a.lon) * (south - a.lat), {_NEXT_VERTEX_SQL}.lat - a.lat)
        )) % 2 = 1"""
    return expr(f"""exists({geometry}, piece -> NOT array_contains(
              transform(piece, (ring, n) ->
                ({ring_contains_corner}) = (n = 0) OR {ring_intersects_box}),
              false))""")
