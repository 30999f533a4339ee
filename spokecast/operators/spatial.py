"""Exact spatial joins, implemented as equi-joins on map tiles."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from spokecast.functions.geo import EARTH_RADIUS_KM, haversine_km
from spokecast.operators.joins import fan_out_join, lookup_join
from spokecast.operators.ranking import top_k
from spokecast.operators.staging import get_staged_size, stage
from spokecast.schemas import POSITION_COLUMNS

# Tile sizes in degrees. The finest suits a walking radius and the coarsest covers the globe.
_TILE_SIZES = tuple(2.0**power for power in range(-7, 12, 3))
_TILE_KEY = ["_tile_size", "_tile_row", "_tile_col"]

# A cube ID packs three axis indexes into one bigint, which limits how small the radius can be.
_AXIS_STRIDES = {"x": 2**42, "y": 2**21, "z": 1}
_MIN_RADIUS_KM = 0.02

# Each position fans out into many candidates, so size tasks by position count rather than bytes.
_POSITIONS_PER_TASK = 2_000

# Chord distances within this tolerance of the radius fall back to the haversine formula.
_MARGIN_KM = 1e-6

# Nearest-neighbour distances (km) tie if they are equal when rounded to this many decimals.
_KM_DECIMALS = 6

# Nearest-neighbour search uses cubes of side 2**level km, from a few millimetres to the whole globe.
_FINEST_LEVEL, _COARSEST_LEVEL = -18, 14


def _clamp_degrees_sql(degrees: str) -> str:
    return f"greatest(-360D, least(360D, {degrees}))"


def _tile_index_sql(degrees: str) -> str:
    return f"floor({_clamp_degrees_sql(degrees)} / _tile_size)"


def _explode_to_tiles(
    df: DataFrame, south: str, north: str, west: str, east: str
) -> DataFrame:
    """Explode each row into one row per tile of its ``_tile_size`` that its bounds intersect."""
    return df.selectExpr(
        "*",
        f"explode(sequence({_tile_index_sql(south)}, {_tile_index_sql(north)})) AS _tile_row",
    ).selectExpr(
        "*",
        f"explode(sequence({_tile_index_sql(west)}, {_tile_index_sql(east)})) AS _tile_col",
    )


def _assign_tile_size(boxes: DataFrame) -> DataFrame:
    """Drop invalid boxes and add the smallest ``_tile_size`` at least as large as each box."""
    extent = (
        f"greatest({_clamp_degrees_sql('lat_max')} - {_clamp_degrees_sql('lat_min')},"
        f" {_clamp_degrees_sql('lon_max')} - {_clamp_degrees_sql('lon_min')})"
    )
    size_cases = " ".join(
        f"WHEN {extent} <= {size}D THEN {size}D" for size in _TILE_SIZES[:-1]
    )
    return boxes.filter(
        "lat_min <= lat_max AND lon_min <= lon_max AND NOT isnan(lat_max) AND NOT isnan(lon_max)"
    ).selectExpr("*", f"CASE {size_cases} ELSE {_TILE_SIZES[-1]}D END AS _tile_size")


def _explode_tile_sizes(windows: DataFrame) -> DataFrame:
    sizes_sql = ", ".join(f"{size}D" for size in _TILE_SIZES)
    return windows.selectExpr("*", f"explode(array({sizes_sql})) AS _tile_size")


def prefilter_boxes(boxes: DataFrame, windows: DataFrame, box_id_col: str) -> DataFrame:
    """Return each box that ``box_join`` could match to a window once, plus a few false positives.

    A box is no larger than its tile, so its centre is within one tile of any window it intersects.
    """
    center_tiles = _assign_tile_size(boxes).withColumns(
        {
            name: expr(
                _tile_index_sql(
                    f"({_clamp_degrees_sql(f'{axis}_min')} + {_clamp_degrees_sql(f'{axis}_max')}) / 2"
                )
            )
            for name, axis in {"_tile_row": "lat", "_tile_col": "lon"}.items()
        }
    )
    padded_bounds = (
        "south - _tile_size",
        "north + _tile_size",
        "west - _tile_size",
        "east + _tile_size",
    )
    window_tiles = (
        _explode_to_tiles(_explode_tile_sizes(windows), *padded_bounds)
        .select(*_TILE_KEY)
        .distinct()
    )
    return lookup_join(
        center_tiles, window_tiles, _TILE_KEY, "left_semi", [box_id_col]
    ).select(*boxes.columns)


def box_join(boxes: DataFrame, windows: DataFrame, box_id_col: str) -> DataFrame:
    """Join boxes to the search windows they intersect, edges included, with one row per pair.

    ``boxes`` (``lat_min``, ``lat_max``, ``lon_min``, ``lon_max``) is the large side and may contain
    boxes of any size; those with null, NaN or inverted bounds never match. ``windows`` (``south``,
    ``north``, ``west``, ``east``) are points or small squares.

    Each box is indexed at the smallest tile size at least as large as the box, so it spans at most
    four tiles. Windows probe every tile size. A pair is kept only in the tile containing the
    south-west corner of its intersection, which avoids a shuffle to deduplicate.
    """
    candidates = fan_out_join(
        _explode_to_tiles(
            _assign_tile_size(boxes), "lat_min", "lat_max", "lon_min", "lon_max"
        ),
        _explode_to_tiles(
            _explode_tile_sizes(windows), "south", "north", "west", "east"
        ),
        _TILE_KEY,
        salt_by=[box_id_col],
    )
    return candidates.filter(
        f"""lat_min <= north AND lat_max >= south AND lon_min <= east AND lon_max >= west
            AND _tile_row = {_tile_index_sql("greatest(lat_min, south)")}
            AND _tile_col = {_tile_index_sql("greatest(lon_min, west)")}"""
    ).drop(*_TILE_KEY)


def aggregate_within_radius(
    points: DataFrame, value_col: str, radius_km: float
) -> DataFrame:
    """Count points and sum ``value_col`` within a great-circle radius of each distinct position.

    Returns ``latitude``, ``longitude``, ``points_within`` and ``value_within`` (including the
    position's own points), the position's ``cube``, and ``cubes_reached``, the IDs of up to 125
    cubes containing those points. All points in a cube are within the radius of each other.

    Points are bucketed into 3D cubes with a side of half the radius, which works at any latitude.
    A cube entirely within a position's radius contributes its pre-aggregated totals, avoiding a
    quadratic self-join in dense clusters. Only cubes that cross the radius boundary are checked
    point by point.
    """
    if radius_km < _MIN_RADIUS_KM:
        raise ValueError(
            f"The radius must be at least {_MIN_RADIUS_KM} km: {radius_km}"
        )
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    positions = stage(
        _aggregate_by_position(points, value_col, side=chord_km / 2 + _MARGIN_KM)
    )
    centers = positions.drop("points", "total")
    if (
        num_partitions := math.ceil(
            get_staged_size(positions).rows / _POSITIONS_PER_TASK
        )
    ) > 1:
        centers = centers.repartition(num_partitions, *POSITION_COLUMNS)
    min_dist_sq = " + ".join(
        f"pow(greatest({a}_low - {a}, {a} - {a}_high, 0D), 2)" for a in _AXIS_STRIDES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - {a}_low, {a}_high - {a}), 2)" for a in _AXIS_STRIDES
    )
    candidate_cubes = (
        lookup_join(
            centers,
            _explode_neighbor_cubes(positions),
            "cube",
            salt_by=POSITION_COLUMNS,
        )
        .filter(f"sqrt({min_dist_sq}) <= {chord_km + _MARGIN_KM}D")
        .selectExpr(
            *POSITION_COLUMNS,
            "cube",
            "other_cube",
            "cube_points",
            "cube_total",
            f"sqrt({max_dist_sq}) > {chord_km - _MARGIN_KM}D AS is_cut",
        )
    )
    cube_members = positions.selectExpr(
        "cube AS other_cube",
        "true AS is_cut",
        "latitude AS other_lat",
        "longitude AS other_lon",
        "points",
        "total",
    )
    is_within_radius = (
        haversine_km(*POSITION_COLUMNS, "other_lat", "other_lon") <= radius_km
    )
    return (
        lookup_join(
            candidate_cubes,
            cube_members,
            ["other_cube", "is_cut"],
            "left",
            salt_by=POSITION_COLUMNS,
        )
        .filter(~col("is_cut") | is_within_radius)
        .groupBy(*POSITION_COLUMNS, "cube")
        .agg(
            expr("sum(IF(is_cut, points, cube_points)) AS points_within"),
            expr("sum(IF(is_cut, total, cube_total)) AS value_within"),
            collect_set("other_cube").alias("cubes_reached"),
        )
    )


def _with_cartesian_coords(positions: DataFrame) -> DataFrame:
    """Add Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in kilometres."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians(latitude))"
    return positions.selectExpr(
        "*",
        f"{axis_distance} * cos(radians(longitude)) AS x",
        f"{axis_distance} * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(latitude)) AS z",
    )


def _aggregate_by_position(points: DataFrame, value_col: str, side: float) -> DataFrame:
    """Aggregate points by position, and add Cartesian coordinates and a cube ID."""
    cube_id = " + ".join(
        f"floor({axis} / {side}D) * {stride}" for axis, stride in _AXIS_STRIDES.items()
    )
    agg_exprs = count("*").alias("points"), F.sum(value_col).alias("total")
    return _with_cartesian_coords(
        points.groupBy(*POSITION_COLUMNS).agg(*agg_exprs)
    ).selectExpr("*", f"{cube_id} AS cube")


def _explode_neighbor_cubes(positions: DataFrame) -> DataFrame:
    """Replicate each non-empty cube's totals and bounds to every cube in its 5x5x5 neighbourhood."""
    cube_stats = positions.groupBy(col("cube").alias("other_cube")).agg(
        expr("sum(points) AS cube_points"),
        expr("sum(total) AS cube_total"),
        *(expr(f"min({axis}) AS {axis}_low") for axis in _AXIS_STRIDES),
        *(expr(f"max({axis}) AS {axis}_high") for axis in _AXIS_STRIDES),
    )
    axis_offsets = [
        [steps * stride for steps in range(-2, 3)] for stride in _AXIS_STRIDES.values()
    ]
    offsets_sql = ", ".join(
        f"{sum(deltas)}L" for deltas in itertools.product(*axis_offsets)
    )
    return (
        cube_stats.selectExpr("*", f"explode(array({offsets_sql})) AS offset")
        .withColumn("cube", expr("other_cube + offset"))
        .drop("offset")
    )


def with_nearest_neighbor(points: DataFrame, name: str) -> DataFrame:
    """Add the ``name`` of each point's nearest neighbour (``nearest``) and its distance in km.

    There is no distance limit. ``nearest_km`` is rounded to six decimals, and ties are broken by
    ascending name. Both columns are null if there is no other point.

    Any other position in the same cube gives an upper bound on the nearest-neighbour distance. The
    smallest such cube gives a bound that adapts to local density, and only cubes within that bound
    are searched. This keeps the cost near linear in both dense and sparse regions.
    """
    points = stage(points)
    names_by_position = top_k(points, POSITION_COLUMNS, [name], 2, "rank").groupBy(
        *POSITION_COLUMNS
    )
    positions = stage(
        _with_cartesian_coords(
            names_by_position.agg(sort_array(collect_list(name)).alias("names"))
        )
    )
    colocated_name = get(array_remove("names", col(name)), 0)
    colocated = when(
        colocated_name.isNotNull(),
        struct(lit(0.0).alias("km"), colocated_name.alias("name")),
    )
    nearest = least(colocated, "elsewhere")
    neighbors = positions.select(*POSITION_COLUMNS, "names").join(
        _find_nearest_positions(positions), list(POSITION_COLUMNS), "left"
    )
    return lookup_join(points, neighbors, POSITION_COLUMNS, salt_by=[name]).select(
        *points.columns,
        nearest["name"].alias("nearest"),
        nearest["km"].alias("nearest_km"),
    )


def _find_nearest_positions(positions: DataFrame) -> DataFrame:
    """For each position, return the distance to the nearest other position and its lowest name."""

    def cube_index_sql(coordinate: str) -> str:
        return f"floor(({coordinate} + {EARTH_RADIUS_KM}D) / pow(2, level))"

    cube_key = ["level", *(f"{axis}_index" for axis in _AXIS_STRIDES)]
    cube_members = positions.selectExpr(
        "*", f"explode(sequence({_FINEST_LEVEL}, {_COARSEST_LEVEL})) AS level"
    ).selectExpr(
        "*", *(f"{cube_index_sql(axis)} AS {axis}_index" for axis in _AXIS_STRIDES)
    )
    position = struct(*POSITION_COLUMNS)
    cube_extremes = cube_members.groupBy(*cube_key).agg(
        F.min(position).alias("one"), F.max(position).alias("another")
    )
    neighbor = when(position == col("one"), col("another")).otherwise(col("one"))
    upper_bound_km = F.min(
        haversine_km(*POSITION_COLUMNS, neighbor["latitude"], neighbor["longitude"])
    )
    search_level = (
        f"least({_COARSEST_LEVEL}, greatest({_FINEST_LEVEL}, int(ceil(log2(reach)))))"
    )
    search_cubes = (
        lookup_join(
            cube_members,
            cube_extremes.filter("one != another"),
            cube_key,
            salt_by=POSITION_COLUMNS,
        )
        .groupBy(*POSITION_COLUMNS, *_AXIS_STRIDES)
        .agg((upper_bound_km + 2 * 10.0**-_KM_DECIMALS).alias("reach"))
        .withColumn("level", expr(search_level))
    )
    for axis in _AXIS_STRIDES:
        index_range = f"sequence({cube_index_sql(f'{axis} - reach')}, {cube_index_sql(f'{axis} + reach')})"
        search_cubes = search_cubes.withColumn(
            f"{axis}_index", explode(expr(index_range))
        )
    candidates = cube_members.selectExpr(
        *cube_key, "latitude AS lat", "longitude AS lon", "names[0] AS name"
    )
    distance_km = F.round(haversine_km(*POSITION_COLUMNS, "lat", "lon"), _KM_DECIMALS)
    return (
        lookup_join(
            candidates,
            search_cubes.select(*cube_key, *POSITION_COLUMNS),
            cube_key,
            salt_by=["name"],
        )
        .filter("lat != latitude OR lon != longitude")
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(struct(distance_km.alias("km"), "name")).alias("elsewhere"))
    )
