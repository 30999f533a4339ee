"""Station network analysis: corridors, flows, station identities and service areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    month,
    year,
)

from spokecast.functions.geo import haversine_km, to_millidegrees
from spokecast.operators.components import connected_components
from spokecast.operators.demand import filter_departures_in_area
from spokecast.operators.joins import lookup_join, split_by_group_size
from spokecast.operators.quantiles import exact_medians_with_group_sizes
from spokecast.operators.ranking import with_previous_row, with_running_totals
from spokecast.operators.spatial import aggregate_within_radius
from spokecast.operators.staging import stage
from spokecast.schemas import POSITION_COLUMNS, STATION_DAY_KEY
from spokecast.settings import MAX_TRIP_SECONDS, NEIGHBOR_RADIUS_KM

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_corridors(trips: DataFrame) -> DataFrame:
    """Compute trip count, origin share, rank and median duration per origin-destination pair."""
    pair_cols = ["start_station_name", "end_station_name"]
    complete_trips = trips.dropna(subset=pair_cols)
    trip_counts = stage(complete_trips.groupBy(*pair_cols).count())
    valid_trips = complete_trips.filter(
        f"duration > 0 AND duration < {MAX_TRIP_SECONDS}"
    )
    medians = exact_medians_with_group_sizes(
        valid_trips, trip_counts, "duration", "median_duration"
    )
    ranked = with_running_totals(
        trip_counts.withColumnRenamed("count", "trip_count"),
        ["start_station_name"],
        [desc("trip_count"), "end_station_name"],
        {"destinations": lit(1), "trips": "trip_count"},
    )
    return ranked.join(medians, pair_cols, "left").selectExpr(
        *pair_cols,
        "trip_count",
        "100D * trip_count / trips_in_all AS origin_share_pct",
        "median_duration",
        "int(destinations_so_far) AS destination_rank",
    )


def detect_bike_moves(trips: DataFrame) -> DataFrame:
    """Return one row per rebalancing move of a bike from ``from_station`` to ``to_station``.

    A move is inferred when a trip starts, at ``noticed_at``, at a different station from where the
    bike's previous trip ended. Trips are deduplicated first. No move is inferred if the two trips
    overlap or either station is null.
    """
    station_cols = ("start_station_name", "end_station_name")
    tracked_trips = trips.filter("bike_id IS NOT NULL")
    valid_trips = tracked_trips.filter("end_time >= start_time")
    valid_trips = valid_trips.select(
        "bike_id", "start_time", "end_time", *station_cols
    ).distinct()
    order = ["start_time", "end_time", *map(asc_nulls_last, station_cols)]
    lag_cols = ("end_time", "end_station_name")
    return (
        with_previous_row(
            valid_trips, tracked_trips.groupBy("bike_id").count(), order, lag_cols
        )
        .filter("previous.end_station_name != start_station_name")
        .filter("previous.end_time <= start_time")
        .selectExpr(
            "bike_id",
            "previous.end_station_name AS from_station",
            "start_station_name AS to_station",
            "start_time AS noticed_at",
        )
    )


def summarize_monthly_rebalancing(moves: DataFrame) -> DataFrame:
    """Count the bikes added and removed per station and month."""
    station_changes = moves.selectExpr(
        "stack(2, to_station, 1, from_station, -1) AS (station_name, change)",
        "trunc(date(noticed_at), 'month') AS month_start",
    )
    return station_changes.groupBy("station_name", "month_start").agg(
        expr("count_if(change > 0) AS bikes_added"),
        expr("count_if(change < 0) AS bikes_removed"),
        expr("sum(change) AS net_added"),
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals, and the bikes and docks needed per station and date.

    Bikes and docks needed come from the minimum and maximum of a running balance. A station-day
    with too many events for one task is aggregated by timestamp, then by hour, then by day.
    """
    day_key = ["date", "station_name"]
    events = (
        trips.selectExpr(
            """inline(array((start_station_name AS station_name, start_time AS time, -1 AS change),
                            (end_station_name AS station_name, end_time AS time, 1 AS change)))"""
        )
        .dropna()
        .selectExpr("*", "date(time) AS date")
    )
    small_groups, large_groups = split_by_group_size(
        events, events.groupBy(*day_key).count(), salt_by=["time"]
    )
    initial_bounds = {"lowest": col("change"), "highest": col("change")}
    daily = _combine_steps(
        small_groups.withColumns({"events": lit(1), **initial_bounds}), day_key, "time"
    )
    if large_groups is not None:
        by_timestamp = large_groups.groupBy(
            *day_key, hour("time").alias("hour"), "time"
        ).agg(count("*").alias("events"), F.sum("change").alias("change"))
        hourly = _combine_steps(
            by_timestamp.withColumns(initial_bounds), [*day_key, "hour"], "time"
        )
        daily = daily.unionByName(_combine_steps(hourly, day_key, "hour"))
    return daily.selectExpr(
        *STATION_DAY_KEY,
        "(events - change) DIV 2 AS departures",
        "(events + change) DIV 2 AS arrivals",
        "change AS net_flow",
        "greatest(0, -lowest) AS bikes_needed",
        "greatest(0, highest) AS docks_needed",
    )


def _combine_steps(steps: DataFrame, group_cols: list[str], order: str) -> DataFrame:
    """Aggregate steps, each a net change with its min and max balance, into one per group.

    Steps that tie on ``order`` apply together, because the default window frame includes all ties.
    """
    opening_balance = F.sum("change").over(
        Window.partitionBy(*group_cols).orderBy(order)
    ) - col("change")
    return (
        steps.withColumn("opening", opening_balance)
        .groupBy(*group_cols)
        .agg(
            expr("sum(events) AS events"),
            expr("sum(change) AS change"),
            expr("min(opening + lowest) AS lowest"),
            expr("max(opening + highest) AS highest"),
        )
    )


def build_position_history(trips: DataFrame) -> DataFrame:
    """Return each station name's rounded positions and their distance from its busiest one.

    Window partitions are bounded: at most one row per 0.001-degree grid cell of the service area.
    """
    position_key = ["station_name", "lat_milli", "lng_milli"]
    daily_positions = (
        filter_departures_in_area(trips)
        .withColumns(
            {
                "lat_milli": to_millidegrees("start_lat").cast("int"),
                "lng_milli": to_millidegrees("start_lng").cast("int"),
            }
        )
        .groupBy(*position_key, "date")
        .count()
        .withColumn(
            "spots_that_day", count("*").over(Window.partitionBy(*STATION_DAY_KEY))
        )
    )
    positions = daily_positions.groupBy(*position_key).agg(
        expr("sum(count) AS departure_count"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("count_if(spots_that_day > 1) AS split_days"),
    )
    station_window = Window.partitionBy("station_name").orderBy(
        desc("departure_count"), *position_key[1:]
    )
    lat = expr("lat_milli / 1000")
    lon = expr("lng_milli / 1000")
    main_position = {
        "main_lat": first(lat).over(station_window),
        "main_lon": first(lon).over(station_window),
    }
    return (
        positions.withColumns(main_position)
        .withColumn("distance_km", haversine_km(lat, lon, *main_position))
        .drop(*main_position)
    )


def _with_group_totals(df: DataFrame, group_col: str, *agg_exprs: str) -> DataFrame:
    """Add group-level aggregates to each row. Salted because one group may hold nearly all rows."""
    df = stage(df)
    group_totals = df.groupBy(group_col).agg(*map(expr, agg_exprs))
    return lookup_join(df, group_totals, group_col, salt_by=["station_name"])


def find_identity_groups(trips: DataFrame) -> DataFrame:
    """Group station names that are transitively connected through shared station IDs."""
    name_id_counts = stage(
        trips.filter("start_station_name IS NOT NULL")
        .groupBy(expr("start_station_name AS station_name"), "start_station_id")
        .count()
    )
    # Linking an ID's names to one anchor name gives the same components as linking all pairs.
    with_id = name_id_counts.filter("start_station_id IS NOT NULL")
    anchors = with_id.groupBy("start_station_id").agg(
        F.min("station_name").alias("anchor")
    )
    edges = lookup_join(with_id, anchors, "start_station_id", salt_by=["station_name"])
    components = connected_components(edges, "station_name", "anchor").toDF(
        "station_name", "root"
    )
    station_groups = (
        name_id_counts.groupBy("station_name")
        .agg(F.sum("count").alias("trips"))
        .join(components, "station_name", "left")
        .withColumn("group_name", coalesce("root", "station_name"))
    )
    return _with_group_totals(
        station_groups,
        "group_name",
        "count(1) AS group_size",
        "sum(trips) AS group_trips",
    ).select("station_name", "group_name", "group_size", "group_trips")


def find_service_areas(
    stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Assign each station with coordinates to a service area of transitively connected neighbours.

    All stations in a grid cube are neighbours, so connected components are computed on the graph
    of cubes, whose size depends on the area covered rather than the number of stations.
    """
    stations = stage(stations)
    positions = stage(aggregate_within_radius(stations, "departure_count", radius_km))
    edges = positions.select("cube", explode("cubes_reached").alias("other_cube"))
    components = connected_components(edges, "cube", "other_cube").toDF("cube", "root")
    areas = lookup_join(
        positions, components, "cube", "left", salt_by=POSITION_COLUMNS
    ).selectExpr(
        *POSITION_COLUMNS,
        "coalesce(root, cube) AS area",
        "points_within - 1 AS neighbor_count",
    )
    return _with_group_totals(
        lookup_join(stations, areas, POSITION_COLUMNS, salt_by=["station_name"]),
        "area",
        "min(station_name) AS area_name",
        "count(1) AS area_size",
        "sum(departure_count) AS area_departures",
    ).select(
        "station_name", "area_name", "neighbor_count", "area_size", "area_departures"
    )


def estimate_distinct_usage(trips: DataFrame) -> DataFrame:
    """Estimate distinct stations, routes and bikes per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    metric_cols = {
        "stations": ["start_station_name"],
        "routes": ["start_station_name", "end_station_name"],
        "bikes": ["bike_id"],
    }

    def build_sketch_sql(columns: list[str]) -> str:
        # Hash first because the sketch ignores empty strings and accepts only one column.
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        hash_expr = f"xxhash64({', '.join(columns)})"
        return f"hll_sketch_agg(IF({not_null}, {hash_expr}, NULL), {_SKETCH_BITS})"

    monthly_sketches = (
        trips.filter("start_time IS NOT NULL")
        .groupBy(year("start_time").alias("year"), month("start_time").alias("month"))
        .agg(
            count("*").alias("trip_count"),
            *(
                expr(f"{build_sketch_sql(columns)} AS {name}")
                for name, columns in metric_cols.items()
            ),
        )
    )
    periods = "array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')"
    return (
        monthly_sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_cols
            ),
        )
    )
