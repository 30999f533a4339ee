"""Station profiles, classification, rankings and demand correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, inline, lit, struct

from spokecast.functions.numeric import correlation
from spokecast.operators import maps
from spokecast.operators.places import AREA_FLAGS
from spokecast.operators.ranking import top_k
from spokecast.operators.staging import stage, stage_with_metrics
from spokecast.schemas import NEARBY_COUNT_COLUMNS, SURROUNDINGS_COLUMNS

HISTORY_AGGREGATES = {
    "days_count": "count(1)",
    "total_departures": "sum(departure_count)",
    "avg_departures": "avg(departure_count)",
    "first_date": "min(date)",
    "last_date": "max(date)",
    "years_active": "datediff(max(date), min(date)) / 365",
}

# The five point-of-interest (POI) count columns in a station profile, keyed by alias.
PROFILE_COUNTS = {
    "subway": NEARBY_COUNT_COLUMNS["subway_stations"],
    **{
        name: NEARBY_COUNT_COLUMNS[name]
        for name in ("restaurants", "shops", "offices", "universities")
    },
}

# Score expression per station type. The highest score sets the type; ties go to the first listed.
TYPE_SCORES = {
    "Transit Hub": "3 * is_transit_hub + 2 * nearby_subway_stations_count",
    "Commercial": "3 * is_commercial_area + (nearby_shops_count + nearby_restaurants_count) / 10",
    "University": "5 * is_near_university",
    "Park/Recreation": "nearby_parks_area_sqm / 10000",
    "Office": "nearby_offices_count / 5",
}
RESIDENTIAL_SCORE_THRESHOLD = 2

# (ranking expression, k) for each station type that has a top-k list.
TYPE_LEADERS = {
    "Transit Hub": ("nearby_subway_stations_count", 3),
    "Commercial": ("nearby_shops_count + nearby_restaurants_count", 3),
    "University": ("0", 5),
}

# Number of top stations to report for each profile metric.
TOP_K_BY_METRIC = {"total_departures": 20, "avg_departures": 10, "total_poi": 10}

# Columns to correlate with demand.
POI_CORRELATION_COLUMNS = ("total_poi", "subway", "restaurants", "universities")
WEATHER_CORRELATION_COLUMNS = (
    "temperature_2m_mean",
    "precipitation_sum",
    "windspeed_10m_max",
)


def compute_station_history(station_days: DataFrame) -> DataFrame:
    """Aggregate active days, departures and time in service per station."""
    agg_exprs = (
        expr(f"{agg_sql} AS {name}") for name, agg_sql in HISTORY_AGGREGATES.items()
    )
    return station_days.groupBy("station_name").agg(*agg_exprs)


def search(stations: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose station name contains a regex match, ignoring ASCII case."""
    return stations.filter(col("station_name").rlike(f"(?i){pattern}"))


def cohorts(
    history: DataFrame, old_threshold_years: float = 7, new_threshold_years: float = 3
) -> DataFrame:
    """Compute the station count and mean demand for the old and new station cohorts."""
    cohort_conditions = {
        "old": f"years_active > {old_threshold_years}",
        "new": f"years_active < {new_threshold_years}",
    }
    structs_sql = ", ".join(
        f"""struct('{cohort}' AS cohort, count_if({condition}) AS station_count,
                   avg(avg_departures) FILTER (WHERE {condition}) AS avg_departures)"""
        for cohort, condition in cohort_conditions.items()
    )
    return history.selectExpr(f"array({structs_sql}) AS cohorts").select(
        inline("cohorts")
    )


def build_profiles(stations: DataFrame) -> DataFrame:
    """Select each station's history metrics, five POI counts and total POI count.

    ``stations`` must already have the history and surroundings columns.
    """
    return stations.selectExpr(
        "station_name",
        *HISTORY_AGGREGATES,
        *(f"{column} AS {name}" for name, column in PROFILE_COUNTS.items()),
        f"{' + '.join(PROFILE_COUNTS.values())} AS total_poi",
    )


def get_top_stations(
    profiles: DataFrame, k_by_metric: Mapping[str, int] = TOP_K_BY_METRIC
) -> DataFrame:
    """Return the top-k stations for each profile metric, breaking ties by ascending name."""
    stack_args = ", ".join(
        f"'{column}', double({column}), {k}" for column, k in k_by_metric.items()
    )
    unpivoted = profiles.selectExpr(
        "*", f"stack({len(k_by_metric)}, {stack_args}) AS (ranked_by, score, k)"
    )
    sort_order = [desc("score"), "station_name"]
    return (
        top_k(
            unpivoted,
            ["ranked_by"],
            sort_order,
            max(k_by_metric.values()),
            "station_rank",
        )
        .filter("station_rank <= k")
        .select("ranked_by", "station_rank", "station_name", *k_by_metric)
    )


def compute_poi_correlations(
    profiles: DataFrame, features: Sequence[str] = POI_CORRELATION_COLUMNS
) -> DataFrame:
    """Compute each feature's correlation with mean daily departures across stations."""
    correlation_structs = [
        struct(
            lit(feature).alias("feature"),
            count("*").alias("station_count"),
            correlation(feature, "avg_departures").alias("correlation"),
        )
        for feature in features
    ]
    return profiles.agg(array(*correlation_structs).alias("features")).select(
        inline("features")
    )


def compute_weather_correlations(
    days_with_weather: DataFrame, columns: Sequence[str] = WEATHER_CORRELATION_COLUMNS
) -> DataFrame:
    """Compute each weather column's correlation with daily departures, per station."""
    correlation_structs = [
        struct(
            lit(column).alias("weather_column"),
            count(column).alias("day_count"),
            F.round(correlation(column, "departure_count"), 6).alias("correlation"),
        )
        for column in columns
    ]
    per_station = days_with_weather.groupBy("station_name").agg(
        array(*correlation_structs).alias("columns")
    )
    return per_station.select("station_name", inline("columns"))


def classify(surroundings: DataFrame) -> DataFrame:
    """Add ``station_type`` by scoring each station's surroundings. Missing columns default to 0."""
    missing_cols = [
        name
        for name in (*SURROUNDINGS_COLUMNS, *AREA_FLAGS)
        if name not in surroundings.columns
    ]
    scores_sql = ", ".join(f"double({score})" for score in TYPE_SCORES.values())
    types_sql = ", ".join(f"'{name}'" for name in TYPE_SCORES)
    return (
        surroundings.selectExpr("*", *(f"0 AS {name}" for name in missing_cols))
        .selectExpr("*", f"array({scores_sql}) AS scores")
        .selectExpr(
            "*",
            f"""IF(array_max(scores) < {RESIDENTIAL_SCORE_THRESHOLD}, 'Residential',
                   elt(int(array_position(scores, array_max(scores))), {types_sql})) AS station_type""",
        )
        .drop("scores", *missing_cols)
    )


def with_demand_markers(stations: DataFrame) -> DataFrame:
    """Add ``marker_size``, scaled between the minimum and maximum of ``avg_departures``."""
    stations, demand_range = stage_with_metrics(
        stations, low=F.min("avg_departures"), high=F.max("avg_departures")
    )
    low, high = (lit(demand_range[bound]).cast("double") for bound in ("low", "high"))
    return stations.withColumn(
        "marker_size", maps.marker_size("avg_departures", low, high, 15)
    )


def count_by_type(classified_stations: DataFrame) -> DataFrame:
    """Count the stations of each type."""
    return classified_stations.groupBy("station_type").agg(
        count("*").alias("station_count")
    )


def get_type_leaders(classified_stations: DataFrame) -> DataFrame:
    """Return each type's station count and the names of its top stations in rank order."""
    classified_stations = stage(classified_stations)
    type_cases = " ".join(
        f"WHEN '{name}' THEN struct(bigint({score}) AS score, {k} AS k)"
        for name, (score, k) in TYPE_LEADERS.items()
    )
    scored = classified_stations.selectExpr(
        "station_type", "station_name", f"CASE station_type {type_cases} END AS list"
    )
    max_k = max(k for _, k in TYPE_LEADERS.values())
    top_stations = (
        top_k(
            scored,
            ["station_type"],
            [desc("list.score"), "station_name"],
            max_k,
            "rank",
        )
        .groupBy("station_type")
        .agg(
            expr(
                """array_sort(collect_list((rank, station_name)) FILTER (WHERE rank <= list.k))
                     .station_name AS leaders"""
            )
        )
    )
    return count_by_type(classified_stations).join(top_stations, "station_type")


def find_top_k_overlap(stations: DataFrame, k: int = 10) -> DataFrame:
    """For each category, find the stations in the top ``k`` by both that category and mean demand."""
    layers = {**maps.STATION_LAYERS, "demand": "avg_departures"}
    unpivoted = maps.unpivot_layers(stations, "station_name", layers)
    top_stations = top_k(
        unpivoted, ["layer"], [desc("value"), "station_name"], k, "rank"
    )
    names_by_layer = top_stations.selectExpr(
        *(
            f"collect_list(IF(layer = '{name}', station_name, NULL)) AS {name}"
            for name in layers
        )
    )
    overlaps_sql = ", ".join(
        f"'{name}', array_sort(array_intersect({name}, demand))"
        for name in maps.STATION_LAYERS
    )
    return names_by_layer.selectExpr(
        f"explode(map({overlaps_sql})) AS (category, common_stations)"
    ).selectExpr(
        "category",
        "bigint(size(common_stations)) AS overlap_count",
        f"100D * size(common_stations) / {k} AS overlap_pct",
        "common_stations",
    )
