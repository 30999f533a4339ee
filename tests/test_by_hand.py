"""Tests against hand-computed results on small inputs, including ties and boundary values."""

import datetime as dt
import math

import pytest
from pytest import approx

from spokecast.operators import (
    baseline,
    demand,
    diagnostics,
    evaluation,
    features,
    maps,
    network,
    places,
    reports,
    siting,
    stations,
)
from spokecast.operators import grid as cells
from spokecast.plans.places import station_types
from spokecast.schemas import NEARBY_COUNT_COLUMNS, PARK_AREA_COLUMN
from spokecast.settings import Bounds, GridSpec
from tests.builders import make_df, place, make_trip, collect_sorted, write_tables

MON, TUE, WED, SAT = (dt.date(2024, 7, day) for day in (15, 16, 17, 20))
DAILY_COUNTS_SCHEMA = "station_name string, date date, departure_count bigint"
STATION_LOCATION_SCHEMA = "station_name string, latitude double, longitude double"
TWO_BY_TWO_GRID = GridSpec(Bounds(0.0, 1.0, 0.0, 1.0), 0.5)


def make_station_features(spark, **values_by_station):
    """Build station features from ``name={category or column: value}``, defaulting the rest to 0."""
    rows = [
        {"station_name": name}
        | {NEARBY_COUNT_COLUMNS.get(key, key): value for key, value in values.items()}
        for name, values in values_by_station.items()
    ]
    count_fields = ", ".join(
        f"{column} bigint" for column in NEARBY_COUNT_COLUMNS.values()
    )
    schema = f"{STATION_LOCATION_SCHEMA}, avg_departures double, {count_fields}, {PARK_AREA_COLUMN} double"
    return places.with_area_flags(make_df(spark, rows, schema).fillna(0))


@pytest.fixture
def days(spark):
    august_date = dt.date(2024, 8, 5)
    rows = [
        ("A", MON, 2),
        ("B", MON, 6),
        ("A", TUE, 4),
        ("A", SAT, 1),
        ("A", august_date, 4),
    ]
    return make_df(spark, rows, DAILY_COUNTS_SCHEMA)


@pytest.fixture
def scored(spark):
    rows = [
        ("A", MON, 10, 13.0),
        ("B", MON, 10, 8.0),
        ("A", TUE, 30, 30.0),
        ("B", TUE, 30, 33.0),
    ]
    predictions_df = make_df(
        spark, rows, f"{DAILY_COUNTS_SCHEMA}, predicted_departure_count double"
    )
    return evaluation.with_residuals(
        predictions_df.selectExpr("'m' AS model_name", "*")
    )


@pytest.fixture
def compared(spark):
    rows = [
        (1, 60.0, 30.0, 1),
        (2, 40.0, 0.0, 0),
        (3, 40.0, 50.0, 2),
        (4, 0.0, 20.0, 1),
    ]
    schema = "cell_id bigint, predicted_demand double, actual_demand double, station_count bigint"
    return make_df(spark, rows, schema)


def test_hourly_counts_and_trip_summary(spark):
    times = ["05:59:59", "06:00:00", "06:59:59"]
    rows = [
        make_trip(start=f"{SAT} {time}", start_station_id=time[:2]) for time in times
    ]
    trips_df = make_df(
        spark,
        [*rows, make_trip(start=None, end_station_id="e"), make_trip(None)],
        "trips",
    )
    counts_df = demand.hourly_counts(trips_df)
    hourly_rows = collect_sorted(
        counts_df, "hour", "time_category", "is_weekend", "departure_count"
    )
    assert hourly_rows == [(5, "Night", 1, 1), (6, "Morning_Rush", 1, 2)]
    first_start = dt.datetime(2024, 7, 15, 8)
    last_start = dt.datetime(2024, 7, 20, 6, 59, 59)
    assert collect_sorted(reports.summarize_trips(trips_df)) == [
        (5, first_start, last_start, 2, 1)
    ]


def test_weekly_and_monthly_patterns(days):
    expected_weekdays = [
        (0, "Monday", 3, 4),
        (1, "Tuesday", 1, 4),
        (5, "Saturday", 1, 1),
    ]
    assert collect_sorted(reports.compute_weekday_means(days)) == expected_weekdays
    assert collect_sorted(reports.compute_monthly_means(days)) == [
        (7, 4, 1),
        (8, 4, None),
    ]
    (patterns,) = collect_sorted(reports.daily_patterns(days))
    assert patterns[4:] == (3.4, 4, 1, 4, "Monday", "Saturday", 7, 7)


def test_count_summary_and_network_size(days):
    (summary,) = collect_sorted(demand.summarize_counts(days))
    assert summary == (5, 2, MON, dt.date(2024, 8, 5), 21, 17, 3.4, 4, 6, 1)
    sizes = collect_sorted(
        demand.attach_network_size(days), "active_stations_this_month"
    )
    assert sizes == [(1,), *[(2,)] * 4]


def test_describe_columns(spark):
    df = make_df(
        spark, [(value, None) for value in (1, 2, 3, 6, None)], "some int, none int"
    )
    assert collect_sorted(reports.describe_columns(df, ["some", "none"])) == [
        ("none", 0, *[None] * 7),
        ("some", 4, 3, approx(math.sqrt(14 / 3)), 1, 1.75, 2.5, 3.75, 6),
    ]


def test_yearly_growth_with_real_world_totals(spark):
    yearly_totals = [
        (2015, 1_121_932, 156),
        (2016, 1_235_121, 274),
        (2017, 1_313_108, 281),
    ]
    trips_df = (
        make_df(spark, yearly_totals, "year int, trips int, stations int")
        .selectExpr("*", "explode(sequence(1, trips)) AS n")
        .selectExpr(
            "make_date(year, 1, 1) AS start_time", "n % stations AS start_station_name"
        )
    )
    growth_df = reports.compute_yearly_growth(trips_df)
    actual = collect_sorted(
        growth_df, "year", "growth_rate", "avg_departures_per_station"
    )
    assert actual == [(2015, "-", 7192), (2016, "+10.1%", 4508), (2017, "+6.3%", 4673)]


def test_compare_models_with_real_world_metrics(spark):
    rows = [
        {"model_name": "baseline", "mae": 19.273645, "rmse": 32.675561, "r2": 0.101461},
        {"model_name": "trees", "mae": 17.402008, "rmse": 28.688076, "r2": 0.257622},
    ]
    schema = "model_name string, " + ", ".join(
        f"{name} double" for name in evaluation.IMPROVEMENT_EXPRS
    )
    gains_df = evaluation.compare_models(make_df(spark, rows, schema)).filter(
        "base_model = 'baseline'"
    )
    actual = dict(collect_sorted(gains_df.dropna(), "metric", "gain_pct"))
    assert actual == approx({"r2": 153.9, "mae": 9.7, "rmse": 12.2}, abs=0.05)


def test_station_history_search_and_cohorts(spark):
    days_active = {
        "Smith St": 7 * 365 + 1,
        "MIT": 7 * 365,
        "Three": 3 * 365,
        "Young": 3 * 365 - 1,
    }
    rows = [
        (name, MON - dt.timedelta(num_days), len(name))
        for name, num_days in days_active.items()
    ]
    rows += [(name, MON, 2) for name in days_active]
    history_df = stations.compute_station_history(
        make_df(spark, rows, DAILY_COUNTS_SCHEMA)
    )
    matches_df = stations.search(history_df, "mit")
    actual = collect_sorted(
        matches_df, "station_name", "total_departures", "years_active"
    )
    assert actual == [("MIT", 5, 7), ("Smith St", 10, approx(7 + 1 / 365))]
    assert collect_sorted(stations.cohorts(history_df)) == [
        ("new", 1, 3.5),
        ("old", 1, 5),
    ]


def test_poi_categories(spark):
    poi_tags = [
        {"railway": "station", "station": "subway"},
        {"amenity": "cafe", "shop": ""},
        {"amenity": "Cafe", "shop": None},
        {"leisure": "park"},
    ]
    pois_df = make_df(
        spark,
        [place(poi_id, 0.0, 0.0, **tags) for poi_id, tags in enumerate(poi_tags)],
        "pois",
    )
    actual = collect_sorted(places.categorize(pois_df), "poi_id", "category")
    assert actual == [
        (0, "subway_stations"),
        (1, "restaurants"),
        (1, "shops"),
        (3, "parks"),
    ]


def test_station_profiles_and_poi_correlations(spark):
    history_df = stations.compute_station_history(
        make_df(spark, zip("ABC", [MON] * 3, (1, 2, 3)), DAILY_COUNTS_SCHEMA)
    )
    features_df = make_station_features(
        spark,
        A={"restaurants": 2, "banks": 9},
        B={"restaurants": 1, "shops": 3},
        C={"offices": 3},
    )
    profiles_df = stations.build_profiles(
        history_df.join(features_df.drop("avg_departures"), "station_name")
    )
    assert collect_sorted(profiles_df, "station_name", "total_poi") == [
        ("A", 2),
        ("B", 4),
        ("C", 3),
    ]
    actual = dict(
        collect_sorted(
            stations.compute_poi_correlations(profiles_df), "feature", "correlation"
        )
    )
    constant_features = {"subway": None, "universities": None}
    assert actual == approx({"total_poi": 0.5, "restaurants": -1} | constant_features)


def test_surroundings_summary_and_defaults_for_unmatched_stations(spark):
    features_df = make_station_features(
        spark,
        A={"shops": 10},
        B={"shops": 11, "subway_stations": 3},
        C={PARK_AREA_COLUMN: 9.0},
    )
    summary = places.summarize_surroundings(features_df).first()
    assert summary[:4] + summary[-4:] == (3, 2, 8, 1, 3, 1, 1, 0)
    stations_df = make_df(
        spark, [("B", 0.0, 0.0), ("New", 0.0, 0.0)], STATION_LOCATION_SCHEMA
    )
    enriched_df = features.attach_surroundings(stations_df, features_df)
    assert collect_sorted(enriched_df, "station_name", "total_amenities") == [
        ("B", 11),
        ("New", 0),
    ]


def test_station_classification_and_top_stations_per_type(spark):
    hubs = {
        name: {"subway_stations": count} for name, count in zip("ABCD", (1, 1, 1, 2))
    }
    classified_df = stations.classify(
        make_station_features(spark, **hubs, E={"universities": 1}, F={})
    )
    assert collect_sorted(stations.get_type_leaders(classified_df)) == [
        ("Residential", 1, []),
        ("Transit Hub", 4, ["D", "A", "B"]),
        ("University", 1, ["E"]),
    ]
    offices_only_df = make_df(spark, [(9,), (10,)], "nearby_offices_count int")
    assert collect_sorted(stations.classify(offices_only_df)) == [
        (9, "Residential"),
        (10, "Office"),
    ]


def test_station_types_include_mean_demand(spark, tmp_path):
    trips = [
        *[make_trip("Hub")] * 3,
        make_trip("Hub", f"{TUE} 08:00"),
        make_trip("Quiet", lat=42.4),
    ]
    data_dir = write_tables(
        tmp_path, trips=trips, pois=[place(1, 42.36, -71.09, station="subway")]
    )
    actual = collect_sorted(
        station_types(spark, data_dir), "station_type", "avg_departures", "marker_size"
    )
    assert actual == [("Residential", 1, 5), ("Transit Hub", 2, 20)]


def test_map_markers_and_top_k_overlap(spark):
    features_df = make_station_features(
        spark,
        A={"avg_departures": 1.0},
        B={"avg_departures": 1.0, "shops": 1},
        C={"avg_departures": 9.0, "shops": 5},
    )
    markers = collect_sorted(
        maps.build_station_layers(features_df).filter("layer IN ('banks', 'shops')")
    )
    assert [row[3:] for row in markers] == [
        (10, 1),
        (10, 2),
        (10, 3),
        (3, 3),
        (8, 2),
        (20, 1),
    ]
    totals_df = maps.build_grid_layers(
        features_df.withColumnRenamed("station_name", "grid_id")
    ).dropna()
    assert collect_sorted(totals_df) == [
        ("total", "B", 1, 10, 2),
        ("total", "C", 5, 30, 1),
    ]
    overlaps = {
        row[0]: row[1:]
        for row in collect_sorted(stations.find_top_k_overlap(features_df, k=2))
    }
    assert (overlaps["shops"], overlaps["banks"]) == ((1, 50, ["C"]), (1, 50, ["A"]))


def test_feature_coverage(spark):
    rows = [(0.0, 1, 1, 2.0), (None, 0, 1, 4.0), (5.0, 0, 0, 6.0), (5.0, 0, 0, 8.0)]
    schema = """temperature_2m_mean double, is_holiday int, is_weekend int,
        nearby_avg_popularity double"""
    (coverage,) = collect_sorted(features.coverage(make_df(spark, rows, schema)))
    assert coverage == (4, 3, 1, 1, 2, 25, 50, 2, 5, 8)


def test_missing_weather_summary(spark, days):
    weather_df = make_df(
        spark,
        [("A", MON, 0), ("A", MON, 0), ("A", SAT, 0), ("B", MON, 0)],
        DAILY_COUNTS_SCHEMA,
    )
    assert collect_sorted(features.summarize_missing_weather(days, weather_df)) == [
        ("A", 4, 2, 2, TUE, dt.date(2024, 8, 5)),
        ("B", 1, 1, 0, None, None),
    ]


def test_weather_requests_starting_on_leap_day(spark):
    dates = "2016-01-01 2016-02-29 2018-02-27 2020-02-28 2021-01-01 2022-02-28 2023-01-01".split()
    rows = [("A", 1.0, 2.0, dt.date.fromisoformat(date)) for date in dates]
    station_days_df = make_df(spark, rows, f"{STATION_LOCATION_SCHEMA}, date date")
    requests_df = features.weather_requests(
        station_days_df, station_days_df.filter("month(date) = 1")
    )
    assert [
        (row[1], str(row[4]), str(row[5]), row[6])
        for row in collect_sorted(requests_df)
    ] == [
        (1, "2016-02-29", "2018-02-27", 2),
        (2, "2020-02-28", "2022-02-27", 1),
        (3, "2022-02-28", "2022-02-28", 1),
    ]


def test_daily_errors_capacity_candidates_and_distributions(scored):
    expected_errors = [(MON, 2, 20, 21, 1, 5), (TUE, 2, 60, 63, 3, 5)]
    assert [
        row[1:] for row in collect_sorted(evaluation.compute_daily_errors(scored))
    ] == expected_errors
    expected_candidates = [("A", 2, 1, 50, 40, 3, 1), ("B", 2, 1, 50, 40, 3, 2)]
    assert [
        row[1:] for row in collect_sorted(evaluation.rank_capacity_candidates(scored))
    ] == expected_candidates
    stats = evaluation.summarize_distributions(scored).first()
    assert (stats.actual_stddev, stats.predicted_mean, stats.predicted_median) == (
        10,
        21,
        21.5,
    )


def test_most_overestimated_days_flag_low_activity(spark):
    rows = [
        ("m", MON, 80, 5.0),
        ("m", TUE, 79, 5.0),
        ("m", WED, 100, -9.0),
        ("m", SAT, 141, 6.0),
    ]
    errors_df = make_df(
        spark, rows, "model_name string, date date, actual bigint, error double"
    )
    overestimated_df = diagnostics.get_most_overestimated_days(errors_df, k=3)
    actual = collect_sorted(overestimated_df, "error_rank", "date", "is_low_activity")
    assert actual == [(1, SAT, False), (2, MON, False), (3, TUE, True)]


def test_hourly_profile_averages_over_all_dates_of_each_day_type(spark):
    rows = [
        (MON, 8, 10),
        (MON, 9, 4),
        (TUE, 9, 2),
        (SAT, 8, 7),
        (dt.date(2023, 7, 17), 8, 99),
    ]
    hourly_df = make_df(spark, rows, "date date, hour int, departure_count bigint")
    actual = collect_sorted(diagnostics.compute_hourly_profile(hourly_df, 2024))
    assert actual == [(0, 8, 10, 2, 5), (0, 9, 6, 2, 3), (1, 8, 7, 1, 7)]


def test_backtest(spark):
    counts = {("A", 2015): 100, ("A", 2016): 50, ("B", 2016): 100}
    counts |= {("A", 2017): 130, ("B", 2017): 70, ("C", 2017): 5}
    rows = [
        (name, dt.date(year, 7, 1), count) for (name, year), count in counts.items()
    ]
    (actual,) = collect_sorted(
        baseline.backtest(make_df(spark, rows, DAILY_COUNTS_SCHEMA), [2017])
    )
    assert actual == approx(
        (2017, 0.5, 225, 2, 1, 12.5, math.sqrt((25 + 400) / 2), 12.5)
    )


def test_demand_tiers_and_cell_summary(compared):
    actual = collect_sorted(
        siting.with_demand_tiers(compared), "cell_id", "demand_tier", "marker_size"
    )
    medium_tier = ("Medium", approx(55 / 3))
    assert [row[1:] for row in actual] == [
        ("High", 25),
        medium_tier,
        medium_tier,
        (None, None),
    ]
    assert collect_sorted(siting.summarize_cells(compared)) == [
        (4, 3, 140, 0, 60, 35, 40, 100, 0, 50, 1.4)
    ]


def test_top_k_cell_coverage_and_agreement(compared):
    assert collect_sorted(siting.compute_top_k_coverage(compared, [2])) == [
        ("actual_demand", 2, 2, 2, 1.5, 50, 40, 80),
        ("predicted_demand", 2, 2, 1, 0.5, 50, 15, 30),
        ("station_count", 2, 2, 2, 1.5, 50, 40, 80),
    ]
    assert collect_sorted(siting.find_top_k_agreement(compared, [2])) == [
        (2, 1, 1, 2, 60, 30, 1, 0.5, 50)
    ]
    assert collect_sorted(siting.summarize_top_k_disagreement(compared, [2])) == [
        (2, "predicted_only", 1, 0, 0, 40, 0, 0),
        (2, "stations_only", 1, 1, 2, 40, 50, 1.25),
    ]


def test_single_station_has_no_nearest_neighbor(spark):
    trips_df = make_df(
        spark, [make_trip(), make_trip(), make_trip("Gone", "2023-01-01")], "trips"
    )
    overlapping_cells = [(n, 42.36, 42.37, -71.1, -71.0, 9.0 - n) for n in (1, 2)]
    forecasts_df = make_df(spark, overlapping_cells, "cell_forecasts")
    ranked_df = siting.rank_least_used_stations(
        cells.compute_station_demand(trips_df, 2024), forecasts_df
    )
    assert collect_sorted(ranked_df) == [("Mill Pond", 1, 2, 1, 1, 8, None, None)]


def test_trip_ends_and_grid_coverage_on_cell_boundaries(spark):
    rows = [
        make_trip(lat=0.0, lng=0.5, end_lat=0.5, end_lng=0.0),
        make_trip(lat=0.4, lng=0.9, end_lat=1.0, end_lng=0.0),
    ]
    trip_ends_df = cells.count_trip_ends_per_cell(
        make_df(spark, rows, "trips"), TWO_BY_TWO_GRID
    )
    assert collect_sorted(trip_ends_df) == [(1, 2, 0, -2), (2, 0, 1, 1)]
    positions_df = make_df(
        spark, [("A", 0.0, 0.5), ("B", 1.0, 0.0)], STATION_LOCATION_SCHEMA
    )
    (coverage,) = collect_sorted(
        cells.summarize_grid_coverage(positions_df, TWO_BY_TWO_GRID)
    )
    assert coverage == approx((2, 1, 0, 1, 0, 0.5, 0.5, 0.25, 4, 1, 111, 110.99577))


def test_corridor_summary(spark):
    rides = [
        ("B", 100.0),
        ("B", 300.0),
        ("A", 86400.0),
        ("A", 50.0),
        ("C", 0.0),
        (None, 9.0),
    ]
    trips = [
        make_trip("A", end_station_name=end, duration=seconds) for end, seconds in rides
    ]
    actual = collect_sorted(network.summarize_corridors(make_df(spark, trips, "trips")))
    assert [row[1:] for row in actual] == [
        ("A", 2, 40, 50, 1),
        ("B", 2, 40, 200, 2),
        ("C", 1, 20, None, 3),
    ]


def test_net_flow_applies_simultaneous_events_together(spark):
    rides = [("A", "B", "08:00"), ("B", "A", "08:10"), ("A", "B", "08:15")]
    trips = [
        make_trip(start, f"{MON} {time}", end_station_name=end)
        for start, end, time in rides
    ]
    actual = collect_sorted(network.net_flow(make_df(spark, trips, "trips")))
    assert actual == [("A", MON, 2, 1, -1, 2, 0), ("B", MON, 1, 2, 1, 0, 1)]


def test_position_history(spark):
    trips = [
        make_trip(lat=42.3604),
        make_trip(start=f"{TUE} 08:00"),
        make_trip(lat=42.361),
        make_trip(lat=42.361),
    ]
    assert [
        row[1:]
        for row in collect_sorted(
            network.build_position_history(make_df(spark, trips, "trips"))
        )
    ] == [
        (42360, -71090, 2, MON, TUE, 1, 0),
        (42361, -71090, 2, MON, MON, 1, approx(6371 * math.radians(0.001))),
    ]


def test_identity_groups(spark):
    name_id_pairs = [
        ("C", "1"),
        ("B", "1"),
        ("B", "2"),
        ("A", "2"),
        ("D", None),
        ("E", None),
        (None, "2"),
    ]
    trips_df = make_df(
        spark,
        [make_trip(name, start_station_id=id_) for name, id_ in name_id_pairs],
        "trips",
    )
    linked_rows = [(name, "A", 3, 4) for name in "ABC"]
    assert collect_sorted(network.find_identity_groups(trips_df)) == [
        *linked_rows,
        ("D", "D", 1, 1),
        ("E", "E", 1, 1),
    ]
