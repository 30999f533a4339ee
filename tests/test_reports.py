"""Tests for report thresholds, approximation error bounds and summaries of empty input."""

import datetime as dt
import math
from functools import partial

import pandas as pd
import pytest

from spokecast.catalog import get_jobs
from spokecast.operators import diagnostics, features, places, reports, stations
from spokecast.plans import demand, evaluation, network
from spokecast.schemas import INPUT_SCHEMAS, NEARBY_COUNT_COLUMNS, SURROUNDINGS_COLUMNS
from spokecast.session import run_concurrently
from tests.builders import make_df, place, make_trip, collect_sorted, write_tables
from tests.compare import assert_matches_reference, run_reference_query


def totals(spark, *counts):
    rows = [(f"S{i}", count, 2020, 2024) for i, count in enumerate(counts)]
    schema = (
        "station_name string, departure_count bigint, first_year int, last_year int"
    )
    return make_df(spark, rows, schema)


def test_activity_band_upper_bounds_are_inclusive(spark):
    bands_df = reports.count_by_activity_band(
        totals(spark, 10_000, 10_001, 200_000, 500_000)
    )
    assert [row[1:] for row in collect_sorted(bands_df)] == [
        ("0-10K", 1),
        ("10K-50K", 1),
        ("50K-100K", 0),
        ("100K-200K", 1),
        ("200K+", 1),
    ]


def test_eighty_percent_threshold_is_inclusive(either_spark):
    report = reports.station_activity(totals(either_spark, 5, 30, 15, 50)).first()
    assert (report.stations_for_80, report.stations_for_80_pct) == (2, 50)
    assert (report.median_total, report.busiest_station) == (22.5, "S3")


def test_growth_rate_rounds_half_to_even(spark):
    counts = {2015: 400, 2017: 441, 2018: 440}
    trips = [
        make_trip(start=f"{year}-01-01 00:00")
        for year, n in counts.items()
        for _ in range(n)
    ]
    growth_rates = collect_sorted(
        reports.compute_yearly_growth(make_df(spark, trips, "trips")),
        "year",
        "growth_rate",
    )
    assert growth_rates == [(2015, "-"), (2017, "+10.2%"), (2018, "-0.2%")]


def test_area_popularity_matches_expected_values(either_spark):
    history = zip(
        "ABCD", (42.360, 42.365, 42.372, 42.450), (10, 20, 40, 5), strict=True
    )
    rows = [
        (name, dt.date(2023, 12, 31), lat, -71.0, count) for name, lat, count in history
    ]
    station_days_df = make_df(
        either_spark,
        [*rows, ("New", dt.date(2024, 1, 1), 42.365, -71.0, 999)],
        "station_name string, date date, latitude double, longitude double, departure_count int",
    )
    actual = collect_sorted(features.compute_area_popularity(station_days_df))
    assert [row[2:] for row in actual] == [
        (1, 20),
        (2, 25),
        (1, 20),
        (0, 5),
        (None, 20),
    ]


def test_circle_shape_excludes_bounding_box_corners(spark):
    site_df = make_df(spark, [(0.0, 0.0)], "latitude double, longitude double")
    offsets = [(0.0044, 0.0), (0.004, 0.004), (0.0046, 0.0)]
    pois_df = make_df(
        spark, [place(i, *offset, shop="x") for i, offset in enumerate(offsets)], "pois"
    )
    assert places.surroundings(site_df, pois_df).first().nearby_shops_count == 2
    assert (
        places.surroundings(site_df, pois_df, shape="circle").first().nearby_shops_count
        == 1
    )


def test_classifies_station_types_by_poi_counts(spark):
    cases = {
        "Transit Hub": {"subway_stations": 1, "universities": 1},
        "Commercial": {"shops": 11},
        "Office": {"offices": 10},
        "Residential": {"offices": 9, "shops": 10},
    }
    rows = [
        {
            "expected": station_type,
            **{NEARBY_COUNT_COLUMNS[name]: count for name, count in counts.items()},
        }
        for station_type, counts in cases.items()
    ]
    schema = "expected string, " + ", ".join(
        f"{name} bigint" for name in SURROUNDINGS_COLUMNS
    )
    sites_df = places.with_area_flags(make_df(spark, rows, schema).fillna(0))
    assert all(
        row.station_type == row.expected
        for row in stations.classify(sites_df).collect()
    )


def test_capacity_warnings_match_expected_values(spark):
    monday = dt.date(2024, 7, 15)
    tuesday = dt.date(2024, 7, 16)
    counts = {monday: {3: 96, 8: 63, 9: 62, 12: 100, 20: 98}, tuesday: {10: 7, 11: 7}}
    hourly_rows = [
        (date, *hour_count)
        for date, by_hour in counts.items()
        for hour_count in by_hour.items()
    ]
    warnings_df = diagnostics.flag_capacity_warnings(
        make_df(spark, [("m", monday), ("m", tuesday)], "model_name string, date date"),
        make_df(spark, hourly_rows, "date date, hour int, departure_count bigint"),
        make_df(
            spark,
            [(0, hour, 180, 2) for hour in (8, 9, 17)],
            "is_weekend int, hour int, total_departures bigint, day_count bigint",
        ),
    )
    assert [row[2:] for row in collect_sorted(warnings_df)] == [
        (12, 100, [9], True, True),
        (10, 7, [], False, False),
    ]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, probability, tolerance):
    sorted_values = sorted(values)
    min_rank = max(1, math.floor((probability - tolerance) * len(sorted_values)))
    max_rank = min(
        len(sorted_values),
        math.ceil((probability + tolerance) * len(sorted_values)) + 1,
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_station_positions_are_within_tolerance(spark, data_dir):
    departures = run_reference_query("departures", data_dir).to_pandas()
    by_station = departures.query("in_area == True").groupby("station_name")
    estimates = demand.approx_station_positions(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimates} == by_station.size().to_dict()
    for name, _, latitude, longitude in estimates:
        assert_near_rank(latitude, by_station.get_group(name).start_lat, 0.5, 0.01)
        assert_near_rank(longitude, by_station.get_group(name).start_lng, 0.5, 0.01)


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    errors_by_model = (
        run_reference_query("forecast_residuals", data_dir)
        .to_pandas()
        .groupby("model_name")
    )
    estimates = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimates} == errors_by_model.size().to_dict()
    for model, _, *quantiles in estimates:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(
                estimate,
                errors_by_model.get_group(model).absolute_error,
                probability,
                0.005,
            )


def test_approx_network_usage_is_within_tolerance(spark, data_dir):
    trips = pd.read_parquet(f"{data_dir}/trips.parquet").dropna(subset="start_time")
    by_period = pd.concat(
        trips.assign(period=trips.start_time.dt.strftime(fmt))
        for fmt in ("%Y-%m", "%Y", "all")
    ).groupby("period")
    distinct_keys = (
        ["start_station_name"],
        ["start_station_name", "end_station_name"],
        ["bike_id"],
    )
    estimates = network.approx_network_usage(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimates} == by_period.size().to_dict()
    for period, _, *distinct_counts in estimates:
        for estimate, columns in zip(distinct_counts, distinct_keys, strict=True):
            exact = len(by_period.get_group(period)[columns].dropna().drop_duplicates())
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_summary_jobs_handle_empty_tables(spark, tmp_path):
    empty_dir = write_tables(tmp_path, **{name: [] for name in INPUT_SCHEMAS})
    job_names = (
        """trip_summary departure_summary daily_pattern_report station_activity_report
        activity_histogram tenure_cohorts describe_features feature_coverage poi_summary
        poi_demand_correlation poi_top_overlap baseline_backtest cell_demand_summary
        top_cell_difference grid_scenario_features overestimated_days
        stream_daily_departures""".split()
    )

    def check_job(name):
        assert_matches_reference(get_jobs()[name](spark, empty_dir), name, empty_dir)

    run_concurrently(spark, *(partial(check_job, name) for name in job_names))
