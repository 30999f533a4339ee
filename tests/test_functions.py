"""Tests for column expressions against hand-computed results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokecast.functions import calendar, geo, numeric, outlines, text
from spokecast.operators import grid, places
from spokecast.settings import Bounds, GridSpec
from tests.builders import make_df, park, make_rectangle, collect_sorted


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"n int, x {data_type}")
    return [value for _, value in collect_sorted(df.select("n", expression))]


def test_is_holiday_over_full_year(spark):
    dates_df = spark.sql(
        "SELECT explode(sequence(DATE '2024-01-01', DATE '2024-12-31')) AS x"
    )
    holidays = collect_sorted(dates_df.filter(calendar.is_holiday("x") == 1))
    assert " ".join(f"{date:%m-%d}" for (date,) in holidays) == (
        "01-01 01-15 02-19 05-27 07-04 09-02 10-14 11-11 11-28 12-25"
    )
    assert (
        dates_df.filter(calendar.is_holiday("x", [dt.date(2024, 4, 15)]) == 1).count()
        == 11
    )


def test_season_and_time_category_boundaries(spark):
    months = [dt.date(2024, month, 1) for month in (2, 3, 5, 6, 8, 9, 11, 12)]
    assert evaluate(spark, calendar.season("x"), months, "date") == (
        "Winter Spring Spring Summer Summer Fall Fall Winter".split()
    )
    assert evaluate(
        spark, calendar.time_category("x"), [5, 6, 10, 16, 20, None], "int"
    ) == [
        *"Night Morning_Rush Midday Evening_Rush Evening".split(),
        None,
    ]


def test_truncate_to_hour_preserves_hour_in_session_dst_gap(spark):
    timestamps = [dt.datetime(2024, 3, 10, 2, 30)]
    truncated = evaluate(
        spark, calendar.truncate_to_hour("x"), timestamps, "timestamp_ntz"
    )
    assert truncated == [dt.datetime(2024, 3, 10, 2)]


def test_split_csv_line_handles_long_field_with_escaped_quotes(spark):
    long_field = 'say "when", ' * 20_000
    line = 'a,"' + long_field.replace('"', '""') + '",'
    assert evaluate(spark, text.split_csv_line("x"), [line]) == [["a", long_field, ""]]


def test_parses_only_finite_decimals_and_valid_timestamps(spark):
    numbers = ["1984.0", "-.5", "1f", "NaN", "inf", "1e999", r"\N", "1\n"]
    assert evaluate(spark, text.parse_number("x"), numbers) == [
        1984.0,
        -0.5,
        *[None] * 6,
    ]
    timestamps = [
        "2024-02-29 23:59:59.25",
        "2023-02-29 00:00:00",
        "2024-01-01",
        "2024-1-1 00:00:00",
    ]
    assert evaluate(spark, text.parse_time("x"), timestamps) == [
        dt.datetime(2024, 2, 29, 23, 59, 59, 250_000),
        *[None] * 3,
    ]


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    names = ["\t a\xa0b \u3000", "\xa0", None]
    assert evaluate(spark, text.strip("x"), names) == ["a\xa0b", "", None]


def test_station_keys_round_half_to_even_without_padding(spark):
    rows = [
        (1, None, 42.3601, -71.0),
        (2, "A", 42.3605, None),
        (3, "A", 42.3615, float("nan")),
    ]
    stations_df = make_df(spark, rows, "n int, name string, lat double, lng double")
    keys = collect_sorted(
        stations_df.select("n", geo.station_key("name", "lat", "lng"))
    )
    assert [key for _, key in keys] == [
        "unknown_42.36_-71.0",
        "A_42.36_nan",
        "A_42.362_nan",
    ]


def test_haversine(spark):
    distance = geo.haversine_km("0", "0", "0", "x")
    assert evaluate(spark, distance, [0.0, 1.0, 180.0, None], "double") == [
        0,
        pytest.approx(111.19493),
        pytest.approx(20015.087),
        None,
    ]


def test_default_grid(spark):
    cells_df = grid.build_grid_cells(spark)
    assert (GridSpec().rows, GridSpec().columns, cells_df.count()) == (43, 44, 1892)
    cell = cells_df.filter("grid_id = 1298").first()
    assert cell[1:5] == (29, 22, pytest.approx(42.35975), pytest.approx(-71.08975))


def test_grid_cell_bounds_are_half_open(spark):
    cells_df = grid.build_grid_cells(spark)
    min_corner_id = geo.grid_id("lat_min", "lon_min", GridSpec())
    max_corner_id = geo.grid_id("lat_max", "lon_max", GridSpec())
    assert cells_df.filter(min_corner_id == cells_df.grid_id).count() == 1892
    assert cells_df.filter(max_corner_id.isNull()).count() == 43 + 44 - 1


def test_grid_settings_are_validated():
    assert GridSpec(Bounds(42.2, 42.5, -71.2, -70.9), 0.1).rows == 3
    for invalid_bounds in [(80, 90, 0, 1), (1, 0, 0, 1), (0, 1, 170, -170)]:
        with pytest.raises(ValueError):
            Bounds(*invalid_bounds)
    with pytest.raises(ValueError):
        GridSpec(step=0)


def test_park_area_subtracts_holes_and_ignores_winding_order(spark):
    square = make_rectangle(42.3595, 42.3605, -71.001, -71.0)
    hole = make_rectangle(42.3597, 42.3602, -71.0008, -71.0003)
    pois = [park(1, square), park(2, square[:0:-1]), park(3, square, hole)]
    areas = collect_sorted(
        places.parks(make_df(spark, pois, "pois")), "poi_id", "area_sqm"
    )
    assert [area for _, area in areas] == pytest.approx(
        [9136, 9136, 9136 * 0.75], abs=1
    )


def test_polygon_intersects_box(spark):
    cases = [
        (True, [make_rectangle(-5, 5, -5, 5)]),
        (True, [make_rectangle(0.4, 0.6, 0.4, 0.6)]),
        (True, [make_rectangle(0.4, 0.6, -5, 5)]),
        (True, [[(2, 0), (2, 2), (0, 2)]]),
        (False, [[(2.5, 0), (2.5, 2.5), (0, 2.5)]]),
        (False, [make_rectangle(-5, 5, -5, 5), make_rectangle(-1, 2, -1, 2)]),
        (True, [make_rectangle(-5, 5, -5, 5), make_rectangle(0, 2, -1, 2)]),
    ]
    pois_df = make_df(
        spark, [park(n, *rings) for n, (_, rings) in enumerate(cases)], "pois"
    )
    unit_square_df = places.parks(pois_df).selectExpr(
        "*", "0D south", "1D north", "0D west", "1D east"
    )
    actual = collect_sorted(
        unit_square_df.select("poi_id", outlines.polygon_intersects_box("outline"))
    )
    assert [intersects for _, intersects in actual] == [
        expected for expected, _ in cases
    ]


def test_correlation_is_null_when_undefined(spark):
    rows = [
        ("line", 1.0, 2.0),
        ("line", 2.0, 0.0),
        ("line", None, 9.0),
        ("one", 1.0, 1.0),
    ]
    rows += [("flat", 0.1, float(y)) for y in range(7)] + [("flat", 5.0, None)]
    grouped = make_df(spark, rows, "name string, x double, y double").groupBy("name")
    assert collect_sorted(grouped.agg(F.round(numeric.correlation("x", "y"), 9))) == [
        ("flat", None),
        ("line", -1.0),
        ("one", None),
    ]
