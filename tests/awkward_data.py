"""Small input tables packed with the edge cases that tend to break jobs.

All data here is synthetic, including the malformed files and payloads.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from math import inf, nan

from spokecast.schemas import WEATHER_COLUMNS
from tests.builders import (
    NEW_HEADER,
    OLD_HEADER,
    make_file_lines,
    make_old_format_line,
    park,
    payload,
    place,
    make_rectangle,
    make_trip,
)

STATIONS = {
    "Mill Pond": (42.36, -71.09),
    "mill pond": (42.36, -71.09),
    "Mill Pond ": (42.3601, -71.0901),
    "": (42.365, -71.09),
    'Summit, "Upper"': (42.372, -71.09),
    "Café \U0001f6b2": (42.227 + 31 * 0.0045, -71.191 + 20 * 0.0045),
    "Café \uff21": (42.355, -71.085),
    "Far Point": (42.5, -70.9),
    "Off the Map": (0.0, 0.0),
    **{f"Dock {number}": (42.33 + number * 0.006, -71.06) for number in range(5)},
}
YEARS = (2014, 2015, 2016, 2018, 2019, 2020, 2023, 2024, 2024, 2025)
DAYS = (
    "01-01",
    "01-15",
    "02-28",
    "03-10",
    "05-27",
    "07-04",
    "07-13",
    "07-15",
    "11-03",
    "12-31",
)
DATES = sorted(
    {f"{year}-{day}" for year in YEARS for day in DAYS} | {"2016-02-29", "2024-02-29"}
)

INVALID_TRIP_VALUES = {
    "start_time": [None],
    "end_time": [None, dt.datetime(2024, 1, 1)],
    "duration": [None, nan, inf, 0.0, -5.0, 86400.0, 86399.5],
    "start_station_name": [None],
    "start_station_id": [None, "", "shared"],
    "end_station_name": [None],
    "start_lat": [None, nan, inf, 1e300, 42.3605, 42.3615, 42.2, -0.0],
    "start_lng": [None, nan, -inf, -71.2, -71.0905],
    "end_lat": [None, nan, 42.5001, 42.227, 42.227 + 43 * 0.0045],
}


def _generate_trips(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        name = "Mill Pond" if rng.random() < 0.35 else rng.choice(list(STATIONS))
        date = rng.choice(DATES)
        hour = rng.choice([0, 1, 2, 8, 9, 17, 18, 23])
        row = make_trip(
            name,
            f"{date} {hour:02}:{rng.choice([0, 10, 55]):02}",
            *STATIONS[name],
            source_file=f"{date[:4] if rng.random() < 0.9 else 'late'}.csv",
            duration=float(rng.randint(1, 40)),
            start_station_id=name.lower() if rng.random() < 0.5 else name.strip(),
            end_station_id=rng.choice(["7", "07", "7 ", None]),
            end_station_name=rng.choice(list(STATIONS)),
            bike_id=rng.choice(["", "1", "2", None]),
        )
        if rng.random() < 0.12:
            column = rng.choice(list(INVALID_TRIP_VALUES))
            row[column] = rng.choice(INVALID_TRIP_VALUES[column])
        rows += [row] * rng.choice([1, 1, 1, 3])
    return [*rows, make_trip("Newcomer", "2024-07-15 23:59:59.999999", 42.3602, -71.09)]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    names = [
        "Mill Pond",
        "\tMill Pond\xa0",
        " ",
        "NULL",
        '"N/A"',
        '"Summit, ""Upper"""',
        r"\N",
    ]
    times = [f"{date} 02:30:00.5" for date in DATES]
    valid_lines = [
        make_old_format_line(rng.choice(names), rng.choice(times)) for _ in range(400)
    ]
    edge_case_lines = [
        *(
            make_old_format_line(duration=text)
            for text in ("", "1d", "0x1p3", "Infinity", "-1", ".5", "5.")
        ),
        make_old_format_line(start="2023-02-29 01:00:00"),
        make_old_format_line(start="2024-01-01"),
        make_old_format_line(start="2024-01-01T01:00:00"),
        make_old_format_line(start="2024-01-01 24:00:00"),
        make_old_format_line(start="2024-01-01 01:00:00.1234567"),
        *(
            make_old_format_line(lat=text)
            for text in ("42.3605", "42.3615", "nan", "9" * 400)
        ),
        "600,2024-07-15 08:00:00",
        " ",
    ]
    dst_line = (
        "2024-03-10 01:50:00,2024-03-10 02:30:00.25,A,B,42.3,-71.1,42.3,-71.1,Casual"
    )
    return [
        *make_file_lines(
            "old.csv", "", "\ufeff" + OLD_HEADER, *valid_lines, "", *edge_case_lines
        ),
        *make_file_lines(
            "new.csv", '\ufeff"' + NEW_HEADER.replace(",", '","') + '"', dst_line
        ),
        *make_file_lines(
            "no_durations.csv",
            OLD_HEADER,
            make_old_format_line(duration="NA"),
            make_old_format_line(duration=""),
        ),
        *make_file_lines(
            "bad_durations.csv",
            OLD_HEADER,
            make_old_format_line(duration="x"),
            make_old_format_line(duration=""),
        ),
        *make_file_lines(
            "two_names/half_placed.csv",
            "started_at,starttime,stoptime,start station name,start_station_name,"
            "start_lat,start_lng",
            "2024-07-15 08:00:00,2019-01-01 00:00:00,2024-07-15 08:05:00,Zed,Abe,,3.5",
            "2024-07-15 08:00:00,2019-01-01 00:00:00,2024-07-15 08:05:00,Abe,Zed,1,2",
        ),
        *make_file_lines(
            "extras.csv",
            f'{OLD_HEADER},note,,note,"start Station name",usertype',
            f'{make_old_format_line()}," a,""b"" ",NA,007,Zed,Customer',
            f"{make_old_format_line()},short",
            f"{make_old_format_line()},short",
            f"{make_old_format_line(lat='0')},rejected",
        ),
        *make_file_lines(
            "too_wide.csv",
            OLD_HEADER,
            make_old_format_line(),
            make_old_format_line() + ",",
        ),
        *make_file_lines("header_only.csv", OLD_HEADER),
        *make_file_lines("blank.csv", "", ""),
        *make_file_lines("page.csv", "<html>", "</html>"),
        *make_file_lines("ignored.CSV", OLD_HEADER, make_old_format_line()),
    ]


def _generate_payloads(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in rng.sample(range(1000), 60):
        days = rng.choices([*DATES, "2023-02-29", "2024-7-15", None], k=40)
        daily_values = {
            column: rng.choices([None, 0, 1.5, 20.25, -3], k=rng.choice([25, 45]))
            for column in rng.sample(WEATHER_COLUMNS[:-1], 7)
        }
        name = rng.choice(list(STATIONS)[:-2])
        rows.append(
            payload(request_id, days, name, rng.choice(DATES[-2:]), **daily_values)
        )
    valid_json = json.dumps({"daily": {"time": DATES, "rain_sum": [99] * len(DATES)}})
    malformed = [
        None,
        "",
        "null",
        "[]",
        '{"error":true}',
        valid_json[:-1],
        valid_json + "}",
        f"[{valid_json}]",
    ]
    malformed += [
        '{"daily":{"time":"2024-07-15"}}',
        '{"daily":{"time":["2024-07-04"],"rain_sum":7}}',
    ]
    return rows + [
        payload(1000 + n, text, fetched="2030-01-01")
        for n, text in enumerate(malformed)
    ]


def _generate_pois(rng: random.Random) -> list[dict]:
    tag_sets = [
        *(
            {"amenity": value}
            for value in "cafe Cafe cafe;bar bank school hospital".split()
        ),
        *({"shop": value} for value in ("no", "", "books", None)),
        {"shop": "deli", "amenity": "restaurant", "office": "yes"},
        {"office": "law"},
        {"highway": "bus_stop"},
        {"leisure": "park"},
        {},
    ]
    rows = [
        place(
            n, rng.gauss(42.36, 0.01), rng.gauss(-71.08, 0.015), **rng.choice(tag_sets)
        )
        for n in range(400)
    ]
    base_shop = place(0, 42.36, -71.09, shop="mall")
    base_park = park(0, make_rectangle(42.33, 42.331, -71.06, -71.059))
    invalid_ring = [(10, 10), (nan, 1), None, (11, 10), (11, 11)]
    inner_ring = make_rectangle(42.49, 42.51, -70.92, -70.88)[::-1]
    edge_cases = [
        place(
            0, 42.372, -71.09, railway="station", station="subway", amenity="university"
        ),
        place(0, 42.354, -71.06, amenity="university"),
        {**base_shop, "tags": None},
        {**base_shop, "lat_min": None},
        {**base_shop, "lat_max": nan},
        {**base_shop, "lat_max": inf},
        {**base_shop, "lon_min": -71.089},
        {
            **base_shop,
            "lat_min": -1e300,
            "lat_max": 1e300,
            "lon_min": -1e300,
            "lon_max": 1e300,
        },
        {**base_shop, "lat_min": 40.0, "lon_max": -60.0},
        {**base_park, "polygons": []},
        {**base_park, "polygons": [None, [None], [], base_park["polygons"][0]]},
        {**base_park, "lon_max": None},
        {**park(0, make_rectangle(10, 11, 10, 11)), "polygons": [[invalid_ring]]},
        park(0, make_rectangle(20, 20.1, 20, 20.1), make_rectangle(19, 21, 19, 21)),
        park(0, [(-71.075, 42.32), (-71.058, 42.32), (-71.075, 42.328)]),
        park(0, make_rectangle(42.48, 42.52, -70.93, -70.87), inner_ring),
        park(0, make_rectangle(42.48, 42.52, -70.93, -70.87)[::-1]),
    ]
    return rows + [{**row, "poi_id": 1000 + n} for n, row in enumerate(edge_cases)]


def _generate_station_forecasts(rng: random.Random) -> list[tuple]:
    dates = [dt.date.fromisoformat(date) for date in DATES if date.startswith("2024")]
    values = [None, nan, inf, 0.0, -1.5, 1.0, 2.0, 2.5, 30.0]
    rows = [
        (model, name, date, rng.choice(values))
        for model in ("noisy", "Noisy")
        for name in [*STATIONS, "Never Opened"]
        for date in [*dates, dt.date(2024, 6, 1), dt.date(2023, 12, 31)]
        if rng.random() < 0.8
    ]
    exact_forecast = ("exact", "Newcomer", dt.date(2024, 7, 15), 1.0)
    return [*rows, *rows[::3], exact_forecast, ("blank", "Mill Pond", dates[0], None)]


def _generate_cell_forecasts(rng: random.Random) -> list[tuple]:
    values = [
        None,
        nan,
        inf,
        -0.5,
        0.0,
        0.0,
        3.0,
        15.0,
        25.0,
        25.5,
        40.0,
        60.0,
        61.0,
        90.0,
    ]
    lats = [round(42.32 + 0.005 * step, 3) for step in range(15)]
    lons = [round(-71.11 + 0.005 * step, 3) for step in range(15)]
    bboxes = [
        (*lats[row : row + 2], *lons[col : col + 2])
        for row in range(14)
        for col in range(14)
    ]
    rows = [(10 + n, *bbox, rng.choice(values)) for n, bbox in enumerate(bboxes)]
    overlapping = [
        (1, 42.34, 42.35, -71.07, -71.05, 7.0),
        (999, 40.0, 42.5, -80.0, -60.0, 8.0),
    ]
    return [*rows, *overlapping, (2, 42.4, 42.3, -71.1, -71.0, 9.0)]


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "trips": _generate_trips(rng),
        "trip_csv_lines": _generate_csv_lines(rng),
        "weather_payloads": _generate_payloads(rng),
        "pois": _generate_pois(rng),
        "station_forecasts": _generate_station_forecasts(rng),
        "cell_forecasts": _generate_cell_forecasts(rng),
    }
