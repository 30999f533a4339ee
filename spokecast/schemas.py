"""Input table schemas and the column groups shared across jobs."""

from __future__ import annotations

TRIP_FIELDS = {
    "ride_id": "string",
    "bike_type": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "duration": "double",
    "start_station_id": "string",
    "start_station_name": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_station_id": "string",
    "end_station_name": "string",
    "end_lat": "double",
    "end_lng": "double",
    "user_type": "string",
    "bike_id": "string",
    "birth_year": "double",
    "gender": "double",
    "postal_code": "string",
}
TRIP_COLUMNS = ("source_file", *TRIP_FIELDS)

STATION_DAY_KEY = ("station_name", "date")
POSITION_COLUMNS = ("latitude", "longitude")
CENTER_COLUMNS = ("center_lat", "center_lon")
BBOX_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")

WEATHER_COLUMNS = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "windspeed_10m_max",
    "windgusts_10m_max",
)

# Parks are aggregated by area, all other POI categories by count.
COUNTED_CATEGORIES = (
    "subway_stations",
    "bus_stops",
    "restaurants",
    "shops",
    "offices",
    "universities",
    "schools",
    "hospitals",
    "banks",
)
NEARBY_COUNT_COLUMNS = {
    category: f"nearby_{category}_count" for category in COUNTED_CATEGORIES
}
PARK_AREA_COLUMN = "nearby_parks_area_sqm"
SURROUNDINGS_COLUMNS = (*NEARBY_COUNT_COLUMNS.values(), PARK_AREA_COLUMN)

_BBOX_SCHEMA = ", ".join(f"{column} double" for column in BBOX_COLUMNS)

INPUT_SCHEMAS = {
    "trips": "source_file string, "
    + ", ".join(f"{name} {data_type}" for name, data_type in TRIP_FIELDS.items()),
    "trip_csv_lines": "source_file string, line_no bigint, line_text string",
    "trip_archives": "archive_path string, zip_bytes binary",
    "weather_payloads": (
        "request_id bigint, station_name string, fetched_at timestamp_ntz, payload string"
    ),
    "pois": (
        f"poi_id bigint, tags map<string,string>, {_BBOX_SCHEMA}, "
        "polygons array<array<array<struct<lon:double,lat:double>>>>"
    ),
    "station_forecasts": (
        "model_name string, station_name string, forecast_date date, predicted_departures double"
    ),
    "cell_forecasts": f"cell_id bigint, {_BBOX_SCHEMA}, predicted_demand double",
}
