"""Helpers for building small test inputs and reading job outputs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import zipfile
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokecast.schemas import INPUT_SCHEMAS

OLD_HEADER = (
    "tripduration,starttime,stoptime,start station name,start station latitude,"
    "start station longitude,end station name,end station latitude,end station longitude,usertype"
)
NEW_HEADER = (
    "started_at,ended_at,start_station_name,end_station_name,"
    "start_lat,start_lng,end_lat,end_lng,member_casual"
)


def make_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(rows, schema), spark_schema)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


def make_trip(
    name="Mill Pond", start="2024-07-15 08:00", lat=42.36, lng=-71.09, **overrides
) -> dict:
    """Build a trip record, by default a valid ten-minute trip."""
    start_time = dt.datetime.fromisoformat(start) if isinstance(start, str) else start
    return {
        "source_file": "trips.csv",
        "start_time": start_time,
        "end_time": start_time and start_time + dt.timedelta(minutes=10),
        "duration": 600.0,
        "start_station_name": name,
        "start_lat": lat,
        "start_lng": lng,
        "end_station_name": "Ferry Slip",
        "end_lat": 42.35,
        "end_lng": -71.05,
        **overrides,
    }


def make_file_lines(source_file: str, *lines: str) -> list[tuple]:
    return [
        (source_file, line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def make_old_format_line(
    name="Mill Pond", start="2024-07-15 08:00:00", duration="600", lat="42.36"
) -> str:
    end = "2024-07-15 08:10:00"
    return f"{duration},{start},{end},{name},{lat},-71.09,Ferry,42.35,-71.0,Subscriber"


def make_zip(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_STORED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def payload(
    request_id, days, name="Mill Pond", fetched="2025-01-01", **daily_values
) -> tuple:
    body = (
        days
        if not isinstance(days, list)
        else json.dumps({"daily": {"time": days, **daily_values}})
    )
    return request_id, name, dt.datetime.fromisoformat(fetched), body


def place(poi_id, lat, lon, **tags) -> dict:
    bbox = {"lat_min": lat, "lat_max": lat, "lon_min": lon, "lon_max": lon}
    return {"poi_id": poi_id, "tags": tags, **bbox}


def make_rectangle(south, north, west, east) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def park(poi_id, *rings) -> dict:
    """Build a single-polygon park POI from rings of (lon, lat) points."""
    lons, lats = zip(*rings[0], strict=True)
    bbox = {
        "lat_min": min(lats),
        "lat_max": max(lats),
        "lon_min": min(lons),
        "lon_max": max(lons),
    }
    return {
        "poi_id": poi_id,
        "tags": {"leisure": "park"},
        "polygons": [list(rings)],
        **bbox,
    }


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    records = map(tuple, selected_df.collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def read_csv_export(out_dir: Path | str, name: str) -> list[dict]:
    """Read the rows of a CSV export in file order."""
    assert Path(out_dir, f"{name}.csv", "_SUCCESS").exists()
    rows = []
    for part_path in sorted(Path(out_dir, f"{name}.csv").glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def read_json_report(out_dir: Path | str, name: str) -> dict:
    return json.loads(
        Path(out_dir, "reports", f"{name}.json").read_text(encoding="utf-8")
    )


def get_file_mtimes(folder: Path, pattern: str = "**/*") -> dict[Path, int]:
    """Map each file under a folder to its modification time, to detect what a rerun rewrote."""
    return {
        path: path.stat().st_mtime_ns for path in folder.glob(pattern) if path.is_file()
    }


def read_rows_by_year(table_path: Path, *columns: str) -> dict[int, list[tuple]]:
    """Read the given columns from each year partition, preserving file and row order."""
    rows_by_year = {}
    for partition_dir in sorted(table_path.glob("year=*")):
        parts = (
            pq.ParquetFile(path).read(columns)
            for path in sorted(partition_dir.glob("part-*"))
        )
        rows = [tuple(row.values()) for part in parts for row in part.to_pylist()]
        rows_by_year[int(partition_dir.name.removeprefix("year="))] = rows
    return rows_by_year


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise Stopped
