"""Parse stored weather API responses and keep the latest reading per station and day."""

from __future__ import annotations

import datetime as dt
import logging
import os.path
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, from_json, lit, struct, xxhash64

from spokecast.operators.staging import get_staged_size, stage
from spokecast.schemas import STATION_DAY_KEY, WEATHER_COLUMNS
from spokecast.sources.upserts import UpsertTable
from spokecast.sources.workspace import Workspace

log = logging.getLogger(__name__)

_REQUEST_COLUMNS = ("request_id", "station_name", "fetched_at")

_ARRAY_FIELDS_DDL = ", ".join(f"{name} array<double>" for name in WEATHER_COLUMNS)
_DAILY_DDL = f"daily struct<time array<string>, {_ARRAY_FIELDS_DDL}>"
# The field name is random, so a payload cannot spoof any part of its envelope.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"
_ENVELOPE_SCHEMA = f"{_SENTINEL_FIELD} array<struct<{_DAILY_DDL}, {_SENTINEL_FIELD} boolean>>, flaw string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_PARSE_DATE_SQL = (
    r"try_cast(IF(time RLIKE r'^(?!0000)\d{4}-\d\d-\d\d\z', time, NULL) AS date)"
)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into a ``daily`` struct of parallel arrays, or null for malformed JSON.

    ``from_json`` ignores text after the first value and returns partial results for malformed
    input. The payload is therefore wrapped in an array and followed by a sentinel, which is the
    second element only if the payload is exactly one JSON value. The few payloads flagged as
    corrupt are parsed again to distinguish syntax errors from type mismatches.
    """
    enveloped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        "payload",
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    responses = payloads.withColumn(
        "answer", from_json(enveloped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    body = f"get(answer.{_SENTINEL_FIELD}, 0)"
    is_single_value = f"get(answer.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD}"
    has_valid_syntax = "(answer.flaw IS NULL OR try_parse_json(payload) IS NOT NULL)"
    daily = f"IF({is_single_value} AND {has_valid_syntax}, {body}.daily, NULL) AS daily"
    return responses.selectExpr(*payloads.drop("payload").columns, daily)


def explode_weather_readings(parsed: DataFrame) -> DataFrame:
    """Explode to one row per request and valid date, with the array index in ``position``."""
    return (
        parsed.selectExpr(
            *_REQUEST_COLUMNS, "daily", "posexplode(daily.time) AS (position, time)"
        )
        .selectExpr(
            *_REQUEST_COLUMNS,
            "position",
            f"{_PARSE_DATE_SQL} AS date",
            *(f"get(daily.{name}, position) AS {name}" for name in WEATHER_COLUMNS),
        )
        .filter("date IS NOT NULL")
    )


def newest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per station and date, by fetch time, request ID, then position."""
    reading = struct("fetched_at", "request_id", "position", *WEATHER_COLUMNS)
    latest = readings.groupBy(*STATION_DAY_KEY).agg(F.max(reading).alias("newest"))
    return latest.select(*STATION_DAY_KEY, "newest.*")


def build_station_weather(payloads: DataFrame) -> DataFrame:
    """Build one weather row per station and date from raw payloads."""
    return newest_readings(explode_weather_readings(parse_payloads(payloads)))


def build_weather_for_period(
    payloads: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Build the weather for an inclusive date range, parsing only payloads that could match it."""
    payload = col("payload")
    date_prefix = os.path.commonprefix([start_date.isoformat(), end_date.isoformat()])
    has_unicode_escapes = payload.contains("\\u002") | payload.contains("\\u003")
    candidates = payloads.filter(payload.contains(date_prefix) | has_unicode_escapes)
    return build_station_weather(candidates).filter(
        f"date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )


def get_request_statuses(parsed: DataFrame) -> DataFrame:
    """Return each request with a ``has_days`` flag, false for failed or truncated responses."""
    has_days = expr(
        f"exists(daily.time, time -> {_PARSE_DATE_SQL} IS NOT NULL) IS TRUE"
    )
    return parsed.withColumn("has_days", has_days).drop("daily")


def get_weather_table(workspace: Workspace, name: str = "weather") -> UpsertTable:
    """Return the weather table, partitioned by period and sorted by station and date per file."""
    return UpsertTable(
        workspace.spark, workspace.path(name), STATION_DAY_KEY, newest_readings, "date"
    )


def _find_new_payloads(workspace: Workspace, payloads: DataFrame) -> DataFrame | None:
    """Return the unprocessed payloads, or None if the table needs a full rebuild.

    A rebuild is needed on the first run, and when a processed payload has changed or been removed.
    """
    if not workspace.has("weather_requests"):
        return None
    processed = workspace.read_table("weather_requests")
    join_keys = ["request_id", "checksum"]
    if processed.join(payloads, join_keys, "left_anti").isEmpty():
        return payloads.join(processed, join_keys, "left_anti")
    log.info("Rebuilding the weather, since stored answers were changed or withdrawn")
    workspace.withdraw("weather_requests")
    return None


def upsert_weather(workspace: Workspace, payloads: DataFrame) -> DataFrame:
    """Parse and upsert the unprocessed payloads, and return the full weather table.

    If a processed request has changed or been removed, all payloads are parsed again. Requests are
    marked as processed only after their readings are written. A failure between the two writes
    causes them to be merged again, which is safe because the upsert is idempotent.
    """
    payloads = payloads.withColumn("checksum", xxhash64(*_REQUEST_COLUMNS, "payload"))
    new_payloads = _find_new_payloads(workspace, payloads)
    table = get_weather_table(workspace)
    parsed = stage(parse_payloads(payloads if new_payloads is None else new_payloads))
    workspace.report("weather_progress", {"parsed": get_staged_size(parsed).rows})
    if new_payloads is None or get_staged_size(parsed).rows:
        table.upsert(explode_weather_readings(parsed), anew=new_payloads is None)
        requests = workspace.append_table(
            "weather_requests", get_request_statuses(parsed)
        )
    else:
        requests = workspace.read_table("weather_requests")
    workspace.set_aside(
        "unusable_payloads", requests.filter("NOT has_days").select(*_REQUEST_COLUMNS)
    )
    return table.read()
