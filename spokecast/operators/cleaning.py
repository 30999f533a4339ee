"""Validate trips, normalize their values and audit rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from spokecast.functions.calendar import calendar_columns
from spokecast.functions.geo import in_bounds, station_key
from spokecast.functions.numeric import percent
from spokecast.functions.text import strip
from spokecast.schemas import TRIP_COLUMNS
from spokecast.settings import MAX_TRIP_SECONDS, SERVICE_AREA, Bounds

# Listed in the order the checks are applied.
REJECT_REASONS = ("missing_time", "invalid_duration", "invalid_coordinates")
VALIDATED_COLUMNS = (
    "start_time",
    "end_time",
    "duration",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
)

# Maps legacy and capitalized user types to canonical values. Other values pass through unchanged.
USER_TYPES = {
    "Subscriber": "member",
    "subscriber": "member",
    "Member": "member",
    "Customer": "casual",
    "customer": "casual",
    "Casual": "casual",
}

_TRIP_ENDPOINTS = ("start", "end")
_START_CALENDAR_COLUMNS = ("year", "month", "day", "hour", "day_of_week", "is_weekend")


def _layout_flag_sql(trips: DataFrame, flag: str) -> str:
    """Return SQL for a header flag, or ``true`` if absent, since typed logs have every column."""
    return flag if flag in trips.columns else "true"


def with_reject_reason(
    trips: DataFrame, area: Bounds = SERVICE_AREA, max_seconds: float = MAX_TRIP_SECONDS
) -> DataFrame:
    """Add ``reject_reason``: the first check the trip fails, or null if it is valid.

    Nulls fail every check. The coordinate check is skipped for files missing a coordinate column.
    """
    in_area = in_bounds("start_lat", "start_lng", area) & in_bounds(
        "end_lat", "end_lng", area
    )
    checks = (
        F.expr("start_time IS NOT NULL AND end_time IS NOT NULL"),
        F.expr(f"duration > 0 AND duration < {max_seconds}"),
        F.expr(f"NOT {_layout_flag_sql(trips, 'has_coordinates')}") | in_area,
    )
    failure_reasons = (
        when(check, None).otherwise(reason)
        for check, reason in zip(checks, REJECT_REASONS, strict=True)
    )
    return trips.withColumn("reject_reason", coalesce(*failure_reasons))


def clean_trips(
    validated_trips: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid trips with normalized names and user types, calendar columns and station keys.

    Columns listed in ``extra_columns`` are appended to the standard output columns.
    """
    user_type_map = create_map(*map(lit, chain.from_iterable(USER_TYPES.items())))
    normalized_columns = {
        "user_type": coalesce(try_element_at(user_type_map, "user_type"), "user_type"),
        **{
            f"{endpoint}_station_name": strip(f"{endpoint}_station_name")
            for endpoint in _TRIP_ENDPOINTS
        },
    }
    derived_columns = calendar_columns("start_time", _START_CALENDAR_COLUMNS)
    for endpoint in _TRIP_ENDPOINTS:
        derived_columns[f"{endpoint}_station_key"] = when(
            F.expr(_layout_flag_sql(validated_trips, f"has_{endpoint}_key")),
            station_key(
                f"{endpoint}_station_name", f"{endpoint}_lat", f"{endpoint}_lng"
            ),
        )
    valid_trips = validated_trips.filter("reject_reason IS NULL")
    return (
        valid_trips.withColumns(normalized_columns)
        .withColumns(derived_columns)
        .select(*TRIP_COLUMNS, *derived_columns, *extra_columns)
    )


def cleaning_audit(validated_trips: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Count rows read, rejected by reason and retained per file; null for unreadable files."""
    count_exprs = {
        "original_rows": "count(1)",
        **{
            reason: f"count_if(reject_reason = '{reason}')" for reason in REJECT_REASONS
        },
        "total_removed": "count(reject_reason)",
        "cleaned_rows": "count_if(reject_reason IS NULL)",
    }
    counts = validated_trips.groupBy("source_file").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    return (
        file_statuses.join(counts, "source_file", "left")
        .selectExpr(
            "source_file",
            "IF(is_readable, 'read', 'unreadable') AS status",
            *(
                f"IF(is_readable, coalesce({name}, 0), NULL) AS {name}"
                for name in count_exprs
            ),
        )
        .withColumn("removal_rate", percent("total_removed", "original_rows"))
    )
