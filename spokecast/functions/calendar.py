"""Calendar attributes for timezone-naive dates and timestamps.

No expression converts to a timezone-aware timestamp, so results are independent of the session
time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, elt, expr, lit

# (start date, end date), both inclusive.
Period = tuple[dt.date, dt.date]

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONDAY, THURSDAY = 0, 3

# Three months each, starting in March. A season's index is also its encoding in the models.
SEASONS = ("Spring", "Summer", "Fall", "Winter")

# Inclusive hour range of each time-of-day category. All other hours are "Night".
TIME_CATEGORIES = {
    "Morning_Rush": (6, 9),
    "Midday": (10, 15),
    "Evening_Rush": (16, 19),
    "Evening": (20, 23),
}

# Holiday rules as (month, earliest day, latest day, weekday). Weekday is None for fixed dates.
HOLIDAYS = {
    "New Year's Day": (1, 1, 1, None),
    "Martin Luther King Jr. Day": (1, 15, 21, MONDAY),
    "Presidents' Day": (2, 15, 21, MONDAY),
    "Memorial Day": (5, 25, 31, MONDAY),
    "Independence Day": (7, 4, 4, None),
    "Labor Day": (9, 1, 7, MONDAY),
    "Columbus Day": (10, 8, 14, MONDAY),
    "Veterans Day": (11, 11, 11, None),
    "Thanksgiving Day": (11, 22, 28, THURSDAY),
    "Christmas Day": (12, 25, 25, None),
}


def day_name(date: str) -> Column:
    """Return the full English name of the weekday."""
    return elt(F.weekday(date) + 1, *map(lit, DAY_NAMES))


def is_weekend(date: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return expr(f"int(weekday({date}) >= 5)")


def season(date: str) -> Column:
    """Return the meteorological season."""
    return elt(expr(f"int(pmod(month({date}) - 3, 12) / 3) + 1"), *map(lit, SEASONS))


def time_category(hour: str) -> Column:
    """Map an hour (0-23) to its time-of-day category."""
    cases = " ".join(
        f"WHEN {hour} BETWEEN {first_hour} AND {last_hour} THEN '{label}'"
        for label, (first_hour, last_hour) in TIME_CATEGORIES.items()
    )
    return expr(f"CASE {cases} WHEN {hour} IS NOT NULL THEN 'Night' END")


def holiday_name(date: str) -> Column:
    """Return the date's holiday name, or null. Holidays are not shifted to their observed dates."""
    cases = []
    for name, (month, min_day, max_day, weekday) in HOLIDAYS.items():
        condition = f"month({date}) = {month} AND day({date}) >= {min_day} AND day({date}) <= {max_day}"
        if weekday is not None:
            condition += f" AND weekday({date}) = {weekday}"
        escaped_name = name.replace("'", r"\'")
        cases.append(f"WHEN {condition} THEN '{escaped_name}'")
    return expr(f"CASE {' '.join(cases)} END")


def is_holiday(date: str, extra: Collection[dt.date] = ()) -> Column:
    """Return 1 for a holiday or an ``extra`` date, such as a local holiday, otherwise 0."""
    is_listed = holiday_name(date).isNotNull()
    return (is_listed | col(date).isin(*extra) if extra else is_listed).cast("int")


_ATTRIBUTE_FUNCTIONS = {
    "year": F.year,
    "month": F.month,
    "day": dayofmonth,
    "hour": F.hour,
    "day_of_week": F.weekday,
    "day_name": day_name,
    "is_weekend": is_weekend,
    "season": season,
    "is_holiday": is_holiday,
}
DAY_ATTRIBUTES = (
    "year",
    "month",
    "day",
    "day_of_week",
    "day_name",
    "is_weekend",
    "season",
)


def calendar_columns(
    column: str, names: tuple[str, ...] = DAY_ATTRIBUTES
) -> dict[str, Column]:
    """Return the named attributes of a date or timestamp for ``withColumns``. Monday is day 0."""
    return {name: _ATTRIBUTE_FUNCTIONS[name](column) for name in names}


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift it on DST transition days."""
    return expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS timestamp_ntz))"
    )


def in_date_range(timestamp: str, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Supports predicate pushdown."""
    return expr(
        f"{timestamp} >= TIMESTAMP_NTZ '{start_date} 00:00:00'"
        f" AND {timestamp} <= TIMESTAMP_NTZ '{end_date} 23:59:59.999999'"
    )


def year_period(year: int) -> Period:
    """Return the period from January 1 to December 31 of the given year."""
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def in_year(timestamp: str, year: int) -> Column:
    """Check whether a timestamp falls in the given year."""
    return in_date_range(timestamp, *year_period(year))
