"""Expressions for splitting CSV lines and parsing strings into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit

# Field values that are parsed as null.
NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "NaN", "nan")

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a comma and captures the next field without its enclosing quotes. Possessive quantifiers
# prevent backtracking and stack overflows on long fields.
_CSV_FIELD_PATTERN = r',"?((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?'
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_csv_line(line: str) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    ``from_csv`` requires a fixed schema and cannot report how many fields a line had.
    """
    fields = f"regexp_extract_all(concat(',', {line}), r'{_CSV_FIELD_PATTERN}', 1)"
    return expr(f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                 WHEN NOT contains({line}, '""') THEN {fields}
                 ELSE transform({fields}, field -> replace(field, '""', '"')) END""")


def null_if_token_sql(field: str) -> str:
    """Return the SQL form of ``parse_text``, for use inside a SQL lambda."""
    return f"IF(array_contains(array{NULL_TOKENS}, {field}), NULL, {field})"


def parse_text(field: str) -> Column:
    """Return the field's text, or null if it is one of ``NULL_TOKENS``."""
    return expr(null_if_token_sql(field))


def parse_time(field: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits. Returns null if invalid."""
    return expr(
        f"try_cast(IF({field} RLIKE r'{_TIMESTAMP_PATTERN}', {field}, NULL) AS timestamp_ntz)"
    )


def parse_number(field: str) -> Column:
    """Parse a finite decimal, or return null. A plain cast would accept ``1d`` or ``Infinity``."""
    number = (
        f"try_cast(IF({field} RLIKE r'{_NUMBER_PATTERN}', {field}, NULL) AS double)"
    )
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return expr(f"nanvl({number} % double('inf'), NULL)")


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends. ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))
