"""Numeric helpers that return null for undefined results instead of raising or returning NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, expr, stddev_pop, try_divide, when


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def has_variation(value: Column | str) -> Column:
    """Aggregate: check whether the values in a group differ.

    Compares min and max because floating-point error can give a constant a nonzero variance.
    """
    return F.min(value) < F.max(value)


def correlation(left: str, right: str) -> Column:
    """Aggregate: Pearson correlation over non-null pairs, or null if either column is constant."""
    x = expr(f"IF({right} IS NULL, NULL, {left})")
    y = expr(f"IF({left} IS NULL, NULL, {right})")
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variation(x) & has_variation(y) & is_finite(corr), corr)
