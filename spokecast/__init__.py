"""Demand analytics for station-based bike sharing, built on PySpark."""

__version__ = "0.1.0"
