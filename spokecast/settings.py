"""Analysis parameters and their defaults."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Bounds:
    """A latitude/longitude bounding box, in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self) -> None:
        if not -90 < self.lat_min < self.lat_max < 90:
            raise ValueError(
                f"Latitudes must ascend and stay clear of the poles: {self}"
            )
        if not -180 <= self.lon_min < self.lon_max <= 180:
            raise ValueError(
                f"Longitudes must ascend without crossing the antimeridian: {self}"
            )


# Coordinates outside this bounding box are treated as data errors.
SERVICE_AREA = Bounds(42.2, 42.5, -71.2, -70.9)

# Trips of 24 hours or more are invalid because they indicate a lost bike.
MAX_TRIP_SECONDS = 86_400

NEIGHBOR_RADIUS_KM = 1.0
WALKING_DISTANCE_METERS = 500.0

# The latest complete year, used to evaluate forecasts and as the reference demand for sites.
TEST_YEAR = 2024

# Start and end dates of the demand forecast, inclusive.
FORECAST_PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 9, 30))

# Reference date for comparing candidate sites (a summer Monday).
SCENARIO_DATE = dt.date(2024, 7, 15)


@dataclass(frozen=True)
class GridSpec:
    """The site selection grid. Its last row and column may extend past the bounds."""

    bounds: Bounds = Bounds(42.227, 42.418, -71.191, -70.994)
    step: float = 0.0045

    def __post_init__(self) -> None:
        if not self.step > 0:
            raise ValueError(f"The grid step must be positive: {self.step}")

    @property
    def rows(self) -> int:
        return self._cells(self.bounds.lat_max - self.bounds.lat_min)

    @property
    def columns(self) -> int:
        return self._cells(self.bounds.lon_max - self.bounds.lon_min)

    def _cells(self, span: float) -> int:
        # The epsilon stops rounding error from adding a cell when the step divides the span evenly.
        return max(1, math.ceil(span / self.step - 1e-9))


@dataclass(frozen=True)
class YearSplit:
    """A train/test split by year. 2020 is excluded by default because of the pandemic."""

    first_year: int = 2015
    test_year: int = TEST_YEAR
    skipped_years: tuple[int, ...] = (2020,)

    @property
    def history_end(self) -> dt.date:
        """The last date whose demand can be used in features without leaking test data."""
        return dt.date(self.test_year - 1, 12, 31)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees.

    With ``overlap``, training is pipelined: a tree starts before the previous ones finish, so a fit
    takes one Spark job per tree. Without it, trees are built sequentially, at one job per level.
    """

    trees: int = 500
    depth: int = 5
    rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    min_leaf_rows: int = 5
    bins: int = 256
    seed: int = 42
    overlap: bool = True

    def __post_init__(self) -> None:
        if not all(
            0 < value <= 1
            for value in (self.rate, self.row_sample, self.feature_sample)
        ):
            raise ValueError(
                f"The rate and the samples must be above 0 and at most 1: {self}"
            )
        if self.trees < 1 or self.depth < 0 or self.min_leaf_rows < 1 or self.bins < 2:
            raise ValueError(f"Too few trees, levels, rows per leaf or bins: {self}")
