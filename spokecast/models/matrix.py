"""Feature sets, the train/test split by year, and feature encoding shared by training and scoring."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokecast.functions.calendar import SEASONS
from spokecast.operators.quantiles import exact_quantiles
from spokecast.schemas import (
    POSITION_COLUMNS,
    STATION_DAY_KEY,
    SURROUNDINGS_COLUMNS,
    WEATHER_COLUMNS,
)
from spokecast.settings import YearSplit

LABEL_COLUMN = "departure_count"

# Input columns for each model, in feature vector order.
TEMPORAL_FEATURES = (
    "month",
    "day",
    "day_of_week",
    "season",
    "is_weekend",
    "is_holiday",
)
_SPATIOTEMPORAL_FEATURES = (
    "latitude",
    "longitude",
    "month",
    "day",
    "day_of_week",
    "nearby_avg_popularity",
    "season",
    "is_weekend",
    "is_holiday",
)
FEATURE_SETS = {
    "location": (*_SPATIOTEMPORAL_FEATURES, *WEATHER_COLUMNS),
    "no_location": (*TEMPORAL_FEATURES, *WEATHER_COLUMNS),
    "poi_only": (*TEMPORAL_FEATURES, *SURROUNDINGS_COLUMNS, *WEATHER_COLUMNS),
    "full": (*_SPATIOTEMPORAL_FEATURES, *SURROUNDINGS_COLUMNS, *WEATHER_COLUMNS),
    "hourly": ("hour", *_SPATIOTEMPORAL_FEATURES, *WEATHER_COLUMNS),
}
DAILY_FEATURE_SETS = ("location", "no_location", "poi_only", "full")

# These models forecast for existing stations, where a negative count is meaningless.
CLIPPED_FEATURE_SETS = ("location", "hourly")

FEATURE_CATEGORIES = {
    **dict.fromkeys((*POSITION_COLUMNS, "nearby_avg_popularity"), "Location"),
    **dict.fromkeys((*TEMPORAL_FEATURES, "hour"), "Temporal"),
    **dict.fromkeys(WEATHER_COLUMNS, "Weather"),
    **dict.fromkeys(SURROUNDINGS_COLUMNS, "POI"),
}

FillValues = Mapping[str, float | None]


def get_available_features(
    feature_set: str, columns: Collection[str]
) -> tuple[str, ...]:
    """Return a set's features, excluding weather and surroundings features not in ``columns``."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(
            f"Unknown feature set {feature_set!r}; choose from {list(FEATURE_SETS)}"
        )
    missing_columns = {*WEATHER_COLUMNS, *SURROUNDINGS_COLUMNS}.difference(columns)
    return tuple(
        name for name in FEATURE_SETS[feature_set] if name not in missing_columns
    )


def get_year_column(df: DataFrame) -> Column:
    """Return each row's year, preferring an existing ``year`` column to allow partition pruning."""
    return col("year") if "year" in df.columns else F.year("date")


def split_by_year(df: DataFrame, split: YearSplit = YearSplit()) -> DataFrame:
    """Filter to the training and test years and add a ``split`` column of ``train`` or ``test``."""
    year = get_year_column(df)
    in_range = year.between(split.first_year, split.test_year)
    split_col = when(year < split.test_year, "train").otherwise("test")
    return df.filter(in_range & ~year.isin(*split.skipped_years)).withColumn(
        "split", split_col
    )


def compute_weather_medians(train: DataFrame) -> FillValues:
    """Return the exact median of each available weather column, or None if it has no values."""
    quantile_specs = {
        name: (name, 0.5) for name in WEATHER_COLUMNS if name in train.columns
    }
    return (
        exact_quantiles(train, [], quantile_specs).first().asDict()
        if quantile_specs
        else {}
    )


def encode_feature_sql(feature: str, fills: FillValues) -> str:
    """Return a numeric SQL expression for a feature, encoding season and imputing missing weather."""
    if feature == "season":
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {code}" for code, name in enumerate(SEASONS)
        )
        return f"CASE season {when_clauses} END"
    if fills.get(feature) is not None:
        return f"coalesce({feature}, double('{fills[feature]!r}'))"
    return feature


def model_matrix(
    split_df: DataFrame, features: Sequence[str] = FEATURE_SETS["full"]
) -> DataFrame:
    """Encode both splits numerically, imputing missing weather from the training split only."""
    fills = compute_weather_medians(split_df.filter("split = 'train'"))
    return split_df.selectExpr(
        *STATION_DAY_KEY,
        "split",
        LABEL_COLUMN,
        *(f"{encode_feature_sql(name, fills)} AS {name}" for name in features),
    )
