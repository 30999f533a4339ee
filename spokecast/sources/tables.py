"""Read input tables from a data directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokecast.functions.calendar import Period, in_date_range
from spokecast.schemas import BBOX_COLUMNS, INPUT_SCHEMAS, TRIP_COLUMNS
from spokecast.sources import files
from spokecast.sources.archives import read_archive_folder
from spokecast.sources.csv_files import read_csv_folder
from spokecast.sources.snapshots import Snapshot
from spokecast.sources.workspace import read_csv

Reader = Callable[[SparkSession, str], DataFrame]

# These tables are expensive to parse for their size. Below these thresholds (MB per core), a scan
# would leave cores idle, so they are repartitioned first.
_REPARTITION_BELOW_MB = {"trip_archives": 8, "trip_csv_lines": 2, "weather_payloads": 8}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def _read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
    if name in _REPARTITION_BELOW_MB:
        cores = spark.sparkContext.defaultParallelism
        if files.total_bytes(spark, path) < cores * _REPARTITION_BELOW_MB[name] * 2**20:
            return df.repartition(cores)
    return df


def _require_complete_output(spark: SparkSession, path: str) -> None:
    """Require a ``_SUCCESS`` marker; an interrupted job's output would read as partial or empty."""
    files.require_path(
        spark, f"{path}/_SUCCESS", f"The finished table '{path.rpartition('/')[2]}'"
    )


def _read_cleaned_trips(
    spark: SparkSession, path: str, years: Collection[int] | None = None
) -> DataFrame:
    _require_complete_output(spark, path)
    trips = spark.read.schema(f"{INPUT_SCHEMAS['trips']}, year int").parquet(path)
    return (trips if years is None else trips.filter(col("year").isin(*years))).drop(
        "year"
    )


def _read_archive_store(
    spark: SparkSession, path: str, years: Collection[int] | None = None
) -> DataFrame:
    return Snapshot.latest(spark, path).read("trips", years).select(*TRIP_COLUMNS)


def _read_generated_forecasts(spark: SparkSession, path: str) -> DataFrame:
    partitions = [
        name for name in files.list_names(spark, path) if name.startswith("model_name=")
    ]
    for output_dir in [f"{path}/{partition}" for partition in partitions] or [path]:
        _require_complete_output(spark, output_dir)
    return _read_parquet(spark, path, "station_forecasts")


def _read_scored_grid(spark: SparkSession, path: str) -> DataFrame:
    _require_complete_output(spark, path)
    return spark.read.parquet(path).selectExpr(
        "grid_id AS cell_id", *BBOX_COLUMNS, "predicted_demand"
    )


def _fallback_readers(name: str) -> dict[str, Reader]:
    """Return a table's fallback readers in priority order: raw files, then upstream job output."""
    csv_reader = partial(read_csv, schema=INPUT_SCHEMAS[name])
    landing_reader = partial(read_csv_folder, recursive=True)
    return {
        "trip_archives": {"trip_archives": read_archive_folder},
        "trip_csv_lines": {"trip_files": read_csv_folder, "landing": landing_reader},
        "trips": {
            "cleaned_trips": _read_cleaned_trips,
            "archive_store": _read_archive_store,
        },
        "station_forecasts": {
            "station_forecasts.csv": csv_reader,
            "own_forecasts": _read_generated_forecasts,
        },
        "cell_forecasts": {
            "cell_forecasts.csv": csv_reader,
            "scored_grid": _read_scored_grid,
        },
    }.get(name, {})


def _resolve_source(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, Reader] | None:
    readers = {
        f"{name}.parquet": partial(_read_parquet, name=name),
        **_fallback_readers(name),
    }
    candidates = ((f"{data_dir}/{entry}", reader) for entry, reader in readers.items())
    return next(
        (source for source in candidates if files.exists(spark, source[0])), None
    )


def resolve_input_paths(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Return the source path of each named table, skipping tables that do not exist."""
    return [
        source[0]
        for name in names
        if (source := _resolve_source(spark, data_dir, name))
    ]


def find_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read an input table from ``<name>.parquet`` or a fallback source; return None if missing."""
    path, reader = _resolve_source(spark, data_dir, name) or (None, None)
    return None if reader is None else reader(spark, path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a required input table, raising ``MissingInputError`` if it does not exist."""
    df = find_input(spark, data_dir, name)
    if df is None:
        raise files.MissingInputError(
            f"Input table '{name}' is missing: nothing found at {input_path(data_dir, name)}"
        )
    return df


def read_trips_in_periods(
    spark: SparkSession, data_dir: str, *periods: Period
) -> DataFrame:
    """Read trips starting in any period, skipping partitions and Parquet pages of other years."""
    path, reader = _resolve_source(spark, data_dir, "trips") or (None, None)
    if reader in (_read_cleaned_trips, _read_archive_store):
        years = {
            year for start, end in periods for year in range(start.year, end.year + 1)
        }
        trips = reader(spark, path, years)
    else:
        trips = read_input(spark, data_dir, "trips")
    return trips.filter(
        reduce(or_, (in_date_range("start_time", *period) for period in periods))
    )
