"""``foreachBatch`` sinks for streams that must count late-arriving trips.

Trips can arrive more than a year late and must still be counted, so no watermark could finalize a
day. Running totals are therefore kept in the output tables, where they use no executor memory,
rather than in Spark's state store: each batch is pre-aggregated and merged into the affected
partitions.

Sinks use the batch ID as the table version, which makes writes idempotent. A batch replayed after a
failure skips the writes that were already committed and retries only the rest.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spokecast.functions.calendar import in_date_range, truncate_to_hour, time_category
from spokecast.operators import demand, evaluation
from spokecast.operators.staging import stage, stage_with_metrics
from spokecast.plans.ingestion import cleaning_of
from spokecast.schemas import STATION_DAY_KEY, WEATHER_COLUMNS
from spokecast.session import run_concurrently
from spokecast.sources import files, weather
from spokecast.sources.fingerprints import ChangedInputError, row_checksum
from spokecast.sources.upserts import UpsertTable, create_aggregate_table
from spokecast.sources.workspace import Workspace

# A day is flagged while its trip count is below this percentage of the forecast.
BELOW_FORECAST_PCT = 80


class Sink(ABC):
    """Base class for sinks that persist a stream's result in a dedicated workspace."""

    input_table = "trips"
    input_columns: tuple[str, ...] = ("source_file", "start_time", "start_station_name")

    # The column that identifies a row's delivery, and whether a delivery must arrive in one batch.
    delivered_by = "source_file"
    arrives_whole = False

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch with exactly-once semantics."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def _require_unchanged(self, name: str, value: str) -> None:
        """Persist a value that the stored results depend on, and fail if it differs on resume."""
        spark = self.workspace.spark
        value_path = self.workspace.path(f"_basis/{name}")
        if not files.exists(spark, value_path):
            files.commit_text(spark, value_path, value)
        elif files.read_text(spark, value_path) != value:
            raise ChangedInputError(
                f"The stream in {self.workspace.root} was started with other {name}. "
                "Give it a new output folder."
            )

    def _totals(
        self, name: str, keys: tuple, date_column: str | None, **aggregations: str
    ) -> UpsertTable:
        return create_aggregate_table(
            self.workspace.spark,
            self.workspace.path(name),
            keys,
            date_column,
            **aggregations,
        )


class CleanedTrips(Sink):
    """Appends valid trips and audit records. Each batch must hold all lines of its source files."""

    input_table = "trip_csv_lines"
    input_columns = ("source_file", "line_no", "line_text")
    arrives_whole = True

    def write(self, batch: DataFrame, batch_id: int) -> None:
        workspace = self.workspace
        with cleaning_of(batch) as result:
            trips = result.trips.drop("line_no")
            run_concurrently(
                batch.sparkSession,
                lambda: workspace.append_batch("cleaned_trips", batch_id, trips),
                lambda: workspace.append_batch(
                    "cleaning_audit", batch_id, result.audit
                ),
                lambda: workspace.set_aside(
                    f"unreadable_files/{batch_id}", result.unreadable
                ),
            )

    def read(self) -> DataFrame:
        return self.workspace.read_batches("cleaned_trips")


class DailyDepartures(Sink):
    """Maintains the departure count and the first and last departure time per station and day."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.days = self._totals(
            "station_days",
            STATION_DAY_KEY,
            "date",
            departure_count="sum",
            first_departure="min",
            last_departure="max",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        trips = demand.departures(batch).selectExpr(
            *STATION_DAY_KEY,
            "1L AS departure_count",
            "start_time AS first_departure",
            "start_time AS last_departure",
        )
        self.days.upsert(trips, batch_id)

    def read(self) -> DataFrame:
        return self.days.read()


class HourlyDepartures(Sink):
    """Maintains the departure count per station and wall-clock hour."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        keys = ("station_name", "hour_start", "time_category")
        self.hours = self._totals(
            "station_hours", keys, "hour_start", departure_count="sum"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        trips = demand.departures(batch).select(
            "station_name",
            truncate_to_hour("start_time").alias("hour_start"),
            time_category("hour").alias("time_category"),
            expr("1L AS departure_count"),
        )
        self.hours.upsert(trips, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()


class StationRegistry(Sink):
    """Maintains one row per known station and queues each new station once for enrichment."""

    input_columns = (*Sink.input_columns, "start_station_id")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        # Track the station-days already seen, so each batch adds only new ones to ``active_days``.
        self.days = self._totals(
            "registry_days", STATION_DAY_KEY, "date", departure_count="sum"
        )
        self.stations = self._totals(
            "station_registry",
            ("station_name",),
            None,
            departure_count="sum",
            active_days="sum",
            first_seen="min",
            last_seen="max",
            latest_id="max",
        )

    @staticmethod
    def _station_days(batch: DataFrame) -> DataFrame:
        # Group by station ID first so that the pass over the trips remains a hash aggregation.
        per_station_id = (
            demand.departures(batch)
            .groupBy(*STATION_DAY_KEY, expr("start_station_id AS id"))
            .agg(
                expr("count(1) AS trips"),
                expr("min(start_time) AS earliest"),
                expr("max(start_time) AS latest"),
            )
        )
        return per_station_id.groupBy(*STATION_DAY_KEY).agg(
            expr("sum(trips) AS departure_count"),
            expr("min(earliest) AS first_seen"),
            expr("max(latest) AS last_seen"),
            expr("max(IF(id IS NULL, NULL, (latest, id))) AS latest_id"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        station_days = stage(self.days.mark_new(self._station_days(batch), batch_id))
        updates = station_days.withColumn("active_days", expr("bigint(is_new)"))

        def enqueue_new_stations() -> None:
            stations = self.stations.mark_new(
                station_days.select("station_name").distinct(), batch_id
            )
            new_stations = stations.filter("is_new").select("station_name")
            self.workspace.append_batch("enrichment_queue", batch_id, new_stations)

        run_concurrently(
            batch.sparkSession,
            lambda: self.days.upsert(station_days, batch_id),
            lambda: self.stations.upsert(updates, batch_id),
            enqueue_new_stations,
        )

    def read(self) -> DataFrame:
        stations = self.stations.read()
        return stations.withColumn("latest_station_id", col("latest_id.id")).drop(
            "latest_id"
        )

    def queue(self) -> DataFrame:
        """Return the station names queued for weather and map enrichment."""
        return self.workspace.read_batches("enrichment_queue")


class StationWeather(Sink):
    """Upserts the latest weather per station and day, quarantining payloads with no valid dates."""

    input_table = "weather_payloads"
    input_columns = ("request_id", "station_name", "fetched_at", "payload")
    delivered_by = "request_id"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.days = weather.get_weather_table(workspace)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        parsed = stage(weather.parse_payloads(batch))
        rejected = (
            weather.get_request_statuses(parsed).filter("NOT has_days").drop("has_days")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.days.upsert(
                weather.explode_weather_readings(parsed), batch_id
            ),
            lambda: self.workspace.set_aside(f"unusable_payloads/{batch_id}", rejected),
        )

    def read(self) -> DataFrame:
        return self.days.read().select(
            *STATION_DAY_KEY, "request_id", "fetched_at", *WEATHER_COLUMNS
        )


class ForecastMonitor(Sink):
    """Maintains running trip counts per model and date for the stations that the model forecast.

    Trips outside the forecast period are discarded, so different forecasts need a separate monitor.
    """

    def __init__(self, workspace: Workspace, forecasts: DataFrame) -> None:
        super().__init__(workspace)
        self.in_period = in_date_range(
            "start_time", *evaluation.get_forecast_period(forecasts)
        )
        valid_forecasts = evaluation.deduplicate_forecasts(forecasts).dropna()
        self.forecasts, metrics = stage_with_metrics(
            valid_forecasts, checksum=row_checksum(*valid_forecasts.columns)
        )
        self._require_unchanged("forecasts", metrics["checksum"])
        self.days = self._totals(
            "monitored_days", STATION_DAY_KEY, "date", departure_count="sum"
        )
        self.monitor = self._totals(
            "forecast_monitor",
            ("model_name", "date"),
            "date",
            forecast_stations="sum",
            silent_stations="sum",
            actual="sum",
            predicted="sum",
        )
        # Seed version 0 with zero trips for every station, so a day appears even if no trips arrive.
        initial_totals = self.forecasts.selectExpr(
            "*",
            "1L AS forecast_stations",
            "1L AS silent_stations",
            "0L AS actual",
            "predicted_departure_count AS predicted",
        )
        self.monitor.upsert(initial_totals, 0)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        station_days = stage(
            self.days.mark_new(
                demand.station_days(batch.filter(self.in_period)), batch_id
            )
        )
        updates = station_days.join(self.forecasts, list(STATION_DAY_KEY)).selectExpr(
            "*",
            "0L AS forecast_stations",
            "-bigint(is_new) AS silent_stations",
            "departure_count AS actual",
            "0D AS predicted",
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.days.upsert(station_days, batch_id),
            lambda: self.monitor.upsert(updates, batch_id + 1),
        )

    def read(self) -> DataFrame:
        return self.monitor.read().selectExpr(
            "*",
            "predicted - actual AS shortfall",
            f"actual * 100 < predicted * {BELOW_FORECAST_PCT} AS is_below_forecast",
        )
