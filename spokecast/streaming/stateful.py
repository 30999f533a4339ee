"""Stateful streams backed by Spark's state store: finalized hourly counts and idle periods.

Each stream has two stages. The sink pre-aggregates a micro-batch into partial counts, so that a
busy station costs no more than a quiet one, and writes them as a numbered batch of files. A
stateful query then consumes those files. Both stages resume from their own checkpoints.
"""

from __future__ import annotations

import uuid
from abc import abstractmethod
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    session_window,
    timestamp_seconds,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from spokecast.functions.calendar import truncate_to_hour
from spokecast.operators import demand
from spokecast.operators.staging import stage_with_metrics
from spokecast.session import run_concurrently
from spokecast.sources import files
from spokecast.sources.workspace import Workspace
from spokecast.streaming.feeds import run_available_now, build_file_stream_reader
from spokecast.streaming.sinks import Sink

NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_HOUR_MICROS = 3_600_000_000

# Event time must be an instant after 1970. Wall-clock times are converted using their offset from
# this origin, which is independent of time zones and DST transitions.
_EVENT_TIME_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

_PARTIAL_COUNTS_SCHEMA = (
    "station_name string, earliest timestamp, latest timestamp, departures long"
)
_CLOSED_HOURS_SCHEMA = (
    "station_name string, hour_start timestamp_ntz, departure_count long, year int"
)


def _to_event_time(wall_clock: Column) -> Column:
    return timestamp_seconds(
        (wall_clock - expr(_EVENT_TIME_ORIGIN)).cast("decimal(18, 6)")
    )


def _to_wall_clock(event_time: str) -> Column:
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({event_time}), {_EVENT_TIME_ORIGIN})"
    )


class _StatefulSink(Sink):
    """Base class for sinks that feed a stateful query whose state depends on a fixed ``hours``."""

    def __init__(self, workspace: Workspace, hours: int = 24) -> None:
        if hours < 1:
            raise ValueError(f"The number of hours must be positive: {hours}")
        super().__init__(workspace)
        self.hours = hours
        self._require_unchanged("hours", str(hours))

    @abstractmethod
    def _query(self, partial_counts: DataFrame) -> DataStreamWriter:
        """Build the stateful query over the stream of partial counts."""

    def _hand_over(self, departures: DataFrame, batch_id: int | str) -> None:
        event_time = _to_event_time(col("start_time"))
        counts = departures.groupBy("station_name", "date", "hour").agg(
            F.min(event_time).alias("earliest"),
            F.max(event_time).alias("latest"),
            count("*").alias("departures"),
        )
        self.workspace.append_batch(
            "partial_counts", batch_id, counts.drop("date", "hour")
        )

    def _update_state(self) -> None:
        reader = build_file_stream_reader(self.workspace.spark).schema(
            _PARTIAL_COUNTS_SCHEMA
        )
        query = self._query(
            reader.parquet(self.workspace.path("partial_counts/batch=*"))
        )
        run_available_now(
            query.option("checkpointLocation", self.workspace.path("state"))
        )


class ClosedHoursSink(_StatefulSink):
    """Appends each station-hour to ``closed_hours`` once, ``hours`` after it ends in event time.

    The state holds only open windows. Spark silently drops rows behind its watermark, so the sink
    tracks the same watermark and routes late rows to ``late_departures`` first.
    """

    def write(self, batch: DataFrame, batch_id: int) -> None:
        workspace = self.workspace
        departures = demand.departures(batch)
        is_replay = workspace.has(f"partial_counts/batch={batch_id}")
        hour_start = unix_micros(_to_event_time(truncate_to_hour("start_time")))
        is_late = hour_start + (1 + self.hours) * _HOUR_MICROS <= self._clock_after(
            batch_id - 1
        )
        late_df = departures.filter(is_late).select(*batch.columns)
        run_concurrently(
            batch.sparkSession,
            lambda: workspace.append_batch("late_departures", batch_id, late_df),
            lambda: self._hand_over(departures.filter(~is_late), batch_id),
        )
        self._update_state()
        # Spark finalizes windows in an extra no-data micro-batch, which is lost on restart.
        if is_replay or workspace.spark.conf.get(NO_DATA_BATCHES_CONF) != "true":
            self._hand_over(departures.limit(0), f"{batch_id}-{uuid.uuid4().hex}")
            self._update_state()

    def _clock_after(self, batch_id: int) -> int:
        """Return the maximum event time, in microseconds, up to an already written batch."""
        if batch_id < 0:
            return 0
        spark = self.workspace.spark
        max_time_path = self.workspace.path(f"_clock/{batch_id}")
        if not files.exists(spark, max_time_path):
            counts = self.workspace.read_table(f"partial_counts/batch={batch_id}")
            latest = counts.agg(F.max(unix_micros("latest"))).first()[0] or 0
            files.commit_text(
                spark, max_time_path, str(max(latest, self._clock_after(batch_id - 1)))
            )
        return int(files.read_text(spark, max_time_path))

    def _query(self, partial_counts: DataFrame) -> DataStreamWriter:
        hourly_counts = (
            partial_counts.withWatermark("latest", f"{self.hours} hours")
            .groupBy("station_name", window("latest", "1 hour"))
            .agg(F.sum("departures").alias("departure_count"))
            .withColumn("hour_start", _to_wall_clock("window.start"))
            .selectExpr(
                "station_name",
                "hour_start",
                "departure_count",
                "year(hour_start) AS year",
            )
        )
        writer = (
            hourly_counts.writeStream.outputMode("append")
            .format("parquet")
            .partitionBy("year")
        )
        return writer.option("path", self.workspace.path("closed_hours"))

    def closed_hours(self) -> DataFrame:
        """Return the finalized station-hours with their on-time departure counts."""
        reader = self.workspace.spark.read.schema(_CLOSED_HOURS_SCHEMA)
        return reader.parquet(self.workspace.path("closed_hours")).drop("year")

    def open_hours(self) -> DataFrame:
        """Read the running counts of open windows from the state store."""
        state = self.workspace.spark.read.load(
            self.workspace.path("state"), "statestore"
        )
        counts = state.select(
            "key.station_name", _to_wall_clock("key.window.start"), "value.sum"
        )
        return counts.toDF("station_name", "hour_start", "departure_count")

    def late_departures(self) -> DataFrame:
        """Return the trip records received after their hourly window had closed."""
        return self.workspace.read_batches("late_departures")

    def read(self) -> DataFrame:
        late_df = self.late_departures().select(
            "start_station_name", truncate_to_hour("start_time"), lit(1).cast("long")
        )
        dfs_by_status = {
            "published": self.closed_hours(),
            "open": self.open_hours(),
            None: late_df,
        }
        labelled_dfs = (
            df.withColumn("status", lit(status)) for status, df in dfs_by_status.items()
        )
        counts = reduce(DataFrame.union, labelled_dfs)
        return counts.groupBy("station_name", "hour_start").agg(
            expr("sum(IF(status IS NULL, 0, departure_count)) AS on_time_count"),
            expr("count_if(status IS NULL) AS late_count"),
            expr("coalesce(max(status), 'missed') AS status"),
        )


class IdlePeriodsSink(_StatefulSink):
    """Maintains ``idle_spells``: the gaps of more than ``hours`` between a station's departures.

    The state holds each station's session windows rather than its trips, and an idle period is the
    gap between two consecutive sessions. Sessions are never evicted, since a late trip may still
    extend one or merge it with the next.
    """

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._hand_over(demand.departures(batch), batch_id)
        self._update_state()

    def _query(self, partial_counts: DataFrame) -> DataStreamWriter:
        # An idle period cannot fit within one hour, so each hour's first and last departure suffice.
        unpivot_expr = (
            "stack(2, earliest, departures, latest, 0L) AS (time, departures)"
        )
        sessions = (
            partial_counts.selectExpr("station_name", unpivot_expr)
            .groupBy("station_name", session_window("time", f"{self.hours} hours"))
            .agg(F.max("time").alias("last"), F.sum("departures").alias("departures"))
            .selectExpr(
                "station_name", "session_window.start AS first", "last", "departures"
            )
        )
        return sessions.writeStream.outputMode("complete").foreachBatch(self._publish)

    def _publish(self, sessions: DataFrame, _: int) -> None:
        """Write the idle periods, measuring ongoing ones up to the latest departure of any station."""
        sessions, metrics = stage_with_metrics(sessions, now=F.max(unix_micros("last")))
        next_session_start = lead("first").over(
            Window.partitionBy("station_name").orderBy("first")
        )
        idle_end_micros = coalesce(unix_micros("resumed"), lit(metrics["now"]))
        idle_micros = idle_end_micros - unix_micros("last")
        idle_periods = (
            sessions.withColumn("resumed", next_session_start)
            .filter(idle_micros > self.hours * _HOUR_MICROS)
            .select(
                "station_name",
                _to_wall_clock("last").alias("idle_from"),
                _to_wall_clock("resumed").alias("idle_until"),
                (idle_micros / _HOUR_MICROS).alias("idle_hours"),
                col("departures").alias("departures_before"),
            )
        )
        self.workspace.write_table("idle_spells", idle_periods)

    def read(self) -> DataFrame:
        return self.workspace.read_table("idle_spells")
