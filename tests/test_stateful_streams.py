"""Hourly windows close and idle periods update at exact boundaries, including across restarts."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring

from spokecast.sources.fingerprints import ChangedInputError
from spokecast.sources.workspace import Workspace
from spokecast.streaming import backfills, feeds
from spokecast.streaming.stateful import (
    NO_DATA_BATCHES_CONF,
    ClosedHoursSink,
    IdlePeriodsSink,
)
from tests.builders import (
    make_df,
    stop,
    make_trip,
    collect_sorted,
    write_tables,
    get_file_mtimes,
)
from tests.compare import assert_matches_reference


def at(day_time):
    """Return a datetime in March 2024, when the DST transition skips 02:00 to 03:00 on the 10th."""
    return dt.datetime.fromisoformat(f"2024-03-{day_time}")


def wave(name, *start_times):
    return [
        make_trip(start=at(time), source_file=f"{name}{i}.csv")
        for i, time in enumerate(start_times)
    ]


def fail_after_batch(sink, failing_batch_id):
    original_write = sink.write

    def write_then_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise RuntimeError("stopped before the stream noted the batch")

    sink.write = write_then_fail
    return sink


def test_publishes_each_hour_once_and_quarantines_late_trips(spark, tmp_path):
    trips = [
        *wave("2001", "10 01:10", "10 02:30", "11 02:59:59.999999"),
        *wave("2002", "10 00:05", "10 01:20", "10 02:59:59.999999", "11 03:00"),
        *wave("2003", "10 02:00", "10 03:00"),
        make_trip(None, at("30 00:00"), source_file="2001.csv"),
    ]
    data_dir = write_tables(tmp_path, trips=trips)
    stream_dir = tmp_path / "streams" / "closed_hours"

    # Fail the first file group after its counts reach the state store, but before any window closes.
    interrupted_session = spark.newSession()
    interrupted_session.conf.set(NO_DATA_BATCHES_CONF, "false")
    interrupted_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    sink = ClosedHoursSink(Workspace(interrupted_session, stream_dir))
    sink._update_state = lambda: stop(ClosedHoursSink._update_state(sink))
    with pytest.raises(StreamingQueryException, match="Stopped"):
        feeds.backfill_by_group(data_dir, sink, substring("source_file", 1, 4))
    assert sink.closed_hours().isEmpty()

    hours_df = backfills.stream_closed_hours(spark, data_dir, tmp_path)
    assert collect_sorted(hours_df.drop("station_name")) == [
        (at("10 00:00"), 0, 1, "missed"),
        (at("10 01:00"), 1, 1, "published"),
        (at("10 02:00"), 2, 1, "published"),
        (at("10 03:00"), 1, 0, "open"),
        (at("11 02:00"), 1, 0, "open"),
        (at("11 03:00"), 1, 0, "open"),
    ]
    assert collect_sorted(sink.late_departures(), "source_file") == [
        (name,) for name in ("20020.csv", "20021.csv", "20030.csv")
    ]

    published_mtimes = get_file_mtimes(stream_dir / "closed_hours", "year=*/*")
    write_tables(tmp_path, trips=[*trips, *wave("2004", "20 00:00")])
    assert_matches_reference(
        backfills.stream_closed_hours(spark, data_dir, tmp_path),
        "stream_closed_hours",
        data_dir,
    )
    assert (
        get_file_mtimes(stream_dir / "closed_hours", "year=*/*").items()
        > published_mtimes.items()
    )
    assert collect_sorted(sink.open_hours(), "hour_start") == [(at("20 00:00"),)]

    write_tables(tmp_path, trips=[*trips, *wave("2004", "20 00:00", "21 00:00")])
    with pytest.raises(ChangedInputError, match="waves"):
        backfills.stream_closed_hours(spark, data_dir, tmp_path)
    with pytest.raises(ChangedInputError, match="other hours"):
        backfills.stream_closed_hours(spark, data_dir, tmp_path, grace_hours=48)


def test_initial_watermark_does_not_drop_pre_epoch_events(spark, tmp_path):
    sink = ClosedHoursSink(Workspace(spark, tmp_path))
    sink.write(
        make_df(
            spark,
            [make_trip(start=f"1969-12-{day} 08:30") for day in (10, 20)],
            "trips",
        ),
        0,
    )
    assert collect_sorted(sink.read(), "status", "on_time_count") == [
        ("open", 1),
        ("published", 1),
    ]


def test_late_trips_shorten_split_and_remove_idle_periods(spark, tmp_path):
    def process_batch(batch_id, *departures):
        """Write the batch with a new sink to simulate a restart, and return the idle periods."""
        sink = IdlePeriodsSink(Workspace(spark, tmp_path))
        trips = [make_trip(name, at(time)) for name, time in departures]
        sink.write(make_df(spark, trips, "trips"), batch_id)
        return collect_sorted(sink.read())

    approx_24_hours = pytest.approx(24, abs=1e-9)
    first_batch = [
        ("A", "09 02:30"),
        ("A", "10 02:30"),
        ("A", "10 02:30"),
        ("A", "11 02:30:00.000001"),
    ]
    assert process_batch(0, *first_batch, ("B", "10 02:30:00.000001")) == [
        ("A", at("10 02:30"), at("11 02:30:00.000001"), approx_24_hours, 3)
    ]
    assert process_batch(1, ("A", "11 02:30"), ("A", "20 02:30:00.000001")) == [
        ("A", at("11 02:30:00.000001"), at("20 02:30:00.000001"), 9 * 24, 5),
        ("B", at("10 02:30:00.000001"), None, 10 * 24, 1),
    ]
    for old_file in tmp_path.glob("partial_counts/*/part-*"):
        old_file.write_text("spoiled for the test, so that opening it would fail")
    assert process_batch(2, ("A", "15 02:30:00.000001"), ("A", "01 02:30"))[:3] == [
        ("A", at("01 02:30"), at("09 02:30"), 8 * 24, 1),
        ("A", at("11 02:30:00.000001"), at("15 02:30:00.000001"), 4 * 24, 5),
        ("A", at("15 02:30:00.000001"), at("20 02:30:00.000001"), 5 * 24, 1),
    ]


def test_idle_periods_batch_replay_is_idempotent(spark, awkward_dir, tmp_path):
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        feeds.backfill(
            awkward_dir, fail_after_batch(IdlePeriodsSink(workspace), 1), batches=3
        )
    resumed_df = feeds.backfill(awkward_dir, IdlePeriodsSink(workspace), batches=3)
    assert_matches_reference(resumed_df, "stream_station_idle_spells", awkward_dir)


def test_empty_input_produces_no_hours_or_idle_periods(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips=[])
    assert backfills.stream_closed_hours(spark, data_dir).collect() == []
    assert backfills.stream_station_idle_spells(spark, data_dir).collect() == []
