"""Streams neither lose nor double rows when they are stopped part-way through a batch."""

import datetime as dt
from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokecast.catalog import get_jobs
from spokecast.session import run_concurrently
from spokecast.sources import files
from spokecast.sources.fingerprints import ChangedInputError
from spokecast.sources.tables import read_input
from spokecast.sources.workspace import Workspace
from spokecast.streaming import backfills, feeds, sinks
from tests.builders import (
    OLD_HEADER,
    make_arrow_table,
    read_csv_export,
    make_file_lines,
    make_df,
    make_old_format_line,
    make_trip,
    collect_sorted,
    write_tables,
)
from tests.compare import assert_matches_reference


def test_a_replayed_batch_changes_nothing(spark, awkward_dir, tmp_path):
    forecasts = read_input(spark, awkward_dir, "station_forecasts")
    streams = {
        "stream_clean_trip_files": sinks.CleanedTrips,
        "stream_daily_departures": sinks.DailyDepartures,
        "stream_hourly_departures": sinks.HourlyDepartures,
        "stream_station_registry": sinks.StationRegistry,
        "stream_weather_upsert": sinks.StationWeather,
        "stream_forecast_monitor": partial(sinks.ForecastMonitor, forecasts=forecasts),
    }

    def stop_and_resume(name):
        workspace = Workspace(spark, tmp_path / name)
        sink = streams[name](workspace)
        write = sink.write

        def write_then_stop(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the stream noted the batch")

        sink.write = write_then_stop
        with pytest.raises(StreamingQueryException, match="stopped before"):
            feeds.backfill(awkward_dir, sink, batches=3)
        resumed = feeds.backfill(awkward_dir, streams[name](workspace), batches=3)
        assert_matches_reference(resumed, name, awkward_dir)

    run_concurrently(spark, *(partial(stop_and_resume, name) for name in streams))
    weather = tmp_path / "stream_weather_upsert"
    assert (
        sum(
            len(read_csv_export(weather, f"unusable_payloads/{batch}"))
            for batch in range(3)
        )
        == 9
    )


def test_a_rerun_takes_the_files_that_joined_a_single_one(spark, awkward_dir, tmp_path):
    (tmp_path / "station_forecasts.parquet").symlink_to(
        f"{awkward_dir}/station_forecasts.parquet"
    )
    streams = [job for name, job in get_jobs().items() if name.startswith("stream_")]
    # Closed hours depend on the order of arrival, which this test scrambles.
    streams.remove(backfills.stream_closed_hours)

    def land(third):
        """Add a file with every third delivery to each table."""
        for name in ("trips", "trip_csv_lines", "weather_payloads"):
            rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
            folder = tmp_path / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            chosen = pc.is_in(rows[0], rows[0].unique()[third::3])
            pq.write_table(rows.filter(chosen), folder / f"{third}.parquet")

    def run_all():
        return run_concurrently(
            spark, *(partial(job, spark, str(tmp_path), tmp_path) for job in streams)
        )

    land(0)
    run_all()
    land(1)
    land(2)
    for job, result in zip(streams, run_all(), strict=True):
        assert_matches_reference(result, job.__name__, awkward_dir)


def test_deliveries_in_one_file_give_several_batches(spark, tmp_path):
    names = ("202401.csv", "202402.csv", "202405.csv")
    lines = [
        line
        for name in names
        for line in make_file_lines(name, OLD_HEADER, make_old_format_line())
    ]
    backfills.stream_clean_trip_files(
        spark, write_tables(tmp_path, trip_csv_lines=lines), tmp_path
    )
    stored = spark.read.parquet(str(tmp_path / "streams/cleaned_trips/cleaned_trips"))
    assert [batch for _, batch in collect_sorted(stored, "source_file", "batch")] == [
        0,
        0,
        1,
    ]
    assert all("/year=2024/" in file for file in stored.inputFiles())


@pytest.mark.parametrize(("lines_per_file", "micro_batches"), [(2, 2), (3, 1)])
def test_lines_are_streamed_by_files_unless_that_cuts_a_delivery(
    spark, tmp_path, lines_per_file, micro_batches
):
    lines = [
        line
        for n in range(3)
        for line in make_file_lines(f"{n}.csv", OLD_HEADER, make_old_format_line())
    ]
    (table := tmp_path / "trip_csv_lines.parquet").mkdir()
    for first in range(0, len(lines), lines_per_file):
        part = make_arrow_table(lines[first : first + lines_per_file], "trip_csv_lines")
        pq.write_table(part, table / f"{first}.parquet")
    assert (
        backfills.stream_clean_trip_files(spark, str(tmp_path), tmp_path).count() == 3
    )
    offsets = tmp_path.glob("streams/cleaned_trips/_progress/offsets/[0-9]")
    assert len(list(offsets)) == micro_batches


def test_a_monitor_refuses_other_forecasts_than_it_started_with(spark, tmp_path):
    forecasts = [
        ("m", name, dt.date(2024, 7, 15), 10.0) for name in ("Mill Pond", "Other")
    ]
    workspace = Workspace(spark, tmp_path)
    sinks.ForecastMonitor(workspace, make_df(spark, forecasts[:1], "station_forecasts"))
    sinks.ForecastMonitor(
        workspace, make_df(spark, forecasts[:1] * 2, "station_forecasts")
    )
    with pytest.raises(ChangedInputError, match="other forecasts"):
        sinks.ForecastMonitor(workspace, make_df(spark, forecasts, "station_forecasts"))


def test_a_late_row_rewrites_only_its_month_and_opens_no_old_batch(spark, tmp_path):
    sink = sinks.DailyDepartures(Workspace(spark, tmp_path))
    for month in range(3):
        sink.write(
            make_df(spark, [make_trip(start=f"2024-0{month + 1}-01 08:00")], "trips"),
            month,
        )
    for old in (
        *tmp_path.glob("*/_commits/[01]"),
        *tmp_path.glob("*/version=[02]/*/part-*"),
    ):
        old.write_text("spoiled for the test, so that opening it would fail")
    sink.write(make_df(spark, [make_trip(start="2024-02-01 09:00")], "trips"), 3)
    (rewritten,) = tmp_path.glob("station_days/version=3/part=*")
    assert collect_sorted(spark.read.parquet(str(rewritten)), "departure_count") == [
        (2,)
    ]
    assert (rewritten.name, sink.days.next_version()) == ("part=202402", 4)


def test_the_registry_recovers_from_a_stop_between_its_tables(
    spark, tmp_path, monkeypatch
):
    registry = sinks.StationRegistry(Workspace(spark, tmp_path))
    registry.write(make_df(spark, [make_trip(start_station_id="new")], "trips"), 0)
    late = [
        make_trip(start="2019-01-01 08:00", start_station_id="old"),
        make_trip(),
        make_trip("Other"),
    ]
    commit = files.commit_text

    def commit_all_but_the_stations(session, path, text):
        if "/station_registry/" in path:
            raise OSError("stopped")
        commit(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "commit_text", commit_all_but_the_stations)
        registry.write(make_df(spark, late, "trips"), 1)
    registry.write(make_df(spark, late, "trips"), 1)

    station = registry.read().filter("station_name = 'Mill Pond'").first()
    assert (station.departure_count, station.active_days) == (3, 2)
    assert (station.first_seen.year, station.latest_station_id) == (2019, "new")
    assert collect_sorted(registry.queue()) == [("Mill Pond",), ("Other",)]


def test_a_table_of_many_files_is_streamed_in_place_and_followed(spark, tmp_path):
    table = tmp_path / "trips.parquet"
    table.mkdir()

    def count_after_adding(*names):
        for name in names:
            pq.write_table(
                make_arrow_table([make_trip()], "trips"), table / f"{name}.parquet"
            )
        counts = backfills.stream_daily_departures(spark, str(tmp_path), tmp_path)
        return counts.first().departure_count

    assert count_after_adding("a", "b", "c") == 3
    stream = tmp_path / "streams" / "daily_departures"
    assert len(list(stream.glob("station_days/version=*"))) == 2
    assert count_after_adding("d") == 4
    with pytest.raises(ChangedInputError, match="a.parquet has changed"):
        count_after_adding("a")


def test_csv_files_are_cleaned_as_they_land(spark, tmp_path):
    landing = tmp_path / "trip_files"
    landing.mkdir()
    (landing / "a.csv").write_text(
        "\n".join(
            [OLD_HEADER, *[make_old_format_line()] * 2, make_old_format_line(lat="0")]
        )
    )
    (landing / "header_only.csv").write_text(OLD_HEADER)
    assert (
        backfills.stream_clean_trip_files(spark, str(tmp_path), tmp_path).count() == 2
    )

    (landing / "b.csv").write_text(f"{OLD_HEADER}\n{make_old_format_line()},")
    out = tmp_path / "streams" / "cleaned_trips"
    sink = sinks.CleanedTrips(Workspace(spark, out))
    feeds.run_available_now(feeds.stream_csv_files(str(landing), sink))

    assert collect_sorted(sink.read(), "source_file") == [("a.csv",), ("a.csv",)]
    audit = sink.workspace.read_batches("cleaning_audit")
    assert collect_sorted(audit, "status", "total_removed") == [
        ("read", 0),
        ("read", 1),
        ("unreadable", None),
    ]
    assert read_csv_export(out, "unreadable_files/2") == [{"source_file": "b.csv"}]


def test_feeds_may_land_equally_named_files_with_quoted_line_breaks(spark, tmp_path):
    data_dir = tmp_path / "my données"
    name = "Mill\nPond"
    for feed in ("feed=a b", "feed=é"):
        (folder := data_dir / "landing" / feed).mkdir(parents=True)
        (folder / "t.csv").write_text(
            "\n".join([OLD_HEADER, make_old_format_line(f'"{name}"')])
        )
    trips = backfills.stream_clean_trip_files(spark, str(data_dir))
    assert collect_sorted(trips, "source_file", "start_station_name") == [
        ("feed=a b/t.csv", name),
        ("feed=é/t.csv", name),
    ]
