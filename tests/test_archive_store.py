"""Tests that each incremental store refresh matches a full rebuild from the current archives.

The corrupt archives are synthetic test data.
"""

from pathlib import Path

import pytest

from spokecast.functions.calendar import year_period
from spokecast.plans import archive_store
from spokecast.plans.archive_store import open_store, refresh_archive_store
from spokecast.plans.features import stored_features
from spokecast.settings import Bounds
from spokecast.sources import archives, files
from spokecast.sources.tables import read_trips_in_periods
from spokecast.sources.workspace import Workspace
from tests.builders import (
    OLD_HEADER,
    Stopped,
    read_csv_export,
    make_old_format_line,
    stop,
    collect_sorted,
    get_file_mtimes,
    make_zip,
)


def make_trip_csv(*departures):
    lines = (
        make_old_format_line(name, f"{year}-07-15 08:00:00")
        for name, year in departures
    )
    return "\n".join([OLD_HEADER, *lines, make_old_format_line("Rejected", lat="0")])


@pytest.fixture
def downloads(tmp_path):
    return tmp_path / "my downloads"


@pytest.fixture
def land(downloads):
    def write_archive(path_prefix, *departures, content=None):
        archive_path = downloads / f"{path_prefix}-tripdata.zip"
        archive_path.parent.mkdir(parents=True, exist_ok=True)
        archive_path.write_bytes(
            make_zip(("t.csv", make_trip_csv(*departures))) if departures else content
        )
        return archive_path

    return write_archive


@pytest.fixture
def refresh(spark, downloads, tmp_path):
    def run_refresh(**options):
        changes_df = refresh_archive_store(spark, str(downloads), tmp_path, **options)
        return {
            (name, date.year): tuple(rest) for name, date, *rest in changes_df.collect()
        }

    return run_refresh


def test_refresh_applies_added_overwritten_and_removed_archives(
    spark, tmp_path, downloads, land, refresh, monkeypatch
):
    land("a/201507-brennow", ("Stays", 2015), (" Stays ", 2015), ("NULL", 2015))
    land("a/201707-brennow", ("Superseded", 2017), ("Late", 2016))
    land("b/201707-brennow", ("Late", 2016))
    land("a/201807-brennow", ("Spoiled", 2018))
    land("a/201907-ostrel", ("Old", 2019))
    removed_archive = land("202007-ostrel", ("Removed", 2020))
    initial_changes = refresh()
    assert {change for *_, change in initial_changes.values()} == {"added"}
    before = open_store(Workspace(spark, tmp_path))

    members = [
        (name, make_trip_csv(("Better", 2017))) for name in ("t.csv", "201707__t.csv")
    ]
    land("a/201707-ostrel", content=make_zip(*members, ("wide.csv", "a\n1,2")))
    land("a/201807-ostrel", content=b"")
    land("a/201907-ostrel", ("New", 2019))
    land("a/201907-brennow", ("Loser", 2019))
    removed_archive.unlink()
    extracted_months = []
    original_extract = archives.extract_members
    monkeypatch.setattr(
        archives,
        "extract_members",
        lambda df, dest: extracted_months.extend(collect_sorted(df, "archive_month"))
        or original_extract(df, dest),
    )
    assert refresh() == {
        ("Stays", 2015): (2, 2, "unchanged"),
        ("Late", 2016): (2, 1, "changed"),
        ("Superseded", 2017): (1, 0, "removed"),
        ("Better", 2017): (0, 2, "added"),
        ("Spoiled", 2018): (1, 0, "removed"),
        ("Old", 2019): (1, 0, "removed"),
        ("New", 2019): (0, 1, "added"),
        ("Removed", 2020): (1, 0, "removed"),
    }
    assert extracted_months == [("201707",), ("201807",), ("201907",)]
    assert read_csv_export(before.root, "corrupt_archives") == [
        {"archive_path": "a/201807-ostrel-tripdata.zip"}
    ]
    assert read_csv_export(before.root, "unreadable_files") == [
        {"source_file": "a/201707-ostrel-tripdata.zip/wide.csv"}
    ]

    after = open_store(Workspace(spark, tmp_path))
    refresh_archive_store(spark, str(downloads), tmp_path / "afresh")
    rebuilt = open_store(Workspace(spark, tmp_path / "afresh"))
    for table in ("trips", "station_days", "files", "archives"):
        assert collect_sorted(after.read(table)) == collect_sorted(rebuilt.read(table))
        old_partitions, new_partitions = before.year_folders(table), after.year_folders(
            table
        )
        assert [
            year
            for year in new_partitions
            if new_partitions[year] == old_partitions.get(year)
        ] == [2015]
    assert set(before.year_folders("trips").values()) - set(after.unused_folders()) == {
        after.year_folders("trips")[2015]
    }
    assert {
        Path(file).parent.name for file in after.read("trips", [2016]).inputFiles()
    } == {"year=2016"}

    mtimes = get_file_mtimes(Path(after.root))
    assert {change for *_, change in refresh().values()} == {"unchanged"}
    assert get_file_mtimes(Path(after.root)) == mtimes


def test_interrupted_refresh_is_atomic_even_if_its_archives_are_removed(
    spark, tmp_path, land, refresh, monkeypatch
):
    land("201507-brennow", ("Kept", 2015))
    refresh()
    transient_archive = land("201507-ostrel", ("Passing", 2015))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "commit_text", stop)
        refresh()
    trips_df = open_store(Workspace(spark, tmp_path)).read("trips")
    assert collect_sorted(trips_df, "start_station_name") == [("Kept",)]

    transient_archive.unlink()
    land("201508-ostrel", ("Kept", 2015))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(archive_store, "_report_faults", stop)
        refresh()
    assert refresh() == {("Kept", 2015): (2, 2, "unchanged")}


def test_refresh_handles_empty_store_and_service_area_change(downloads, land, refresh):
    downloads.mkdir()
    assert refresh() == {}
    land("201507-ostrel", ("Dock", 2015))
    assert refresh() == {("Dock", 2015): (0, 1, "added")}
    assert refresh(area=Bounds(10, 11, 10, 11)) == {("Dock", 2015): (1, 0, "removed")}


def test_downstream_jobs_read_refreshed_store(spark, tmp_path, land, refresh):
    for name in ("First", "Second"):
        land("202307-ostrel", (name, 2023), ("Earlier", 2022))
        refresh()
        features_df = stored_features(
            Workspace(spark, tmp_path), str(tmp_path), with_places=False
        )
        assert collect_sorted(features_df, "station_name") == [("Earlier",), (name,)]
    (file,) = read_trips_in_periods(
        spark, str(tmp_path), year_period(2023)
    ).inputFiles()
    assert "/year=2023/" in file
