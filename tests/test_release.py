"""Tests for dataset releases: year partitioning, incremental rebuilds and manifest validation."""

import re
import shutil

import pytest

from spokecast.models.matrix import LABEL_COLUMN
from spokecast.plans import release
from spokecast.plans.release import (
    TABLE_SORT_KEYS,
    InconsistentReleaseError,
    dataset_release,
)
from spokecast.plans.training import Experiment
from spokecast.settings import SERVICE_AREA
from spokecast.sources import workspace as workspaces
from spokecast.sources.workspace import Workspace
from tests.builders import (
    Stopped,
    read_csv_export,
    payload,
    place,
    get_executed_plan,
    read_rows_by_year,
    make_trip,
    collect_sorted,
    write_tables,
    get_file_mtimes,
)
from tests.compare import assert_matches_reference


@pytest.fixture(scope="module")
def folder(spark, awkward_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("it's published")
    dataset_release(spark, awkward_dir, out_dir)
    return out_dir / "release"


@pytest.fixture(scope="module")
def valid_dir(spark, awkward_dir, folder, tmp_path_factory):
    """Return an input directory with the raw trips replaced by the released trips."""
    input_dir = tmp_path_factory.mktemp("valid")
    trips_df = Workspace(spark, folder).read_table("trips")
    trips_df.drop("year").write.parquet(f"{input_dir}/trips.parquet")
    for table in ("weather_payloads.parquet", "pois.parquet"):
        (input_dir / table).symlink_to(f"{awkward_dir}/{table}")
    return str(input_dir)


def test_release_tables_match_reference_and_are_sorted(spark, folder, valid_dir):
    job_by_table = {"daily": "daily_departures", "hourly": "hourly_departures"}
    for table, job in (job_by_table | {"features": "demand_features_poi"}).items():
        assert_matches_reference(
            Workspace(spark, folder).read_table(table), job, valid_dir
        )
    manifest_entries = {
        (row["table_name"], row["year"]): row
        for row in read_csv_export(folder, "manifest")
    }
    for table, sort_keys in TABLE_SORT_KEYS.items():
        for year, rows in read_rows_by_year(folder / table, *sort_keys).items():
            assert rows == sorted(rows)
            assert manifest_entries.pop((table, str(year)))["row_count"] == str(
                len(rows)
            )
    assert manifest_entries == {}


def test_reading_test_split_prunes_other_year_partitions(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    test_df = Experiment.prepare(Workspace(session, folder).read_table("features")).test
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2024",
        get_executed_plan(test_df.select(LABEL_COLUMN)),
    )


def test_station_days_join_weather_without_shuffle(
    spark, awkward_dir, folder, valid_dir
):
    joined_df = release.load_days_with_weather(
        Workspace(spark, folder), awkward_dir, SERVICE_AREA
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert "Exchange" not in get_executed_plan(joined_df)
    calendar_columns = (
        "year",
        "month",
        "day",
        "day_of_week",
        "day_name",
        "is_weekend",
        "season",
    )
    assert_matches_reference(
        joined_df.drop(*calendar_columns), "station_days_weather", valid_dir
    )
    assert spark.catalog.listTables(pattern="spokecast*") == []


def test_rerun_rebuilds_only_outputs_downstream_of_changed_input(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "in"
    release_dir = tmp_path / "release"
    outputs = [
        *TABLE_SORT_KEYS,
        "work/days",
        "work/weather",
        "work/station_surroundings",
    ]

    def rerun(**tables):
        """Run the release and return the rebuilt outputs and the manifest's feature statistics."""
        mtimes_before = {name: get_file_mtimes(release_dir / name) for name in outputs}
        manifest_df = dataset_release(spark, write_tables(data_dir, **tables), tmp_path)
        rebuilt = {
            name
            for name in outputs
            if get_file_mtimes(release_dir / name) != mtimes_before[name]
        }
        return (
            rebuilt,
            collect_sorted(manifest_df.filter("table_name = 'features'"))[-1][-3:],
        )

    initial_outputs = set(outputs) - {"work/weather"}
    assert rerun(trips=[make_trip(), make_trip(start="2019-01-01")], pois=[]) == (
        initial_outputs,
        (1, 0, 0),
    )
    initial_mtimes = get_file_mtimes(release_dir)
    assert rerun() == (set(), (1, 0, 0))
    assert get_file_mtimes(release_dir) == initial_mtimes

    payloads = [payload(1, ["2024-07-15"], temperature_2m_mean=[25])]
    assert rerun(weather_payloads=payloads) == ({"features", "work/weather"}, (1, 1, 0))
    shops = [place(1, 42.36, -71.09, shop="books")]
    assert rerun(pois=shops) == ({"features", "work/station_surroundings"}, (1, 1, 1))

    original_write = workspaces.in_year_folders

    def fail_on_hourly_write(df, order, drop):
        if "hour" in order:
            raise Stopped
        return original_write(df, order, drop)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(workspaces, "in_year_folders", fail_on_hourly_write)
        rerun(trips=[make_trip(), make_trip()])
    assert not (release_dir / "manifest.csv").exists()
    assert list(read_rows_by_year(release_dir / "hourly", "hour")) == [2019, 2024]
    assert rerun() == ({"hourly"}, (2, 1, 1))
    assert {row["year"] for row in read_csv_export(release_dir, "manifest")} == {"2024"}


def test_late_arriving_trip_rewrites_only_its_partition_and_matches_full_rebuild(
    spark, tmp_path
):
    release_dir = tmp_path / "release"

    def run_and_get_rewritten_partitions(trips):
        mtimes_before = get_file_mtimes(release_dir, "[!_]*/year=*/part-*")
        dataset_release(
            spark, write_tables(tmp_path / "in", trips=trips, pois=[]), tmp_path
        )
        changed_files = (
            mtimes_before.items()
            ^ get_file_mtimes(release_dir, "[!_]*/year=*/part-*").items()
        )
        return {
            path.parent.relative_to(release_dir).as_posix() for path, _ in changed_files
        }

    trips = [make_trip(start=f"{year}-07-15") for year in (2023, 2024, 2025)]
    trips.append(make_trip(None, "2022-07-15"))
    assert len(run_and_get_rewritten_partitions(trips)) == 3 * len(TABLE_SORT_KEYS) + 1

    manifest_mtimes = get_file_mtimes(release_dir / "manifest.csv")
    assert (
        run_and_get_rewritten_partitions([*reversed(trips), make_trip(lat=0.0)])
        == set()
    )
    assert get_file_mtimes(release_dir / "manifest.csv") == manifest_mtimes

    late_trip = make_trip(start="2024-12-31")
    assert run_and_get_rewritten_partitions([*trips, late_trip]) == {
        f"{table}/year=2024" for table in TABLE_SORT_KEYS
    }
    dataset_release(spark, str(tmp_path / "in"), tmp_path / "afresh")
    incremental = Workspace(spark, release_dir)
    full_rebuild = Workspace(spark, tmp_path / "afresh" / "release")
    for table in TABLE_SORT_KEYS:
        assert collect_sorted(incremental.read_table(table)) == collect_sorted(
            full_rebuild.read_table(table)
        )
    assert read_csv_export(incremental.root, "manifest") == read_csv_export(
        full_rebuild.root, "manifest"
    )


def test_inconsistent_tables_raise_until_rebuilt(spark, tmp_path):
    trips = [make_trip(), make_trip(start="2023-01-01"), make_trip(None, "2022-01-01")]
    data_dir = write_tables(tmp_path, trips=trips, pois=[])
    manifest = collect_sorted(dataset_release(spark, data_dir, tmp_path))
    shutil.rmtree(tmp_path / "release" / "daily" / "year=2023")
    with pytest.raises(
        InconsistentReleaseError, match="on 2023: features has 1 departures"
    ):
        dataset_release(spark, data_dir, tmp_path)
    assert not (tmp_path / "release" / "manifest.csv").exists()
    assert (
        collect_sorted(dataset_release(spark, data_dir, tmp_path, rebuild=True))
        == manifest
    )


def test_no_valid_trips_produces_empty_tables_with_full_schema(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips=[make_trip(lat=0.0)], weather_payloads=[], pois=[]
    )
    assert dataset_release(spark, data_dir, tmp_path).collect() == []
    features_df = Workspace(spark, tmp_path / "release").read_table("features")
    assert (features_df.count(), len(features_df.columns)) == (0, 37)
