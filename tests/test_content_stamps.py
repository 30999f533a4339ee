"""Tests for content-based change detection, which compares file contents and ignores mtimes."""

import os

import pytest

from spokecast.plans.archive_store import refresh_archive_store
from spokecast.sources.listings import (
    COMPARE_CONTENT_CONF,
    list_files,
    with_version_stamps,
)
from spokecast.sources.workspace import Stage, Workspace
from tests.builders import (
    OLD_HEADER,
    make_old_format_line,
    collect_sorted,
    get_file_mtimes,
    make_zip,
)


@pytest.fixture
def thorough(spark):
    session = spark.newSession()
    session.conf.set(COMPARE_CONTENT_CONF, "true")
    return session


def write_with_mtime(path, content, modified):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified, modified))


def test_version_stamps_match_only_for_identical_content(thorough, tmp_path):
    contents = [
        b"",
        b"abcd",
        b"abcdefgh",
        b"efghabcd",
        b"abcdabcd",
        b"efghefgh",
        b"abcdefghi",
    ]
    for index, content in enumerate(contents * 2):
        write_with_mtime(tmp_path / f"{index:02}", content, modified=index)
    stamped_df = with_version_stamps(
        list_files(thorough, str(tmp_path), ""), range_bytes=4
    )
    stamps = [stamp for _, stamp in collect_sorted(stamped_df, "name", "stamp")]
    assert stamps == stamps[: len(contents)] * 2
    assert len(set(stamps)) == len(contents)


def test_stage_rebuilds_on_content_change_but_not_on_mtime_change(thorough, tmp_path):
    input_file = tmp_path / "100% one file"
    table_dir = tmp_path / "table"
    empty_dir = tmp_path / "empty"
    workspace = Workspace(thorough, tmp_path / "out")
    runs = []
    empty_dir.mkdir()

    def count_runs_after_write(path, content, modified):
        def run():
            runs.append(workspace.write_table("made", thorough.range(1)))

        write_with_mtime(path, content, modified)
        workspace.refresh(
            Stage("made", run, [str(input_file), str(table_dir), str(empty_dir)])
        )
        return len(runs)

    assert (
        count_runs_after_write(input_file, b"one", 1)
        == count_runs_after_write(input_file, b"one", 2)
        == 1
    )
    assert count_runs_after_write(input_file, b"two", 2) == 2
    assert (
        count_runs_after_write(table_dir / "year=1/a", b"one", 1)
        == count_runs_after_write(table_dir / "_note", b"", 1)
        == 3
    )
    assert count_runs_after_write(table_dir / "year=1/a", b"two", 1) == 4


def test_archive_store_skips_identical_download_and_detects_content_only_change(
    thorough, tmp_path
):
    def refresh(station, modified):
        content = make_zip(("t.csv", f"{OLD_HEADER}\n{make_old_format_line(station)}"))
        # ZIP files embed their creation time, so reuse the first archive built for each station.
        write_with_mtime(
            tmp_path / "in/202407-ostrel-tripdata.zip",
            zip_cache.setdefault(station, content),
            modified,
        )
        changes_df = refresh_archive_store(thorough, f"{tmp_path}/in", tmp_path)
        return collect_sorted(changes_df, "station_name", "change")

    zip_cache = {}
    assert refresh("Old", 1) == [("Old", "added")]
    mtimes_before = get_file_mtimes(tmp_path / "archive_store")
    assert refresh("Old", 2) == [("Old", "unchanged")]
    assert get_file_mtimes(tmp_path / "archive_store") == mtimes_before
    assert refresh("New", 1) == [("New", "added"), ("Old", "removed")]
    assert len(zip_cache["New"]) == len(zip_cache["Old"])


def test_invalid_compare_content_value_raises(thorough, tmp_path):
    thorough.conf.set(COMPARE_CONTENT_CONF, "yes")
    with pytest.raises(ValueError, match=COMPARE_CONTENT_CONF):
        with_version_stamps(list_files(thorough, str(tmp_path), ""))
