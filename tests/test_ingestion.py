"""Tests for archive extraction, raw file parsing and cleaning, including outputs and reruns.

The corrupt archives and malformed files are synthetic test data.
"""

import csv
import io
import tracemalloc
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.functions.text import split_csv_line
from spokecast.operators.joins import BROADCAST_BYTES_CONF
from spokecast.plans import ingestion
from spokecast.sources import task_files
from spokecast.sources.files import MissingInputError
from spokecast.sources.tables import read_input
from tests.builders import (
    NEW_HEADER,
    OLD_HEADER,
    read_csv_export,
    make_file_lines,
    make_df,
    make_old_format_line,
    read_rows_by_year,
    make_trip,
    collect_sorted,
    write_tables,
    make_zip,
)
from tests.compare import assert_matches_reference


def read_all_files(directory):
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_archives_are_deduplicated_and_extracted_idempotently(spark, tmp_path):
    content = b"h\r\na\r\n\r\n\nb"
    bad_checksum = make_zip(("a.csv", "fine"), ("b.csv", "sound")).replace(
        b"sound", b"found"
    )
    archives = {
        "x/201501-ostrel-tripdata.zip": make_zip(
            ("t.csv", "old"), ("t.csv", content), ("in/u.csv", "")
        ),
        "x/201501-brennow-tripdata.zip": make_zip(("loser.csv", "h")),
        "x/201502_brennow_tripdata.zip": make_zip(
            ("t.csv", ""), ("201502.csv", "\nrow\n")
        ),
        "x/201503-brennow-tripdata.zip": None,
        "x/201503_brennow_tripdata.zip": make_zip(("loser.csv", "h")),
        "x/201504-ostrel-tripdata.zip": bad_checksum,
        "201501-ostrel-tripdata.zip": make_zip(("t.CSV", "h"), ("../escape.csv", "h")),
        "../../201501-ostrel-tripdata.zip": make_zip(("201501.csv", "h")),
        "x/201513-ostrel-tripdata.zip": b"",
        "x/202510-ostrel-tripdata.zip": b"",
        "x/201505-ostrel-tripdata (1).zip": b"",
    }
    data_dir = write_tables(tmp_path, trip_archives=archives.items())
    out_dir = tmp_path / "out"
    results = collect_sorted(
        ingestion.unpack_trip_archives(spark, data_dir, out_dir).drop("archive_month")
    )
    assert results == [
        ("../../201501-ostrel-tripdata.zip", "201501.csv", "extracted", 1, 0),
        ("201501-ostrel-tripdata.zip", None, "no_csv", None, None),
        ("x/201501-brennow-tripdata.zip", None, "superseded", None, None),
        ("x/201501-ostrel-tripdata.zip", "t.csv", "extracted", len(content), 2),
        ("x/201502_brennow_tripdata.zip", "201502.csv", "extracted", 5, 1),
        ("x/201502_brennow_tripdata.zip", "t.csv", "extracted", 0, 0),
        ("x/201503-brennow-tripdata.zip", None, "corrupt", None, None),
        ("x/201503_brennow_tripdata.zip", None, "superseded", None, None),
        ("x/201504-ostrel-tripdata.zip", None, "corrupt", None, None),
    ]
    expected_files = {
        "feed=x/201501__t.csv": content,
        "feed=x/201502__t.csv": b"",
        "feed=x/201502.csv": b"\nrow\n",
        "feed=..%2F../201501.csv": b"h",
    }
    assert read_all_files(out_dir / "landing") == expected_files
    assert len(read_csv_export(out_dir, "corrupt_archives")) == 2

    existing_path = out_dir / "landing/feed=x/201501__t.csv"
    deleted_path = out_dir / "landing/feed=x/201502.csv"
    original_mtime = existing_path.stat().st_mtime_ns
    deleted_path.unlink()
    rerun_df = ingestion.unpack_trip_archives(spark, data_dir, out_dir)
    assert collect_sorted(rerun_df.drop("archive_month")) == results
    assert read_all_files(out_dir / "landing") == expected_files
    assert existing_path.stat().st_mtime_ns == original_mtime


def test_corruption_at_any_byte_does_not_fail_job_or_write_bad_data(spark, tmp_path):
    content = b"header\n" + b"row\n" * 50
    long_name = "t" * 300 + ".csv"
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    variants = [make_zip((long_name, content))]
    for method in compression_methods:
        valid_zip = make_zip(("t.csv", content), compression=method)
        for offset in range(len(valid_zip)):
            variants.append(valid_zip[:offset])
            variants += [
                valid_zip[:offset] + bytes([byte]) + valid_zip[offset + 1 :]
                for byte in (0, 1, 255)
            ]
    archives = [
        (f"{i}/201501-ostrel-tripdata.zip", variant)
        for i, variant in enumerate(variants)
    ]

    data_dir = write_tables(tmp_path, trip_archives=archives)
    results = ingestion.unpack_trip_archives(spark, data_dir, tmp_path).collect()
    assert len(results) == len(archives)
    sizes = [
        (row.byte_count, row.data_lines) for row in results if row.status == "extracted"
    ]
    assert set(sizes) == {(len(content), 50)}
    assert list(read_all_files(tmp_path / "landing").values()) == [content] * len(sizes)


def test_higher_priority_archive_overwrites_files_and_orphans_are_reported(
    spark, tmp_path
):
    archive_dir = tmp_path / "trip_archives"
    archive_dir.mkdir()
    (archive_dir / "201501-brennow-tripdata.zip").write_bytes(
        make_zip(("a.csv", "old"), ("b.csv", ""))
    )
    ingestion.unpack_trip_archives(spark, str(tmp_path), tmp_path)
    (archive_dir / "201501-ostrel-tripdata.zip").write_bytes(make_zip(("a.csv", "new")))
    (archive_dir / "201502-ostrel-tripdata.zip").touch()
    result_df = ingestion.unpack_trip_archives(spark, str(tmp_path), tmp_path)
    assert collect_sorted(result_df, "status") == [
        ("corrupt",),
        ("extracted",),
        ("superseded",),
    ]
    assert (tmp_path / "landing/feed=/201501__a.csv").read_text() == "new"
    assert read_csv_export(tmp_path, "unclaimed_files") == [
        {"landed_as": "feed=/201501__b.csv"}
    ]


def test_archive_on_disk_is_extracted_by_path_in_constant_memory(spark, tmp_path):
    archive_dir = tmp_path / "trip_archives"
    content = b"a line without an end " * 3_000_000
    archive_dir.mkdir()
    (archive_dir / "201501-ostrel-tripdata.zip").write_bytes(
        make_zip(("big.csv", content))
    )
    listing_df = read_input(spark, str(tmp_path), "trip_archives")
    assert "binary" not in dict(listing_df.dtypes).values()

    arrow_table = listing_df.selectExpr(
        "*", "'' AS feed", "'201501' AS archive_month"
    ).toArrow()
    tracemalloc.start()
    try:
        (result,) = task_files.extract_archives(
            arrow_table.to_batches(), tmp_path.as_uri()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (tmp_path / result["landed_as"][0].as_py()).read_bytes() == content
    assert peak_bytes < len(content) / 8


def test_storage_failure_is_not_treated_as_corrupt_archive(tmp_path):
    class FailingReader(pa.BufferReader):
        def read_at(self, *_):
            raise OSError("connection lost")

    with pytest.raises(task_files.StorageError):
        task_files._extract_archive(
            FailingReader(make_zip(("a.csv", ""))), "201501", tmp_path.as_uri(), ""
        )


@given(st.lists(st.text("a\r\n", min_size=1, max_size=4).map(str.encode)))
def test_data_lines_are_counted_across_blocks(blocks):
    content = b"".join(blocks)
    lines = [line for line in content.replace(b"\r\n", b"\n").split(b"\n")[1:] if line]
    sizes = task_files._copy_and_measure(blocks, io.BytesIO())
    assert sizes == {"byte_count": len(content), "data_lines": len(lines)}


def test_zip_files_to_cleaned_trips_end_to_end(spark, tmp_path):
    feed_dir = tmp_path / "my data" / "trip_archives" / "city"
    feed_dir.mkdir(parents=True)
    timestamps = "2024-07-15 08:00:00,2024-07-15 08:10:00"
    members = [
        ("old.csv", f"{OLD_HEADER}\r\n{make_old_format_line()}\r\n"),
        (
            "new.csv",
            f"{NEW_HEADER}\n{timestamps},Mill Pond,Ferry,42.36,-71.09,42.35,-71,member",
        ),
    ]
    (feed_dir / "202407-ostrel-tripdata.zip").write_bytes(make_zip(*members))

    ingestion.unpack_trip_archives(
        spark, str(tmp_path / "my data"), tmp_path / "my out"
    )
    (tmp_path / "trip_files").symlink_to(tmp_path / "my out" / "landing" / "feed=city")
    old_row, new_row = (
        ingestion.clean_trip_files(spark, str(tmp_path)).drop("source_file").collect()
    )
    assert old_row == new_row
    assert (old_row.duration, old_row.user_type) == (600, "member")
    assert old_row.end_station_key == "Ferry_42.35_-71.0"


def test_csv_directory_is_read_cleaned_and_sorted_without_checkpointing_raw_text(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines = pq.read_table(f"{awkward_dir}/trip_csv_lines.parquet").to_pandas()
    (tmp_path / "trip_files").mkdir()
    numbered_lines = []
    for name, group in lines.sort_values("line_no").groupby(
        lines.source_file.str.replace("/", "_")
    ):
        (tmp_path / "trip_files" / name).write_text(
            "".join(f"{line}\n" for line in group.line_text)
        )
        numbered_lines += make_file_lines(name, *group.line_text)
    reference_dir = write_tables(tmp_path / "as_table", trip_csv_lines=numbered_lines)

    df_class = type(spark.range(1))
    checkpointed_columns = set()
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or original_checkpoint(df),
    )
    for job in (
        "read_trip_files",
        "clean_trip_files",
        "sort_trip_files",
        "trip_extra_fields",
    ):
        assert_matches_reference(
            getattr(ingestion, job)(spark, str(tmp_path)), job, reference_dir
        )
    assert "header_line" in checkpointed_columns
    assert "line_text" not in checkpointed_columns


@settings(max_examples=8, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('",a é\\', max_size=5), min_size=1, max_size=5), min_size=30
    ),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = make_df(
        spark, enumerate(buffer.getvalue().splitlines()), "n int, line string"
    )
    assert collect_sorted(lines_df.select("n", split_csv_line("line"))) == list(
        enumerate(records)
    )


def test_cleaning_writes_sorted_trips_and_rerun_overwrites_them(
    spark, awkward_dir, tmp_path
):
    out_dir = tmp_path / "out"
    cleaned_count = ingestion.clean_trip_files(spark, awkward_dir, out_dir).count()
    rows_by_year = read_rows_by_year(out_dir / "cleaned_trips", "start_time")
    start_times = [
        start
        for year, rows in rows_by_year.items()
        for (start,) in rows
        if start.year == year
    ]
    assert (len(start_times), start_times) == (cleaned_count, sorted(start_times))
    assert (
        sum(
            int(row["cleaned_rows"] or 0)
            for row in read_csv_export(out_dir, "cleaning_audit")
        )
        == cleaned_count
    )
    unreadable_files = {
        row["source_file"] for row in read_csv_export(out_dir, "unreadable_files")
    }
    assert unreadable_files == {"blank.csv", "too_wide.csv"}

    rerun_dir = write_tables(
        tmp_path,
        trip_csv_lines=make_file_lines("a.csv", OLD_HEADER, make_old_format_line()),
    )
    assert ingestion.clean_trip_files(spark, rerun_dir, out_dir).count() == 1
    assert len(read_csv_export(out_dir, "cleaning_audit")) == 1
    assert read_csv_export(out_dir, "unreadable_files") == []


def test_cleaning_preserves_unknown_columns_without_affecting_other_columns(
    spark, awkward_dir
):
    cleaned_df = ingestion.clean_trip_files(spark, awkward_dir, keep_extras=True)
    assert_matches_reference(
        cleaned_df.drop("line_no", "extra_fields"), "clean_trip_files", awkward_dir
    )
    extra_names = ("note", "", "note", "start Station name")
    values_by_line = {
        2: (' a,"b" ', None, "007", "Zed"),
        3: ("short", None, None, None),
    }
    assert collect_sorted(
        cleaned_df.where("size(extra_fields) > 0"), "line_no", "extra_fields"
    ) == [
        (
            line_no,
            list(zip(range(11, 15), extra_names, values_by_line[min(line_no, 3)])),
        )
        for line_no in (2, 3, 4)
    ]
    unvalidated_df = ingestion.read_trip_files(spark, awkward_dir, keep_extras=True)
    assert unvalidated_df.where("get(extra_fields, 0).value = 'rejected'").count() == 1


def test_sorted_files_preserve_original_header_and_lines(either_spark, tmp_path):
    long_file_lines = [f'{i},"Dock {i * 37 % 101:03}"' for i in range(600)]
    lines = [
        *make_file_lines("long.csv", "n,start Station name", *long_file_lines),
        *make_file_lines(
            "../short.csv", "", "start_station_name,x", "NA,1", "b", "B,3", "b,2"
        ),
        *make_file_lines("no_station.csv", "a,b", "1,2"),
        *make_file_lines("too_wide.csv", "start_station_name", "1,2"),
    ]
    out_dir = tmp_path / "out"
    ingestion.sort_trip_files(
        either_spark, write_tables(tmp_path, trip_csv_lines=lines), out_dir
    )
    sorted_files = read_all_files(out_dir / "sorted")
    assert {
        name: content.decode().splitlines() for name, content in sorted_files.items()
    } == {
        "long.csv": [
            "n,start Station name",
            *sorted(long_file_lines, key=lambda line: line[-4:]),
        ],
        "..%2Fshort.csv": ["start_station_name,x", "B,3", "b", "b,2", "NA,1"],
    }
    assert {
        tuple(row.values()) for row in read_csv_export(out_dir, "unsorted_files")
    } == {
        ("no_station.csv", "no_station_column"),
        ("too_wide.csv", "unreadable"),
    }


def test_file_sorted_across_partitions_is_concatenated_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    station_names = [f"Dock {i * 37 % 601:03}" for i in range(600)]
    lines = make_file_lines("a.csv", "start_station_name", *station_names)
    ingestion.sort_trip_files(
        session, write_tables(tmp_path, trip_csv_lines=lines), tmp_path
    )
    assert (tmp_path / "sorted" / "a.csv").read_text().splitlines()[1:] == sorted(
        station_names
    )


def test_validation_splits_valid_and_rejected_trips_at_boundary_values(spark, tmp_path):
    cases = [
        (make_trip(duration=0.0), "invalid_duration"),
        (make_trip(duration=86399.0), None),
        (make_trip(duration=86400.0), "invalid_duration"),
        (make_trip(lat=42.2), None),
        (make_trip(lat=42.5, name=None), None),
        (make_trip(lat=42.5001), "invalid_coordinates"),
        (make_trip(lat=None), "invalid_coordinates"),
        (make_trip(start=None, lat=0.0), "missing_time"),
    ]
    rows = [{**row, "ride_id": str(i)} for i, (row, _) in enumerate(cases)]
    rejected_df = ingestion.trip_validation(
        spark, write_tables(tmp_path, trips=rows), tmp_path
    )
    valid_df = spark.read.parquet(str(tmp_path / "valid_trips"))
    combined_df = rejected_df.unionByName(valid_df, allowMissingColumns=True)
    assert collect_sorted(combined_df, "ride_id", "reject_reason") == [
        (str(i), reason) for i, (_, reason) in enumerate(cases)
    ]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="trip_csv_lines"):
        ingestion.clean_trip_files(spark, str(tmp_path))
