"""Tests that the CSV reader returns the same records as Python's ``csv`` module at any split size.

The malformed files are synthetic.
"""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.plans import ingestion
from spokecast.sources import csv_files, csv_ranges
from spokecast.sources.csv_files import read_csv_folder
from tests.builders import (
    OLD_HEADER,
    read_csv_export,
    make_file_lines,
    make_old_format_line,
    collect_sorted,
)


def parse_with_stdlib_csv(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def generate_random_csv(rng):
    """Generate valid CSV records with mixed quoting and line endings, plus some with stray quotes."""
    buffer = io.StringIO(newline="")
    for _ in range(rng.randrange(1, 12)):
        row = ["".join(rng.choices('"",,a é\U0001f6b2\n\r', k=n)) for n in (0, 3, 9)]
        rng.shuffle(row)
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerow(row[: rng.randrange(4)])
        buffer.write(rng.choice(["", "", "\n", '5" pipe,"a"b"c\r', 'x""",""\n']))
    return buffer.getvalue() + rng.choice(["", "last", '"open\nend"'])


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('",a\r\n', max_size=30))
def test_record_boundaries_match_stdlib_csv(text):
    starts, stops, _, ends_in_quotes = csv_ranges._DelimiterIndex(text.encode()).lines(
        False, ends_line=True
    )
    rows = [
        (parse_with_stdlib_csv(text[start:stop]) or [[]])
        for start, stop in zip(starts, stops)
    ]
    assert rows == [[row] for row in parse_with_stdlib_csv(text)]
    assert ends_in_quotes == (parse_with_stdlib_csv(text + "\nz")[-1] != ["z"])


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 64, csv_files.SPLIT_BYTES])
def test_records_and_numbering_are_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    rng, expected = random.Random(0), []
    for file_no in range(10, 40):
        text = generate_random_csv(rng)
        (tmp_path / f"{file_no}.csv").write_bytes(
            text.encode(rng.choice(["utf-8", "utf-8-sig"]))
        )
        record_numbers = iter(range(len(text)))
        for line_no, row in enumerate(parse_with_stdlib_csv(text), start=1):
            expected.append(
                (f"{file_no}.csv", line_no, row, next(record_numbers) if row else None)
            )
    actual = collect_sorted(
        read_csv_folder(spark, str(tmp_path), split_bytes=split_bytes)
    )
    assert [
        (name, line_no, (parse_with_stdlib_csv(text) or [[]])[0], record_no)
        for name, line_no, text, record_no, _ in actual
    ] == expected


def test_read_is_unaffected_by_later_config_changes(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 20_000)]
    (tmp_path / "a+b c%20.csv").write_text("\n".join(lines))
    for ignored_path in ("notes.txt", "nested/deep.csv", ".unfinished.csv"):
        (tmp_path / ignored_path).parent.mkdir(exist_ok=True)
        (tmp_path / ignored_path).write_text("not to be read")
    session = spark.newSession()
    lines_df = read_csv_folder(session, str(tmp_path), split_bytes=3000)
    assert session.conf.getAll == spark.newSession().conf.getAll
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert collect_sorted(lines_df.drop("record_no")) == [
        (*line, line[1] == 1) for line in make_file_lines("a+b c%20.csv", *lines)
    ]

    (tmp_path / "a+b c%20.csv").write_text("shorter")
    with pytest.raises(Exception, match="has changed since it was listed"):
        lines_df.count()


def test_preserves_multiline_fields_and_reports_malformed_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 500)
    names = [
        "\nMill\n\nPond\r\n",
        f"looks like a row\n{make_old_format_line()}",
        'a "quoted",\nname',
    ]
    records = [
        make_old_format_line('"' + name.replace('"', '""') + '"') for name in names
    ]
    contents = {
        "sound.csv": "\r\n".join(
            ["", OLD_HEADER, records[0], "", *records[1:]]
        ).encode(),
        "unclosed.csv": f'{OLD_HEADER}\n{make_old_format_line()}\n600,"2024\n'.encode(),
        "runaway.csv": f'{OLD_HEADER}\n600,"{make_old_format_line() * 9}"\n'.encode(),
        "latin.csv": f"{OLD_HEADER}\n{make_old_format_line('Café')}".encode("latin-1"),
        "empty.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    trips_df = ingestion.read_trip_records(
        spark, str(tmp_path), tmp_path / "out", split_bytes=50
    )
    assert collect_sorted(trips_df, "record_no", "start_station_name") == list(
        enumerate(names, start=1)
    )
    unreadable_files = {
        row["source_file"]
        for row in read_csv_export(tmp_path / "out", "unreadable_files")
    }
    assert unreadable_files == set(contents) - {"sound.csv"}


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_csv_folder(spark, str(tmp_path)).collect() == []
