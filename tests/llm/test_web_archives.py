"""Tests for WACZ package round trips and byte-range reads, including third-party packages.

The pages and corrupt archives are synthetic test data.
"""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spokecast.llm import queries, zip_ranges
from spokecast.llm.web_archives import (
    PackagingConfig,
    list_packages,
    read_packages,
    write_packages,
)
from spokecast.sources.files import MissingInputError
from tests.builders import make_df, collect_sorted
from tests.compare import assert_matches_reference
from tests.llm.corpus import sort_rows, with_conflicting_columns

MEMBERS = {
    "empty": b"",
    "süd/stored": b"PK\x05\x06" * 50,
    "deflated": b"line\n" * 900_000,
}


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def records(spark, package_dir, **options):
    return read_packages(list_packages(spark, str(package_dir)), **options)


def make_zip(members, deflated_names, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data in members.items():
            archive.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated_names else None
            )
    return buffer.getvalue()


def read_zip_members(content):
    file = pa.BufferReader(content)
    members = zip_ranges.read_central_directory(file)
    return {
        member.name: b"".join(zip_ranges.read_member(file, member))
        for member in members
    }


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100, 0])
def test_reads_standard_and_zip64_central_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    content = make_zip(MEMBERS, ["deflated"], comment=b"PK\x05\x06" + b"?" * 40)
    assert (b"PK\x06\x06" in content) == (zip64_from <= 100)
    assert read_zip_members(content) == MEMBERS


def test_rejects_truncated_and_corrupt_archives():
    content = make_zip({"a": b"sound"}, [])
    assert read_zip_members(make_zip({}, [])) == {}
    truncated = [content[:length] for length in range(len(content))]
    for corrupt_content in [content.replace(b"sound", b"found"), *truncated]:
        with pytest.raises(zip_ranges.CorruptArchiveError):
            read_zip_members(corrupt_content)


def test_sample_matches_reference_and_writes_valid_wacz(spark, sample_dir, tmp_path):
    result_df = queries.archived_pages(spark, sample_dir, str(tmp_path))
    assert_matches_reference(result_df, "archived_pages", sample_dir)
    with zipfile.ZipFile(next(tmp_path.glob("*.wacz"))) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_edge_case_pages_round_trip_with_revisits_across_packages(
    either_spark, tmp_path
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\n\x00" * 40_000
    expected = [
        (None, "u", at_threshold, "revisit", 2),
        (2, "u", at_threshold, "response", None),
        (2, "u", at_threshold, "response", None),
        (3, "http://example.org/é b\r\nPage-ID: 9", at_threshold, "revisit", 2),
        (4, "u", below_threshold, "response", None),
        (5, "u", below_threshold, "response", None),
        (6, None, None, "response", None),
        (7, "", "", "response", None),
        (8, "u", warc_like, "response", None),
    ]
    package_dir = tmp_path / "my archives"
    pages_df = pages(either_spark, [row[:3] for row in expected])
    write_packages(pages_df, str(package_dir), PackagingConfig(package_bytes=1))
    # A lost task may leave behind a complete but orphaned package.
    (package_dir / "orphan.wacz").write_bytes(
        next(package_dir.glob("*.wacz")).read_bytes()
    )

    records_df = records(either_spark, package_dir)
    actual = collect_sorted(
        records_df, "page_id", "payload", "record_type", "refers_to", "url", "package"
    )
    assert [row[:4] for row in actual] == [
        (page_id, (html or "").encode(), *metadata)
        for page_id, _, html, *metadata in expected
    ]
    assert actual[3][4] == "http://example.org/%C3%A9%20b%0D%0APage-ID:%209"
    assert len({row[5] for row in actual}) == len(expected)


URL_PARTS = st.sampled_from(["http://", *"!.#/? {%\n", "meta"])
URLS = st.none() | st.text() | st.lists(URL_PARTS).map("".join)
PAYLOADS = st.sampled_from(
    [None, *(char * length for char in "aé\n" for length in (0, 50, 100))]
)


@settings(max_examples=5, deadline=None, database=None)
@given(rows=st.lists(st.tuples(URLS, PAYLOADS), min_size=100))
@example(
    rows=[
        (url, "x" * 100)
        for url in ("!home", "http://a.org/", "http://b.!x/p", "!meta 0")
    ]
)
def test_pages_with_arbitrary_urls_round_trip(spark, tmp_path_factory, rows):
    expected, first_id_by_payload = [], {}
    for page_id, (_, html) in enumerate(rows):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        metadata = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *metadata)
        )
    input_dir = tmp_path_factory.mktemp("pages")
    pages(spark, [(n, *row) for n, row in enumerate(rows)]).write.parquet(
        f"{input_dir}/pages.parquet"
    )
    assert collect_sorted(queries.archived_pages(spark, str(input_dir))) == sort_rows(
        expected
    )


def test_raises_when_index_has_fewer_records_than_manifest(spark, tmp_path):
    write_packages(
        pages(spark, [(1, "a", "one"), (2, "b", "two")]).coalesce(1), str(tmp_path)
    )
    (package,) = tmp_path.glob("*.wacz")
    members = read_zip_members(package.read_bytes())
    members["indexes/index.cdxj"] = members["indexes/index.cdxj"].splitlines()[0]
    package.write_bytes(make_zip(members, []))
    with pytest.raises(Exception, match="lists 1 records instead of 2"):
        records(spark, tmp_path)


def test_reads_third_party_package_with_compressed_indexes(spark, tmp_path):
    def make_record(record_type, block):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        return f"{header}{block}\r\n\r\n".encode()

    def make_index_line(filename, offset, length, **extra_fields):
        entry = {
            "filename": filename,
            "offset": str(offset),
            "length": str(length),
            **extra_fields,
        }
        return f"key 2024 {json.dumps(entry)}\n".encode()

    plain = make_record("resource", "plain")
    orphan_revisit = make_record("revisit", "")
    compressed = gzip.compress(make_record("resource", "packed"))
    first_line = make_index_line("a.warc", 0, len(plain))
    second_line = make_index_line(
        "a.warc", len(plain), len(orphan_revisit), mime="warc/revisit", digest="gone"
    )
    members = {
        "archive/a.warc": plain + orphan_revisit,
        "archive/b.warc.gz": compressed,
        "indexes/a.cdx.gz": gzip.compress(first_line) + gzip.compress(second_line),
        "indexes/b.cdxj": b"!meta 0 {}\n"
        + make_index_line("b.warc.gz", 0, len(compressed)).strip(),
    }
    (tmp_path / "their own.wacz").write_bytes(make_zip(members, ["indexes/b.cdxj"]))
    assert collect_sorted(
        records(spark, tmp_path, range_bytes=10), "record_type", "payload"
    ) == [
        ("resource", b"packed"),
        ("resource", b"plain"),
        ("revisit", None),
    ]

    (tmp_path / "squeezed.wacz").write_bytes(make_zip(members, ["archive/a.warc"]))
    with pytest.raises(Exception, match="squeezed.wacz is damaged"):
        records(spark, tmp_path)


def test_reads_empty_output_and_rejects_uncommitted_output(spark, tmp_path):
    write_packages(pages(spark, []), str(tmp_path))
    assert records(spark, tmp_path).collect() == []
    (tmp_path / "manifest" / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError):
        records(spark, tmp_path)
