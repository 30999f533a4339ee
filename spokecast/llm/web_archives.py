"""Write web pages to ZIP-packaged WARC archives (WACZ), and read them without extraction.

A package stores its WARC files without ZIP compression, with each record gzipped individually,
plus an index of record offsets. The reader parses the ZIP central directory and the index,
partitions records by package and offset, and fetches each with one range read. This lets multiple
tasks read a large package in parallel.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm import warc, zip_ranges
from spokecast.llm.texts import MEGABYTE
from spokecast.llm.zip_ranges import CorruptArchiveError
from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import stage
from spokecast.sources import files
from spokecast.sources.task_files import AtomicOutputDir, resolve_filesystem

_MANIFEST = "manifest"
_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_INDEX_HEADERS = (b"!meta ", b"!OpenWayback-CDXJ ")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_BATCH_ROWS = 1024
_MAX_BATCH_BYTES = 8 * MEGABYTE

_MANIFEST_SCHEMA = "name string, records long"
_BYTE_RANGE_TYPE = pa.struct(
    {"package": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {"place": _BYTE_RANGE_TYPE, "digest": pa.string(), "is_revisit": pa.bool_()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "package": pa.string(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class PackagingConfig:
    """WACZ writer settings. The writer rolls over to a new package after ``package_bytes`` of records.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated. Below that size, a
    revisit record would save no space.
    """

    package_bytes: int = 128 * MEGABYTE
    least_revisit_bytes: int = 100
    gzip_level: int = 1


def _write_package(
    target: BinaryIO,
    pages: Iterator[warc.Page],
    captured_at: dt.datetime,
    packaging: PackagingConfig,
) -> int:
    """Stream pages into one package until it reaches the size limit, and return the record count."""
    index_lines, warc_size, checksum = [], 0, hashlib.sha256()
    with zipfile.ZipFile(target, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as archive:
            for page in pages:
                record = warc.format_record(page, captured_at)
                record = gzip.compress(record, packaging.gzip_level, mtime=0)
                location = {
                    "filename": _WARC_NAME,
                    "offset": warc_size,
                    "length": len(record),
                }
                index_lines.append(
                    warc.format_index_line(page, captured_at, **location)
                )
                checksum.update(record)
                warc_size += archive.write(record)
                if warc_size >= packaging.package_bytes:
                    break
        index_data = "".join(sorted(index_lines)).encode()
        package.writestr("indexes/index.cdxj", index_data)
        resources = [
            {
                "name": name,
                "path": f"{directory}/{name}",
                "hash": f"sha256:{digest}",
                "bytes": length,
            }
            for directory, name, digest, length in (
                ("archive", _WARC_NAME, checksum.hexdigest(), warc_size),
                (
                    "indexes",
                    "index.cdxj",
                    hashlib.sha256(index_data).hexdigest(),
                    len(index_data),
                ),
            )
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    captured_at: dt.datetime,
    packaging: PackagingConfig,
) -> Iterator[pa.RecordBatch]:
    pages = (
        warc.Page(**row)
        for batch in batches
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS)
        for row in batch.slice(start, _MAX_BATCH_ROWS).to_pylist()
    )
    for page in pages:
        name = f"pages-{uuid.uuid4().hex}.wacz"
        with AtomicOutputDir(uri) as output_dir:
            with output_dir.draft(name) as target:
                record_count = _write_package(
                    target, chain([page], pages), captured_at, packaging
                )
            output_dir.publish()
        yield pa.record_batch({"name": [name], "records": [record_count]})


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    packaging: PackagingConfig = PackagingConfig(),
    captured_at: dt.datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new directory on shared storage.

    Among pages with identical payloads, the one with the lowest id is written as the response and
    the rest as revisits. Rows tied for the lowest id are all responses, and a null id is never the
    lowest. Null HTML is written as empty, and a null URL as ``about:blank``. A page is always one
    record, so it may push a package over the size limit. Other columns are ignored.
    ``captured_at`` is in UTC and defaults to the current time.

    Aggregation uses digests rather than payloads. Spark commits a package manifest at the end, so
    orphaned packages from failed or retried tasks are never read. Empty input produces an empty
    manifest.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals_df = (
        hashed_df.where(F.length("payload") >= packaging.least_revisit_bytes)
        .groupBy("digest")
        .agg(
            expr(
                "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
            ),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    write_fn = partial(
        _write_partition,
        uri=files.to_uri(pages_df.sparkSession, output_dir),
        captured_at=captured_at or dt.datetime.now(dt.timezone.utc),
        packaging=packaging,
    )
    lookup_join(
        hashed_df, originals_df, "digest", "left", salt_by=["page_id", "url"]
    ).selectExpr(
        *hashed_df.columns,
        "nullif(original.page_id, page_id) AS original_id",
        "original.url AS original_url",
    ).mapInArrow(
        write_fn, _MANIFEST_SCHEMA
    ).write.parquet(
        f"{output_dir}/{_MANIFEST}"
    )


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ``package`` URI and its ``records`` count from the directory's manifest.

    If there is no manifest, list all ``*.wacz`` files instead, without record counts.
    """
    files.require_path(spark, input_dir, "The folder of web archives")
    manifest_path = f"{input_dir}/{_MANIFEST}"
    if not files.exists(spark, manifest_path):
        files_df = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.wacz")
        return files_df.selectExpr("_metadata.file_path AS package")
    files.require_path(spark, f"{manifest_path}/_SUCCESS", "The finished manifest")
    uri = concat(lit(f"{files.to_uri(spark, input_dir)}/"), "name")
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
    return manifest_df.select(uri.alias("package"), "records")


def _open_package(package: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(package)
    return file_system.open_input_file(path)


@contextmanager
def _package_error_context(package: str) -> Iterator[None]:
    """Re-raise parsing and decompression errors as ``CorruptArchiveError`` with the package URI."""
    try:
        yield
    except (ValueError, LookupError, EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise CorruptArchiveError(f"{package} is damaged: {error!r}") from error


def _iter_index_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line
            for line in lines
            if line.strip() and not line.startswith(_INDEX_HEADERS)
        )


def _iter_index_entries(package: str, records: int | None) -> Iterator[dict]:
    """Yield a package's index entries, with offsets relative to the start of the package file."""
    with _open_package(package) as file, _package_error_context(package):
        members = zip_ranges.read_central_directory(file)
        archives = [member for member in members if member.name.startswith("archive/")]
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes or any(
            m.size and m.method != zip_ranges.STORED for m in archives
        ):
            raise CorruptArchiveError(
                "Range reads need an index and stored archive members"
            )
        data_offsets = {
            member.name: zip_ranges.data_offset(file, member) for member in archives
        }
        entry_count = 0
        for index in indexes:
            chunks = zip_ranges.read_member(file, index)
            if index.name.endswith(".gz"):
                chunks = zip_ranges.inflate(chunks, _GZIP_WBITS)
            for line in _iter_index_lines(chunks):
                entry_count, entry = entry_count + 1, json.loads(line.split(b" ", 2)[2])
                offset = data_offsets["archive/" + entry["filename"]] + int(
                    entry["offset"]
                )
                yield {
                    "place": {
                        "package": package,
                        "offset": offset,
                        "length": int(entry["length"]),
                    },
                    "digest": entry.get("digest"),
                    "is_revisit": entry.get("mime") == warc.REVISIT_MIME,
                }
        if records not in (None, entry_count):
            raise CorruptArchiveError(
                f"The index lists {entry_count} records instead of {records}"
            )


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packages = (package for batch in batches for package in batch.to_pylist())
    entries = chain.from_iterable(
        _iter_index_entries(**package) for package in packages
    )
    while rows := list(islice(entries, _MAX_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, _INDEX_ENTRY_SCHEMA)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_cached = lru_cache(maxsize=16)(_open_package)

    @lru_cache(maxsize=16)
    def read_record(package: str, offset: int, length: int) -> warc.WarcRecord:
        with _package_error_context(package):
            return warc.parse_record(open_cached(package).read_at(length, offset))

    for batch in batches:
        rows, buffered_bytes = [], 0
        for entry in batch.to_pylist():
            record = read_record(**entry["place"])
            payload = record.payload
            if record.record_type == warc.REVISIT:
                payload = entry["original"] and read_record(**entry["original"]).payload
            rows.append(record._asdict() | entry["place"] | {"payload": payload})
            buffered_bytes += len(payload or b"")
            if buffered_bytes >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_packages(packages_df: DataFrame, range_bytes: int = 4 * MEGABYTE) -> DataFrame:
    """Read one row per indexed record from the package URIs in the ``package`` column.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``, ``package`` and
    ``offset``. A revisit's payload is resolved from a response with the same digest in any of the
    packages, or is null if there is none. Ids are null for records written by other tools. Null
    and duplicate URIs are skipped. The job fails with the package URI if a package is corrupt or
    its index does not match the optional ``records`` count. Records in the same ``range_bytes``
    range of a package are read by one task, in offset order.
    """
    parallelism = packages_df.sparkSession.sparkContext.defaultParallelism
    expected_records = (
        F.max("records") if "records" in packages_df.columns else lit(None).cast("long")
    )
    non_null_df = packages_df.where("package IS NOT NULL").repartition(
        parallelism, "package"
    )
    deduplicated_df = non_null_df.groupBy("package").agg(
        expected_records.alias("records")
    )
    entries_df = stage(
        deduplicated_df.mapInArrow(
            _read_indexes, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
        )
    )
    originals_df = (
        entries_df.groupBy("digest")
        .agg(
            expr("min(place) FILTER (WHERE NOT is_revisit) AS original"),
            expr("any(is_revisit) AS is_revisited"),
        )
        .where("is_revisited")
    )
    # Index entries are far smaller than the records they point to, so size partitions by record bytes.
    stored_bytes = entries_df.agg(F.sum("place.length")).first()[0] or 0
    num_partitions = max(parallelism, stored_bytes // (4 * range_bytes))
    return (
        lookup_join(entries_df, originals_df, "digest", "left", salt_by=["place"])
        .select("place", "original")
        .repartition(
            num_partitions, "place.package", expr(f"place.offset DIV {range_bytes}")
        )
        .sortWithinPartitions("place")
        .mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    )
