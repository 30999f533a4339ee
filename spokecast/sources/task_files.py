"""Executor-side file I/O that Spark's sources do not support: seek, hash, unzip and name files.

Files are written under a hidden temporary name and then renamed, so a failed or retried task never
leaves a partial file at the final path. This module is pickled by value with its tasks and imports
nothing from the package, so the package does not need to be installed on the executors.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import os
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 1 << 20
_BLOCK_LINES = 1 << 13
_MAX_NAME_BYTES = 255
_BREAK_BEFORE_EMPTY_LINE = re.compile(rb"\n(?=\r?\n)")
# Hadoop cannot read a file with a colon in its name.
_ESCAPES = {ord(character): f"%{ord(character):02X}" for character in "%/:\0"}

MEMBER_SCHEMA = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member_name", pa.string()),
        ("archive_month", pa.string()),
        ("status", pa.string()),
        ("byte_count", pa.int64()),
        ("data_lines", pa.int64()),
        ("landed_as", pa.string()),
    ]
)

# Exceptions raised by zipfile for corrupt, truncated, encrypted or unsupported archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def _escape_filename(name: str) -> str:
    """Escape a name from the data as a single path component. Ordinary names are unchanged."""
    escaped = name.translate(_ESCAPES)
    if len(escaped.encode()) <= _MAX_NAME_BYTES:
        return escaped
    return f"{escaped[:20]}~{hashlib.sha256(name.encode()).hexdigest()}~{escaped[-20:]}"


class _CorruptArchiveError(Exception):
    """Raised when an archive is unreadable, as opposed to a landing directory write failure."""


class StorageError(Exception):
    """Raised when reading an archive from storage fails. The archive itself may still be valid."""


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_listed_file(entry: dict) -> pa.NativeFile:
    """Open the file ``name`` in ``folder``, checking that it still has the listed ``size``."""
    file_system, root = resolve_filesystem(entry["folder"])
    file = file_system.open_input_file(f"{root}/{entry['name']}")
    if file.size() != entry["size"]:
        file.close()
        raise OSError(
            f"{entry['name']} in {entry['folder']} has changed since it was listed"
        )
    return file


def digest_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the SHA-256 ``digest`` of the byte range ``start`` to ``end`` of each listed file."""

    def hash_range(entry: dict) -> bytes:
        hasher = hashlib.sha256()
        with open_listed_file(entry) as file:
            for offset in range(entry["start"], entry["end"], _BLOCK_BYTES):
                hasher.update(
                    file.read_at(min(_BLOCK_BYTES, entry["end"] - offset), offset)
                )
        return hasher.digest()

    for batch in batches:
        digests = pa.array(map(hash_range, batch.to_pylist()), pa.binary())
        yield pa.record_batch(
            [*batch.columns, digests], [*batch.schema.names, "digest"]
        )


class AtomicOutputDir:
    """A directory with atomic file writes. Unpublished temporary files are deleted on exit."""

    def __init__(self, uri: str, subdir: str = "") -> None:
        self.file_system, root = resolve_filesystem(uri)
        self.path = f"{root}/{subdir}" if subdir else root
        self._drafts: dict[str, str] = {}

    def __enter__(self) -> AtomicOutputDir:
        return self

    def __exit__(self, *_) -> None:
        for temp_path in self._drafts.values():
            self.file_system.delete_file(temp_path)

    def holds(self, name: str, size: int, crc: int) -> bool:
        """Return whether a file with this name, size and CRC-32 exists."""
        if self.file_system.get_file_info(f"{self.path}/{name}").size != size:
            return False
        actual_crc = 0
        with self.file_system.open_input_file(f"{self.path}/{name}") as file:
            while block := file.read(_BLOCK_BYTES):
                actual_crc = zlib.crc32(block, actual_crc)
        return actual_crc == crc

    def copy_lines(self, subdir: str, target: BinaryIO) -> None:
        """Write the ``line_text`` of a subdirectory's Parquet files to ``target``, in order."""
        listing = self.file_system.get_file_info(
            fs.FileSelector(f"{self.path}/{subdir}")
        )
        for path in sorted(
            entry.path for entry in listing if entry.base_name.startswith("part-")
        ):
            with self.file_system.open_input_file(path) as part:
                for batch in pq.ParquetFile(part).iter_batches(
                    _BLOCK_LINES, columns=["line_text"]
                ):
                    target.write(
                        b"\n".join([*batch[0].cast(pa.binary()).to_pylist(), b""])
                    )

    def draft(self, name: str) -> BinaryIO:
        """Open a hidden temporary file that ``publish`` will rename to ``name``."""
        self.file_system.create_dir(self.path)
        temp_path = f"{self.path}/.draft-{uuid.uuid4().hex}"
        stream = self.file_system.open_output_stream(temp_path, compression=None)
        self._drafts[name] = temp_path
        return stream

    def publish(self) -> None:
        """Rename all temporary files to their final names."""
        while self._drafts:
            name, temp_path = self._drafts.popitem()
            self.file_system.move(temp_path, f"{self.path}/{name}")


class _SeekableArchiveFile(io.RawIOBase):
    """A seekable file wrapper for zipfile that distinguishes storage errors from archive errors."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("The archive points before its own start")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(0, self._size - self._position)
        size = remaining if size < 0 else min(size, remaining)
        try:
            data = self._file.read_at(size, self._position) if size else b""
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(data)
        return data


def _list_csv_members(
    file: pa.NativeFile,
) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]:
    """Return the archive and its top-level CSV members, keeping the last of any duplicate names."""
    try:
        archive = zipfile.ZipFile(_SeekableArchiveFile(file))
    except _ZIP_ERRORS as error:
        raise _CorruptArchiveError from error
    members = {member.filename: member for member in archive.infolist()}
    return archive, [
        members[name] for name in members if name.endswith(".csv") and "/" not in name
    ]


def _read_member_blocks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    try:
        with archive.open(member) as reader:
            while block := reader.read(_BLOCK_BYTES):
                yield block
    except _ZIP_ERRORS as error:
        raise _CorruptArchiveError from error


def _copy_and_measure(blocks: Iterator[bytes], target: BinaryIO) -> dict[str, int]:
    """Copy blocks to ``target``, counting bytes and non-empty lines after the first line."""
    byte_count, data_lines, tail = 0, 0, b""
    find_empty_lines = _BREAK_BEFORE_EMPTY_LINE.findall
    for block in blocks:
        byte_count += target.write(block)
        buffer = tail + block
        data_lines += (
            block.count(b"\n")
            - len(find_empty_lines(buffer))
            + len(find_empty_lines(tail))
        )
        tail = buffer[-2:]
    return {"byte_count": byte_count, "data_lines": data_lines - tail.endswith(b"\n")}


def _landing_filename(member_name: str, month: str) -> str:
    """Return a filename that starts with the month, since a feed's months share one directory."""
    has_month_prefix = member_name.startswith(month) and not member_name.startswith(
        f"{month}__"
    )
    return _escape_filename(
        member_name if has_month_prefix else f"{month}__{member_name}"
    )


def _extract_archive(
    file: pa.NativeFile, month: str, landing: str, feed: str
) -> list[dict]:
    archive, members = _list_csv_members(file)
    results = []
    subdir = _escape_filename(f"feed={feed}")
    with AtomicOutputDir(landing, subdir) as output_dir:
        for member in members:
            name = _landing_filename(member.filename, month)
            is_extracted = output_dir.holds(name, member.file_size, member.CRC)
            with (
                open(os.devnull, "wb") if is_extracted else output_dir.draft(name)
            ) as target:
                counts = _copy_and_measure(_read_member_blocks(archive, member), target)
            location = {"member_name": member.filename, "landed_as": f"{subdir}/{name}"}
            results.append({"status": "extracted", **location, **counts})
        output_dir.publish()
    return results or [{"status": "no_csv"}]


def extract_archives(
    batches: Iterator[pa.RecordBatch], landing: str
) -> Iterator[pa.RecordBatch]:
    """Extract each archive's trip files to ``<landing>/feed=<feed>`` and yield their metadata.

    An archive is either inline ``zip_bytes`` or a listed file, which is streamed block by block.
    """
    for batch in batches:
        rows = []
        for index in range(batch.num_rows):
            archive = batch.slice(index, 1).to_pylist()[0]
            if "zip_bytes" in archive:
                file = pa.BufferReader(archive.pop("zip_bytes") or b"")
            else:
                file = open_listed_file(archive)
            with file:
                try:
                    results = _extract_archive(
                        file, archive["archive_month"], landing, archive["feed"]
                    )
                except _CorruptArchiveError:
                    results = [{"status": "corrupt"}]
            rows.extend({**archive, **result} for result in results)
        yield pa.RecordBatch.from_pylist(rows, MEMBER_SCHEMA)


def join_parts(
    batches: Iterator[pa.RecordBatch], parts: str, target: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's ``pieces`` (partitions ``<parts>/piece=<piece>``) into one file."""
    parts_dir = AtomicOutputDir(parts)
    for batch in batches:
        for file in batch.to_pylist():
            with AtomicOutputDir(target) as output_dir:
                with output_dir.draft(_escape_filename(file["source_file"])) as stream:
                    for piece in file["pieces"]:
                        parts_dir.copy_lines(f"piece={piece}", stream)
                output_dir.publish()
        yield batch
