"""Locate and read ZIP members using range reads, without extracting the archive.

Record layouts follow PKWARE's APPNOTE specification, including ZIP64.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_ID = 1
_UTF8_NAME_FLAG = 1 << 11
_READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a package is truncated or inconsistent with its central directory or index."""


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and the ``struct`` format of the fields to unpack."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise CorruptArchiveError(
                f"The ZIP record {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.fields, data, offset)


# Central directory size, central directory offset, comment length.
_EOCD = _RecordLayout(b"PK\x05\x06", "<12xIIH")
# Offset of the ZIP64 end of central directory (EOCD) record.
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
# Central directory size, central directory offset.
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40xQQ")
# Flags, method, CRC, compressed and uncompressed sizes, name/extra/comment lengths, header offset.
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
# File name length, extra field length.
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the size and offset of the central directory, read from the EOCD records."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail) - _EOCD.size + 1
    # The signature may also appear in a comment, but only the real EOCD's comment ends at EOF.
    while (
        pos > 0
        and (pos := tail.rfind(_EOCD.signature, 0, pos + len(_EOCD.signature) - 1)) >= 0
    ):
        size, offset, comment_size = _EOCD.parse(tail, pos)
        if pos + _EOCD.size + comment_size != len(tail):
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos < 0 or not tail.startswith(
            _ZIP64_LOCATOR.signature, locator_pos
        ):
            return size, offset
        (eocd_offset,) = _ZIP64_LOCATOR.parse(tail, locator_pos)
        return _ZIP64_EOCD.parse(file.read_at(_ZIP64_EOCD.size, eocd_offset))
    raise CorruptArchiveError("The file does not end with a ZIP directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace sizes and offsets that overflow 32 bits with values from the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    pos = 0
    while overflow_count and pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD_ID and size >= 8 * overflow_count:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values


def read_central_directory(file: pa.NativeFile) -> list[Member]:
    """List all members of a ZIP file using two or three range reads."""
    size, offset = _locate_central_directory(file)
    if offset + size > file.size():
        raise CorruptArchiveError("The ZIP directory lies beyond the end of the file")
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    while pos < size:
        (
            flags,
            method,
            crc,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = _DIRECTORY_ENTRY.parse(directory, pos)
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME_FLAG else "cp437"
        )
        extra = directory[extra_pos : extra_pos + lengths[1]]
        sizes_and_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members.append(Member(name, method, crc, *sizes_and_offset))
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data.

    Reads the local header, which may be longer than the central directory entry indicates.
    """
    lengths = _LOCAL_HEADER.parse(
        file.read_at(_LOCAL_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_HEADER.size + sum(lengths)


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for pending in chunks:
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(pending, _READ_CHUNK_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a stored or deflated member in chunks, verifying its CRC after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unsupported method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(_READ_CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, _READ_CHUNK_BYTES)
    )
    crc = 0
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise CorruptArchiveError(f"{member.name} does not match its checksum")
