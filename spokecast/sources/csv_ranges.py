"""Executor-side helpers that locate and extract CSV records in byte ranges of files.

Whether a line break ends a record depends on all preceding quotes. Quoting follows RFC 4180 as
parsed by Python's ``csv`` module: a quote opens a quoted field only at the start of the field, and
is a literal elsewhere. So an even-length run of quotes preserves the quote state, an odd-length run
at the start of a field toggles it, and any other odd-length run resets it to outside quotes.
"""

from __future__ import annotations

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from spokecast.sources.task_files import open_listed_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
# Splitting before such a byte never breaks a quote run, line terminator or multibyte character.
_SAFE_SPLIT_BYTE = re.compile(rb'[^"\r\n\x80-\xbf]')
_PROBE_BYTES = 1 << 12

_SCAN_SUMMARY_TYPE = pa.struct(
    {
        "ends_inside": pa.bool_(),
        "lines": pa.int64(),
        "records": pa.int64(),
        "first_end": pa.int64(),
        "last_end": pa.int64(),
    }
)
SPLIT_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "folder": pa.string(),
        "name": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        "is_text": pa.bool_(),
        "from_outside": _SCAN_SUMMARY_TYPE,
        "from_inside": _SCAN_SUMMARY_TYPE,
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "record_no": pa.int64(),
    }
)


class _LineOffsets(NamedTuple):
    """Byte offsets of each line's start, end of text (``stops``) and end of terminator (``ends``)."""

    starts: np.ndarray
    stops: np.ndarray
    ends: np.ndarray
    ends_inside: bool


class _DelimiterIndex:
    """An index of the line breaks and odd-length quote runs in a byte buffer."""

    def __init__(self, data: bytes) -> None:
        self._data = data = np.frombuffer(data, np.uint8)
        self._breaks = np.flatnonzero((data == _LF) | (data == _CR))
        run_bounds = np.flatnonzero(
            np.diff(data == _QUOTE, prepend=False, append=False)
        )
        self._runs = run_bounds[::2][(run_bounds[1::2] - run_bounds[::2]) % 2 == 1]
        self._switches = (self._runs == 0) | np.isin(
            data[self._runs - 1], [_COMMA, _CR, _LF]
        )

    def lines(self, starts_inside: bool, ends_line: bool) -> _LineOffsets:
        """Locate the lines ending in this buffer. With ``ends_line``, the last needs no terminator."""
        toggle_count = np.cumsum(np.append(starts_inside, self._switches))
        count_at_reset = np.maximum.accumulate(
            toggle_count * np.append(False, ~self._switches)
        )
        in_quotes = (toggle_count - count_at_reset) % 2 == 1
        breaks = self._breaks[~in_quotes[np.searchsorted(self._runs, self._breaks)]]
        follows_cr = (
            (self._data[breaks] == _LF) & (self._data[breaks - 1] == _CR) & (breaks > 0)
        )
        stops = breaks[~follows_cr]
        ends = breaks[~np.roll(follows_cr, -1)] + 1
        if ends_line and ends.max(initial=0) < len(self._data):
            stops = np.append(stops, len(self._data))
            ends = np.append(ends, len(self._data))
        return _LineOffsets(np.append(0, ends)[:-1], stops, ends, bool(in_quotes[-1]))


def _find_split_point(file: pa.NativeFile, offset: int) -> int:
    """Return the first safe split position at or after ``offset``."""
    while 0 < offset < file.size():
        block = file.read_at(min(_PROBE_BYTES, file.size() - offset), offset)
        if match := _SAFE_SPLIT_BYTE.search(block):
            return offset + match.start()
        offset += _PROBE_BYTES
    return min(offset, file.size())


def _read(file: pa.NativeFile, start: int, end: int) -> bytes:
    data = file.read_at(end - start, start)
    return data if start else data.removeprefix(BOM_UTF8)


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _summarize_scan(lines: _LineOffsets, offset: int) -> dict:
    first_end, last_end = (
        lines.ends[[0, -1]] + offset if len(lines.ends) else (None, None)
    )
    return {
        "ends_inside": lines.ends_inside,
        "lines": len(lines.ends),
        "records": np.count_nonzero(lines.stops > lines.starts),
        "first_end": first_end,
        "last_end": last_end,
    }


def _describe(split: dict) -> dict:
    with open_listed_file(split) as file:
        start = _find_split_point(file, split["start"])
        end = _find_split_point(file, split["end"])
        data = _read(file, start, end)
    index = _DelimiterIndex(data)
    offset = end - len(data)
    is_last = end == split["size"]
    return split | {
        "is_text": _is_utf8(data),
        "from_outside": _summarize_scan(index.lines(False, is_last), offset),
        "from_inside": _summarize_scan(index.lines(True, is_last), offset),
    }


def describe_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summarize each split's lines for both initial states: outside and inside quotes."""
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_describe, batch.to_pylist())), SPLIT_SCHEMA
        )


def cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the numbered lines of byte ranges that are aligned to record boundaries."""
    for span in (span for batch in batches for span in batch.to_pylist()):
        with open_listed_file(span) as file:
            data = _read(file, span["start"], span["end"])
        starts, stops, _, _ = _DelimiterIndex(data).lines(
            starts_inside=False, ends_line=True
        )
        offsets = np.append(np.column_stack([starts, stops]), len(data)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        lines_and_terminators = pa.Array.from_buffers(
            pa.string(), len(offsets) - 1, buffers
        )
        columns = [
            pa.repeat(span["source_file"], len(starts)),
            span["lines_before"] + 1 + np.arange(len(starts)),
            lines_and_terminators.take(np.arange(0, len(lines_and_terminators), 2)),
            pa.array(
                span["records_before"] - 1 + np.cumsum(stops > starts),
                mask=stops == starts,
            ),
        ]
        yield pa.record_batch(columns, RECORD_SCHEMA)
