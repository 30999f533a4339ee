"""Store arrays of different lengths in one uncompressed Arrow file that tasks can memory-map."""

from __future__ import annotations

from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs

from spokecast.sources.task_files import resolve_filesystem


def write_arrays(target: BinaryIO, arrays: Sequence[np.ndarray | pa.Array]) -> None:
    """Write the arrays as list columns of a single-row record batch."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, [str(index) for index in range(len(arrays))])
    with pa.ipc.new_file(target, batch.schema) as writer:
        writer.write_batch(batch)


def open_arrays(uri: str) -> list[pa.Array]:
    """Memory-map the stored arrays, falling back to a regular read on non-local filesystems."""
    file_system, path = resolve_filesystem(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        file_system = fs.LocalFileSystem(use_mmap=True)
    with file_system.open_input_file(path) as source:
        return [
            column.values for column in pa.ipc.open_file(source).get_batch(0).columns
        ]
