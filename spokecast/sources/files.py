"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from spokecast.session import new_scratch_path


class MissingInputError(FileNotFoundError):
    """Raised when a required table, folder or model does not exist."""


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError``, naming the input as ``what``, if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} is missing: nothing found at {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI, which resolves the same on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    source_path = _locate(spark, source)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder shared by all executors, and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def new_staging_path(path: str) -> str:
    """Return a unique, hidden sibling path to write to before renaming it to ``path``."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def withdraw(spark: SparkSession, path: str) -> str | None:
    """Move an output to ``_replaced`` and return its backup path, or None if it does not exist."""
    if not exists(spark, path):
        return None
    folder, _, name = path.rpartition("/")
    move(spark, path, backup_path := f"{folder}/_replaced/{name}-{time.time_ns()}")
    return backup_path


def publish(
    spark: SparkSession, path: str, write: Callable[[str], None], at_once: bool = False
) -> None:
    """Call ``write`` to create an output folder, replacing any existing output at the path.

    The existing output stays in place until the new one is complete, so a failed rerun loses no
    data. It is then backed up in the sibling ``_replaced`` folder, whose cleanup is left to the user.
    With ``at_once``, a first write is also staged and appears only when complete, costing a rename.
    """
    if not at_once and not exists(spark, path):
        write(path)
        return
    staging_path = new_staging_path(path)
    write(staging_path)
    withdraw(spark, path)
    move(spark, staging_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, so readers never see a partial write."""
    staging_path = new_staging_path(path)
    write_text(spark, staging_path, text)
    move(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
