"""Fingerprints for detecting whether the inputs of a stored result have changed."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, xxhash64

from spokecast.sources import files
from spokecast.sources.listings import (
    is_content_comparison_enabled,
    list_files,
    with_version_stamps,
)


class ChangedInputError(RuntimeError):
    """Raised when an input has changed in a way that is incompatible with the stored results."""


def _fingerprint_by_mtime(spark: SparkSession, paths: list[str]) -> dict:
    listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    stats = listing.selectExpr("sum(length) AS bytes", digest).first().asDict()
    # The scan skips empty files, so take the file count from the underlying file index.
    return stats | {"files": len(listing._jdf.inputFiles())}


def _fingerprint_by_content(spark: SparkSession, paths: list[str]) -> dict:
    listings = (list_files(spark, path, "", recursive=True) for path in paths)
    stamped = with_version_stamps(reduce(DataFrame.union, listings).distinct())
    digest = "bit_xor(xxhash64(folder, name, size, stamp)) AS digest"
    return (
        stamped.selectExpr("sum(size) AS bytes", digest, "count(1) AS files")
        .first()
        .asDict()
    )


def fingerprint(
    spark: SparkSession, paths: Iterable[str], settings: object = None
) -> str:
    """Return a JSON fingerprint of the settings and all files under the given paths.

    The fingerprint changes with the settings, and when a file is added, removed or modified. Files
    are identified by path, size and modification time. Spark lists them in parallel without opening
    them, so the cost is independent of file size. If ``is_content_comparison_enabled`` is true, a
    content digest replaces the modification time.
    """
    existing = sorted(path for path in paths if files.exists(spark, path))
    result = {
        "inputs": [files.to_uri(spark, path) for path in existing],
        "settings": repr(settings),
    }
    if existing:
        result |= (
            _fingerprint_by_content
            if is_content_comparison_enabled(spark)
            else _fingerprint_by_mtime
        )(spark, existing)
    return json.dumps(result)


def row_checksum(*columns: str) -> Column:
    """Return an aggregate checksum of the given columns that is independent of row order."""
    hashes = xxhash64(*columns, *(isnull(column) for column in columns))
    return concat_ws(":", count("*"), F.sum(hashes.cast("decimal(38, 0)")))
