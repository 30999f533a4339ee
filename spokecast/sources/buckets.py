"""Bucketed, sorted Parquet tables that can be joined without a shuffle.

Spark tracks bucketing only in its catalog. The bucket spec is therefore stored in a sidecar file,
and the table is registered only while it is written or opened, so no persistent metastore is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from spokecast.sources import files

LAYOUT_FILE = "_buckets.json"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table. Drop the table on exit, which keeps its files."""
    table_name = f"spark_catalog.default.spokecast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _table_location(spark: SparkSession, path: str) -> str:
    """Return an absolute location, as the catalog resolves relative paths against its warehouse."""
    return unquote(files.to_uri(spark, path))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at Spark's maximum bucket count."""
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in conf_keys)


def write_buckets(
    rows: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> None:
    """Write the rows to a new folder, with one file per bucket, sorted by the keys."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=_table_location(spark, path))
    layout = {
        "schema": rows.schema.toNullable().toDDL(),
        "keys": list(keys),
        "buckets": buckets,
    }
    files.write_text(spark, f"{path}/{LAYOUT_FILE}", json.dumps(layout))


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_buckets``, exposing its bucketing to the query planner."""
    layout = json.loads(files.read_text(spark, f"{path}/{LAYOUT_FILE}"))
    keys = ", ".join(layout["keys"])
    location = _table_location(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({layout["schema"]}) USING parquet
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout["buckets"]} BUCKETS
                LOCATION '{location}'""")
        return spark.table(table_name)
