"""A Parquet table with exactly-once upserts that needs no table-format library."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import StructType

from spokecast.operators.staging import stage_with_metrics
from spokecast.sources import files

# Partition granularity for new tables. Finer periods mean less rewriting but more files.
PERIOD_CONF = "spark.spokecast.upsertPeriod"
DEFAULT_PERIOD = "month"
_PERIOD_KEY_SQL = {
    "year": "year({0})",
    "month": "year({0}) * 100 + month({0})",
    "day": "year({0}) * 10000L + month({0}) * 100 + day({0})",
}


@dataclass(frozen=True)
class UpsertTable:
    """A date-partitioned table with one row per key. Upserts rewrite only affected partitions.

    An upsert writes its partitions to a new ``version=<n>`` directory and then commits a small
    manifest with the current version of every partition. Readers see the previous state until the
    commit, so a failure never loses or duplicates rows. Only one writer is supported at a time.

    ``merge`` reduces its input to one row per key and must also accept its own output. ``dated_by``
    is the date key column to partition by; omit it if every upsert affects most rows.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    dated_by: str | None = None

    def next_version(self) -> int:
        """Find the next version by exponential search, since versions are consecutive from 0."""
        bound = 1
        while self._is_committed(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound), True, bound // 2, key=lambda n: not self._is_committed(n)
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        commit = self._commit_before(self.next_version())
        if commit is None:
            raise files.MissingInputError(
                f"The table at {self.path} has no committed version"
            )
        return self._read(commit, commit["partitions"])

    def mark_new(self, df: DataFrame, version: int) -> DataFrame:
        """Add ``is_new``, true for keys not stored before ``version``. Stable across replays."""
        commit = self._commit_before(version)
        if commit is None:
            return df.withColumn("is_new", lit(True))
        df, existing = self._with_touched_rows(df, commit)
        existing_keys = existing.selectExpr(*self.keys, "false AS is_new")
        return df.join(existing_keys, list(self.keys), "left").fillna({"is_new": True})

    def upsert(
        self, changes: DataFrame, version: int | None = None, anew: bool = False
    ) -> None:
        """Upsert the changes as the given or next version, unless it is already committed.

        With ``anew``, that version starts from an empty table.
        """
        version = self.next_version() if version is None else version
        if self._is_committed(version):
            return
        merged = self.merge(changes)
        if not anew and (commit := self._commit_before(version)):
            merged, existing = self._with_touched_rows(merged, commit)
            merged = self.merge(merged.unionByName(existing))
        else:
            period = self.spark.conf.get(PERIOD_CONF, DEFAULT_PERIOD)
            commit = {
                "schema": merged.schema.jsonValue(),
                "period": period,
                "partitions": {},
            }

        version_dir = f"{self.path}/version={version}"
        partitioned = (
            merged.withColumn("part", self._partition(commit))
            .hint("rebalance", "part")
            .sortWithinPartitions("part", *self.keys)
        )
        files.publish(
            self.spark, version_dir, partitioned.write.partitionBy("part").parquet
        )
        for name in files.list_names(self.spark, version_dir):
            if name.startswith("part="):
                commit["partitions"][name] = version
        files.commit_text(self.spark, self._commit_path(version), json.dumps(commit))

    def superseded_folders(self) -> list[str]:
        """List directories a retention job may delete, keeping the previous version for replays."""
        latest_version = self.next_version() - 1
        retained_commit = self._commit_before(latest_version)
        return [
            f"{self.path}/version={version}/{name}"
            for version in range(latest_version - 1)
            for name in files.list_names(self.spark, f"{self.path}/version={version}")
            if retained_commit["partitions"].get(name, version) != version
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version}"

    def _is_committed(self, version: int) -> bool:
        return files.exists(self.spark, self._commit_path(version))

    def _commit_before(self, version: int) -> dict | None:
        if version <= 0:
            return None
        path = self._commit_path(version - 1)
        files.require_path(self.spark, path, f"The table version before {version}")
        return json.loads(files.read_text(self.spark, path))

    def _partition(self, commit: dict) -> Column:
        if commit["period"] not in _PERIOD_KEY_SQL:
            raise ValueError(f"{PERIOD_CONF} must be one of {list(_PERIOD_KEY_SQL)}")
        key_template = _PERIOD_KEY_SQL[commit["period"]]
        return expr(key_template.format(self.dated_by) if self.dated_by else "0")

    def _with_touched_rows(
        self, df: DataFrame, commit: dict
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``df``, staged if ``dated_by`` is set, and the stored partitions it affects."""
        if self.dated_by is None:
            return df, self._read(commit, commit["partitions"])
        df, metrics = stage_with_metrics(df, parts=collect_set(self._partition(commit)))
        return df, self._read(commit, {f"part={part}" for part in metrics["parts"]})

    def _read(self, commit: dict, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{self.path}/version={version}/{name}"
            for name, version in commit["partitions"].items()
            if name in partitions
        ]
        return self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )


def create_aggregate_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    dated_by: str | None,
    **how: str,
) -> UpsertTable:
    """Create an upsert table that merges each column with its aggregate function from ``how``."""

    def merge(df: DataFrame) -> DataFrame:
        aggs = (
            expr(f"{function}({column}) AS {column}")
            for column, function in how.items()
        )
        return df.groupBy(*keys).agg(*aggs)

    return UpsertTable(spark, path, keys, merge, dated_by)
