"""A year-partitioned table whose updates rewrite only the changed partitions.

Each partition is stored with a version: any string that changes whenever its rows would. Loading a
month of new trips therefore sorts only one year and leaves the files of all other years untouched.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from spokecast.sources import files
from spokecast.sources.fingerprints import row_checksum
from spokecast.sources.workspace import SortOrder, Workspace, write_year_folders

YearVersions = Mapping[int, str]

_YEARS_FILE = "_years.json"


def compute_year_checksums(df: DataFrame) -> YearVersions:
    """Compute a checksum per ``year`` that is independent of row order and file layout."""
    return dict(df.groupBy("year").agg(row_checksum(*df.columns)).collect())


@dataclass(frozen=True)
class YearlyTable:
    """The workspace output ``name``, partitioned by year and sorted by ``order`` within each year.

    During an update, readers see the old table, briefly no table, and then the new one, but never
    a mix of both. Concurrent writers are not supported.
    """

    workspace: Workspace
    name: str
    order: SortOrder

    def versions(self) -> YearVersions:
        """Return partition versions for a downstream table derived from this one year by year."""
        manifest = self._noted()
        return {
            year: json.dumps([manifest.get(year, {}).get("version"), size])
            for year, size in self._year_bytes(self._path).items()
        }

    def stale_years(self, versions: YearVersions, schema_df: DataFrame) -> set[int]:
        """Return the years that are new, changed, removed, corrupt or stored with another schema."""
        manifest = self._noted()
        sizes = self._year_bytes(self._path)
        expected = self._describe(versions, schema_df, sizes)
        return {*expected, *sizes} - {
            year for year in expected if expected[year] == manifest.get(year)
        }

    def replace_years(
        self, years: Collection[int], df: DataFrame, versions: YearVersions
    ) -> None:
        """Overwrite the ``years`` partitions with ``df``, retaining the other years in ``versions``.

        Retained partitions are moved by rename, so ``_replaced`` receives only the replaced data. A
        failure during the renames leaves no table, and the next update treats all years as stale.
        """
        spark = self.workspace.spark
        staging_path = files.new_staging_path(self._path)
        # Break ties by source partition ID, so a heavily duplicated row can span several files.
        with_tiebreaker = df.withColumn("_origin", spark_partition_id())
        write_year_folders(
            with_tiebreaker, staging_path, (*self.order, "_origin"), drop=["_origin"]
        )

        stored_sizes = self._year_bytes(self._path)
        retained_sizes = {
            year: stored_sizes[year]
            for year in versions
            if year in stored_sizes and year not in years
        }
        manifest = self._describe(
            versions, df, retained_sizes | self._year_bytes(staging_path)
        )
        files.write_text(spark, f"{staging_path}/{_YEARS_FILE}", json.dumps(manifest))
        old_path = files.withdraw(spark, self._path)
        for year in retained_sizes:
            files.move(spark, f"{old_path}/year={year}", f"{staging_path}/year={year}")
        files.move(spark, staging_path, self._path)

    @property
    def _path(self) -> str:
        return self.workspace.path(self.name)

    def _describe(
        self, versions: YearVersions, schema_df: DataFrame, sizes: Mapping[int, int]
    ) -> dict:
        layout = {
            "columns": schema_df.schema.simpleString(),
            "order": list(map(str, self.order)),
        }
        return {
            year: {"version": version, "bytes": sizes.get(year), **layout}
            for year, version in versions.items()
        }

    def _noted(self) -> dict[int, dict]:
        spark = self.workspace.spark
        path = f"{self._path}/{_YEARS_FILE}"
        if not (self.workspace.has(self.name) and files.exists(spark, path)):
            return {}
        return {
            int(year): entry
            for year, entry in json.loads(files.read_text(spark, path)).items()
        }

    def _year_bytes(self, table_path: str) -> dict[int, int]:
        spark = self.workspace.spark
        return {
            int(name.removeprefix("year=")): files.total_bytes(
                spark, f"{table_path}/{name}"
            )
            for name in files.list_names(spark, table_path)
            if name.startswith("year=")
        }
