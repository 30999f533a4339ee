"""Versioned snapshots of year-partitioned tables, updated together in one atomic commit."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokecast.sources import files
from spokecast.sources.workspace import SortOrder, in_year_folders


@dataclass(frozen=True)
class Snapshot:
    """One version of a store: each table's schema and the location of its year partitions.

    Updated partitions are written to new directories and stay invisible to readers until a commit
    references them. A failure at any point therefore leaves the last commit intact, and earlier
    snapshots remain readable. ``version`` is the number of commits. Only one writer is supported at
    a time; a concurrent writer fails on commit.
    """

    spark: SparkSession
    root: str
    version: int
    tables: Mapping[str, dict]

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Snapshot:
        """Load the latest committed snapshot. A new store has version 0 and no tables."""
        commits = [
            name
            for name in files.list_names(spark, f"{root}/_commits")
            if name.isdigit()
        ]
        version = max(map(int, commits), default=0)
        tables = (
            json.loads(files.read_text(spark, f"{root}/_commits/{version}"))
            if version
            else {}
        )
        return cls(spark, root, version, tables)

    def year_folders(self, table: str) -> dict[int, str]:
        """Return a table's partition paths by year, or an empty dict if the table is missing."""
        runs = self.tables[table]["years"] if table in self.tables else {}
        return {
            int(year): f"{self.root}/{table}/{run}/year={year}"
            for year, run in runs.items()
        }

    def read(self, table: str, years: Collection[int] | None = None) -> DataFrame:
        """Read the given years of a table (default: all). ``year`` filters also prune partitions."""
        if table not in self.tables:
            raise files.MissingInputError(
                f"The store at {self.root} has no table '{table}'"
            )
        schema = StructType.fromJson(self.tables[table]["schema"])
        paths_by_year = self.year_folders(table)
        paths = [
            paths_by_year[year]
            for year in paths_by_year
            if years is None or year in years
        ]
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*paths).select(*schema.names)

    def with_years(
        self, table: str, years: Collection[int], df: DataFrame, order: SortOrder = ()
    ) -> Snapshot:
        """Write full replacements for the given year partitions; return an uncommitted snapshot."""
        existing_runs = self.tables[table]["years"] if table in self.tables else {}
        runs = {
            year: run for year, run in existing_runs.items() if int(year) not in years
        }
        if years or table not in self.tables:
            run = f"run=v{self.version + 1}-{uuid.uuid4().hex}"
            in_year_folders(df, order).parquet(run_dir := f"{self.root}/{table}/{run}")
            partitions = (
                name
                for name in files.list_names(self.spark, run_dir)
                if "year=" in name
            )
            runs |= {name.removeprefix("year="): run for name in partitions}
        metadata = {"schema": df.schema.jsonValue(), "years": runs}
        return replace(self, tables={**self.tables, table: metadata})

    def commit(self) -> Snapshot:
        """Commit this snapshot as the store's latest version."""
        path = f"{self.root}/_commits/{self.version + 1}"
        files.commit_text(self.spark, path, json.dumps(self.tables))
        return replace(self, version=self.version + 1)

    def unused_folders(self) -> list[str]:
        """List partition paths not referenced by this snapshot, for a retention job to delete."""
        referenced = {
            path for table in self.tables for path in self.year_folders(table).values()
        }
        existing = {
            f"{self.root}/{table}/{run}/{name}"
            for table in self.tables
            for run in files.list_names(self.spark, f"{self.root}/{table}")
            for name in files.list_names(self.spark, f"{self.root}/{table}/{run}")
            if name.startswith("year=")
        }
        return sorted(existing - referenced)
