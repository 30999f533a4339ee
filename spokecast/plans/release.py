"""Publish the prepared dataset as four year-partitioned tables and a manifest.

The manifest acts as the release's commit marker. It is removed before any table is replaced and
rewritten only after the stored tables pass the consistency check, so an existing manifest always
describes the current tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from spokecast.operators import cleaning, demand, features, manifests
from spokecast.operators.staging import stage_as_table, stage_with_metrics
from spokecast.plans.places import stored_surroundings
from spokecast.schemas import POSITION_COLUMNS, STATION_DAY_KEY, WEATHER_COLUMNS
from spokecast.settings import SERVICE_AREA, Bounds, YearSplit
from spokecast.sources import weather
from spokecast.sources.buckets import get_bucket_count
from spokecast.sources.fingerprints import row_checksum
from spokecast.sources.tables import resolve_input_paths, read_input
from spokecast.sources.workspace import Stage, Workspace
from spokecast.sources.yearly import YearVersions, YearlyTable, compute_year_checksums

log = logging.getLogger(__name__)

# Release tables and their sort keys within each year partition.
TABLE_SORT_KEYS = {
    "trips": ("start_time",),
    "daily": STATION_DAY_KEY,
    "hourly": (*STATION_DAY_KEY, "hour"),
    "features": STATION_DAY_KEY,
}


class InconsistentReleaseError(RuntimeError):
    """Raised when a release's stored tables fail the cross-table consistency check."""


def _refresh_partitions(
    table: YearlyTable,
    source: DataFrame,
    versions: YearVersions,
    rebuild: bool,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Recompute stale year partitions from the matching source years, or all with ``rebuild``."""
    years = table.stale_years(versions, transform(source)) | set(
        versions if rebuild else ()
    )
    if years or not table.workspace.has(table.name):
        table.workspace.withdraw("manifest.csv")
        updates = transform(source.filter(col("year").isin(sorted(years))))
        table.replace_years(years, updates, versions)
    log.info("%s: replaced the years %s", table.name, sorted(years))


def load_days_with_weather(
    release: Workspace, data_dir: str, area: Bounds
) -> DataFrame:
    """Join the release's station-days that have coordinates to their weather, without a shuffle.

    Both sides are stored with the same bucketing and refreshed independently, so new weather data
    does not trigger a rescan of the trips, and new trips do not trigger reparsing of the weather.
    """
    spark = release.spark
    staging = Workspace(release.spark, release.path("work"))
    num_buckets = get_bucket_count(spark)

    def write_station_days() -> None:
        station_days, positions = demand.compute_days_and_positions(
            release.read_table("trips"), area
        )
        staging.write_buckets(
            "days",
            demand.attach_positions(station_days, positions),
            STATION_DAY_KEY,
            num_buckets,
        )

    def write_weather() -> None:
        readings = weather.build_station_weather(
            read_input(spark, data_dir, "weather_payloads")
        )
        staging.write_buckets(
            "weather",
            readings.select(*STATION_DAY_KEY, *WEATHER_COLUMNS),
            STATION_DAY_KEY,
            num_buckets,
        )

    stages = [Stage("days", write_station_days, [release.path("trips")], num_buckets)]
    if weather_paths := resolve_input_paths(spark, data_dir, "weather_payloads"):
        stages.append(Stage("weather", write_weather, weather_paths, num_buckets))
    staging.refresh(*stages)
    readings = staging.read_table("weather") if weather_paths else None
    return features.attach_weather(staging.read_table("days"), readings)


def _features(
    release: Workspace, data_dir: str, area: Bounds, split: YearSplit
) -> DataFrame:
    staging = Workspace(release.spark, release.path("work"))
    joined = load_days_with_weather(release, data_dir, area)
    station_days = staging.read_table("days")
    feature_table = features.build_feature_table(
        joined, features.compute_area_popularity(station_days, split.history_end)
    )
    positions = station_days.select("station_name", *POSITION_COLUMNS).distinct()
    return features.attach_surroundings(
        feature_table, stored_surroundings(staging, data_dir, positions)
    )


def finalize_release(release: Workspace) -> DataFrame:
    """Build the manifest, check the stored tables for consistency, then publish the manifest."""
    table_stats = manifests.manifest(
        {name: release.read_table(name) for name in TABLE_SORT_KEYS}
    )
    manifest, metrics = stage_with_metrics(
        table_stats, checksum=row_checksum(*table_stats.columns)
    )
    if (
        mismatch := manifests.find_table_mismatches(manifest, TABLE_SORT_KEYS)
        .orderBy("year")
        .first()
    ):
        release.withdraw("manifest.csv")
        totals = ", ".join(
            "{} has {} departures at {} stations".format(*row)
            for row in mismatch.totals
        )
        raise InconsistentReleaseError(
            f"The tables in {release.root} disagree on {mismatch.year}: {totals}. Any other has no "
            "rows for that year. Run the release again with rebuild set."
        )

    def write_manifest() -> None:
        release.write_csv("manifest", manifest, ["table_name", "year"])

    release.refresh(Stage("manifest.csv", write_manifest, settings=metrics))
    return manifest


def dataset_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    area: Bounds = SERVICE_AREA,
    split: YearSplit = YearSplit(),
    rebuild: bool = False,
) -> DataFrame:
    """Publish valid trips, counts and features by year under ``release`` and return the manifest.

    Unless ``rebuild`` is set, a rerun processes only tables whose inputs or settings have changed
    and overwrites only their changed year partitions. The cross-table consistency check always
    runs. Each table is published atomically.
    """
    release = Workspace(spark, Workspace(spark, out_dir).path("release"), at_once=True)
    tables = {
        name: YearlyTable(release, name, sort_keys)
        for name, sort_keys in TABLE_SORT_KEYS.items()
    }
    trip_paths = [release.path("trips")]

    def update_trips() -> None:
        flagged_trips = cleaning.with_reject_reason(
            read_input(spark, data_dir, "trips"), area
        )
        valid_trips = flagged_trips.filter("reject_reason IS NULL").drop(
            "reject_reason"
        )
        valid_trips = valid_trips.withColumn("year", year("start_time"))
        _refresh_partitions(
            tables["trips"], valid_trips, compute_year_checksums(valid_trips), rebuild
        )

    def build_count_stage(
        name: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> Stage:
        def update_counts() -> None:
            versions = tables["trips"].versions()
            _refresh_partitions(
                tables[name], release.read_table("trips"), versions, rebuild, aggregate
            )

        return Stage(name, update_counts, trip_paths)

    def update_features() -> None:
        # Positions and popularity span multiple years, so changed years must be detected from the output.
        feature_table = stage_as_table(_features(release, data_dir, area, split))
        _refresh_partitions(
            tables["features"],
            feature_table,
            compute_year_checksums(feature_table),
            rebuild,
        )

    # All other tables are downstream of trips, so they are refreshed whenever its files change.
    (release.build if rebuild else release.refresh)(
        Stage(
            "trips", update_trips, resolve_input_paths(spark, data_dir, "trips"), area
        )
    )
    enrichment_paths = resolve_input_paths(spark, data_dir, "weather_payloads", "pois")
    release.refresh(
        build_count_stage("daily", demand.daily_counts),
        build_count_stage("hourly", demand.hourly_counts),
        Stage(
            "features",
            update_features,
            [*trip_paths, *enrichment_paths],
            split.history_end,
        ),
    )
    return finalize_release(release)
