"""Select one ZIP archive per feed and month, and extract its trip files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat_ws, lit
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.operators.joins import lookup_join
from spokecast.operators.staging import stage
from spokecast.sources import files, task_files
from spokecast.sources.csv_files import read_csv_files
from spokecast.sources.listings import list_files, repartition_by_size

# File name suffixes after YYYYMM, in priority order. The bike-share operator was renamed once.
ARCHIVE_SUFFIXES = (
    "-ostrel-tripdata.zip",
    "-brennow-tripdata.zip",
    "_brennow_tripdata.zip",
)
FIRST_MONTH, LAST_MONTH = "201501", "202509"


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ZIP files under a folder by relative ``archive_path``, without opening them."""
    listing = list_files(spark, folder, ".zip", recursive=True)
    return listing.withColumn("archive_path", col("name"))


def select_archives(
    archives: DataFrame,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    suffixes: Sequence[str] = ARCHIVE_SUFFIXES,
) -> DataFrame:
    """Return validly named archives, flagging the preferred one per feed and month ``is_chosen``.

    Only paths are read, so the archive contents are not shuffled.
    """
    candidates = archives.selectExpr(
        "archive_path",
        "regexp_extract(archive_path, '(?s)^(.*)/', 1) AS feed",
        "left(substring_index(archive_path, '/', -1), 6) AS archive_month",
        "substring(substring_index(archive_path, '/', -1), 7) AS ending",
    ).where(
        col("archive_month").rlike("^[0-9]{4}(0[1-9]|1[0-2])")
        & col("archive_month").between(first_month, last_month)
        & col("ending").isin(*suffixes)
    )
    suffix_rank = array_position(lit(list(suffixes)), col("ending"))
    best_rank = F.min(suffix_rank).over(Window.partitionBy("feed", "archive_month"))
    return candidates.withColumn("is_chosen", suffix_rank == best_rank).drop("ending")


def extract_members(chosen: DataFrame, landing: str) -> DataFrame:
    """Build a lazy plan that extracts archives. The input needs ``feed`` and ``archive_month``."""
    spark = chosen.sparkSession
    files.ensure_dir(spark, landing)
    if "zip_bytes" not in chosen.columns:
        chosen = repartition_by_size(chosen, "size")
    extract = partial(task_files.extract_archives, landing=files.to_uri(spark, landing))
    return chosen.mapInArrow(extract, from_arrow_schema(task_files.MEMBER_SCHEMA))


def extract_archives(
    archives: DataFrame, selection: DataFrame, landing: str
) -> DataFrame:
    """Eagerly extract the selected archives and return one row per trip file or unused archive.

    ``status`` is ``extracted``, ``superseded``, ``corrupt`` or ``no_csv``, and ``landed_as`` is the
    file's path relative to ``landing``. A file that already exists with the same content is
    reported but not rewritten, and a corrupt archive leaves no files behind.
    """
    selection = stage(selection)
    chosen = lookup_join(archives, selection, "archive_path").where("is_chosen")
    superseded = selection.where("NOT is_chosen").selectExpr(
        "archive_path", "archive_month", "'superseded' AS status"
    )
    return stage(
        extract_members(chosen, landing).unionByName(
            superseded, allowMissingColumns=True
        )
    )


def read_extracted_files(manifest: DataFrame, landing: str) -> DataFrame:
    """Read the extracted files as lines, with ``source_file`` ``<archive_path>/<member_name>``."""
    listing = manifest.where("status = 'extracted'").select(
        concat_ws("/", "archive_path", "member_name").alias("source_file"),
        lit(files.to_uri(manifest.sparkSession, landing)).alias("folder"),
        col("landed_as").alias("name"),
        col("byte_count").alias("size"),
    )
    return read_csv_files(listing)


def unclaimed_files(manifest: DataFrame, landing: str) -> DataFrame:
    """Return orphaned trip files: those in ``landing`` that belong to no selected archive."""
    landed_files = list_files(manifest.sparkSession, landing, ".csv", recursive=True)
    return landed_files.selectExpr("name AS landed_as").join(
        manifest, "landed_as", "left_anti"
    )
