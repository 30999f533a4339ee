"""A yearly table preserves up-to-date partitions and never exposes a partially applied update."""

import pytest
from pyspark.sql.functions import col

from spokecast.sources import files
from spokecast.sources.workspace import Workspace
from spokecast.sources.yearly import YearlyTable, compute_year_checksums
from tests.builders import Stopped, make_df, stop, collect_sorted, get_file_mtimes

ROWS = [("a", None, 2021), ("b", "x", 2022), ("b", "x", 2022), (None, None, 2023)]


@pytest.fixture
def table(spark, tmp_path):
    return YearlyTable(Workspace(spark, tmp_path), "table", ["name"])


@pytest.fixture
def update(spark, table):
    def update_table(rows, schema="name string, note string, year int"):
        """Update the table to match `rows` and return the years that were replaced."""
        expected_df = make_df(spark, rows, schema)
        checksums = compute_year_checksums(expected_df)
        stale_years = sorted(table.stale_years(checksums, expected_df))
        table.replace_years(
            stale_years, expected_df.filter(col("year").isin(stale_years)), checksums
        )
        assert collect_sorted(table.workspace.read_table("table")) == collect_sorted(
            expected_df
        )
        return stale_years

    return update_table


def test_replaces_only_changed_partitions(update, tmp_path):
    assert update(ROWS) == [2021, 2022, 2023]
    mtimes_2023 = get_file_mtimes(tmp_path / "table", "year=2023/*")
    assert update(ROWS[::-1]) == []
    assert update([(None, "a", 2021), *ROWS[2:], ("c", "", 2024)]) == [2021, 2022, 2024]
    assert update(ROWS[3:]) == [2021, 2022, 2024]
    assert get_file_mtimes(tmp_path / "table", "year=2023/*") == mtimes_2023
    assert not list(tmp_path.glob("_replaced/*/year=2023"))
    assert update(ROWS[3:], "name string, remark string, year int") == [2023]
    assert update([]) == [2023]


def test_missing_file_invalidates_partition_and_downstream_tables(
    update, table, tmp_path
):
    update(ROWS)
    original_versions = table.versions()
    next(tmp_path.glob("table/year=2022/part-*")).unlink()
    assert [
        year
        for year in original_versions
        if table.versions()[year] != original_versions[year]
    ] == [2022]
    assert update(ROWS) == [2022]


@pytest.mark.parametrize("renames", range(4))
def test_failure_at_any_rename_leaves_old_table_or_no_table(
    spark, update, tmp_path, monkeypatch, renames
):
    update(ROWS)
    old_rows = collect_sorted(spark.read.parquet(f"{tmp_path}/table"))
    new_rows = [*ROWS, ("c", "y", 2022)]
    side_effects = iter([*[files.move] * renames, stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "move", lambda *args: next(side_effects)(*args))
        update(new_rows)
    if renames:
        assert not (tmp_path / "table").exists()
    else:
        assert collect_sorted(spark.read.parquet(f"{tmp_path}/table")) == old_rows
    assert update(new_rows) == ([2021, 2022, 2023] if renames else [2022])
