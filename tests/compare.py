"""Helpers for comparing a job's result with its reference SQL query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokecast.definitions import build_sql


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(build_sql(name)).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return str(data_type).removeprefix("large_")


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _find_mismatched_indices(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> list[int]:
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(), expected.to_numpy(), 1e-9, 1e-9, equal_nan=True
        )
        nulls_match = actual.is_null().to_numpy() == expected.is_null().to_numpy()
        return np.flatnonzero(~(is_close & nulls_match)).tolist()
    if actual.equals(expected):
        return []
    pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return [index for index, (left, right) in enumerate(pairs) if left != right]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that the rows match in any order."""
    actual_columns, expected_columns = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        first_mismatch = _find_mismatched_indices(actual[name], expected[name])[:1]
        assert (
            not first_mismatch
        ), f"{name}: {actual.take(first_mismatch).to_pylist()} != {expected.take(first_mismatch).to_pylist()}"


def assert_matches_reference(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result matches the named reference query run on the same data."""
    assert_same_table(result.toArrow(), run_reference_query(name, data_dir))
