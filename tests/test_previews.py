"""Tests that a CSV preview contains a table's first rows and sorts only the stations it includes."""

import pytest

from spokecast.sources import workspace
from tests.builders import read_csv_export, make_df

ROWS = [
    (name, day)
    for name in (None, "Ferry Slip", "Mill Pond", "Écluse")
    for day in (1, 2, 3)
]


@pytest.mark.parametrize(
    ("first", "sorted_rows"), [(2, 3), (3, 3), (4, 6), (9, 9), (20, 12)]
)
def test_preview_sorts_only_included_stations(
    spark, tmp_path, monkeypatch, first, sorted_rows
):
    original_sort, row_counts = workspace._sorted, []

    def sort_spy(df, sort_columns):
        row_counts.append(df.count())
        return original_sort(df, sort_columns)

    monkeypatch.setattr(workspace, "_sorted", sort_spy)
    input_df = make_df(spark, ROWS[::-1], "station_name string, day int")
    workspace.Workspace(spark, tmp_path).write_csv(
        "days", input_df, input_df.columns, first=first
    )
    actual_rows = [
        (row["station_name"] or None, int(row["day"]))
        for row in read_csv_export(tmp_path, "days")
    ]
    assert actual_rows == ROWS[:first]
    assert row_counts == [sorted_rows]
