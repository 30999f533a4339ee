"""End-to-end tests of the README workflow, from ZIP archives to site selection in one directory."""

import shutil
import zipfile

import numpy as np
import pandas as pd
import pytest

from spokecast import cli
from spokecast.plans import end_to_end, training
from spokecast.schemas import WEATHER_COLUMNS
from spokecast.settings import Boosting
from tests.builders import (
    OLD_HEADER,
    read_csv_export,
    make_old_format_line,
    collect_sorted,
    write_tables,
    make_zip,
)
from tests.compare import run_reference_query

FEW_TREES_PARAMS = Boosting(trees=3)


def make_archive(name, *lines):
    return make_zip((name, "\n".join(lines)))


def test_each_job_reads_upstream_outputs(spark, sample_dir, tmp_path):
    for table in ("weather_payloads.parquet", "pois.parquet"):
        shutil.copyfile(f"{sample_dir}/{table}", tmp_path / table)
    lines = pd.read_parquet(f"{sample_dir}/trip_csv_lines.parquet").sort_values(
        "line_no"
    )
    for feed in ("north", "south"):
        feed_dir = tmp_path / "trip_archives" / feed
        feed_dir.mkdir(parents=True)
        for name, file_lines in lines.groupby("source_file"):
            with zipfile.ZipFile(
                feed_dir / f"{name[:6]}-ostrel-tripdata.zip", "a"
            ) as archive:
                archive.writestr(name, "\n".join(file_lines.line_text))

    def run_and_publish(job, *options):
        assert (
            cli.main(
                [job, str(tmp_path), "--out-dir", str(tmp_path), "--show=0", *options]
            )
            == 0
        )

    def run_and_read_result(job):
        assert cli.main([job, str(tmp_path), "--save", str(tmp_path / job)]) == 0
        return pd.read_parquet(tmp_path / job)

    run_and_publish("unpack_trip_archives")
    run_and_publish("files_to_features")
    feeds = (
        pd.read_parquet(tmp_path / "cleaned_trips").source_file.str.split("/").str[0]
    )
    assert feeds.value_counts(normalize=True).to_dict() == {
        "feed=north": 0.5,
        "feed=south": 0.5,
    }

    run_and_publish("baseline_forecast")
    run_and_publish("baseline_forecast")
    run_and_publish(
        "train_stored_features",
        "--feature-set",
        "poi_only",
        "--boosting",
        '{"trees": 3}',
    )
    rmse_rows = run_and_read_result("model_comparison").query("metric == 'rmse'")
    assert dict(zip(rmse_rows.base_model, rmse_rows.base_value, strict=True)) == {
        model: pytest.approx(
            float(read_csv_export(tmp_path, f"{model}_metrics")[0]["rmse"])
        )
        for model in ("baseline", "poi_only")
    }

    run_and_publish("grid_demand_scoring")
    candidate_ids = [
        int(cell["grid_id"]) for cell in read_csv_export(tmp_path, "grid_opportunities")
    ]
    selected_ids = (
        run_and_read_result("spaced_site_selection")
        .sort_values("pick_order")
        .cell_id.tolist()
    )
    assert selected_ids[0] == candidate_ids[0]
    assert set(selected_ids) <= set(candidate_ids)


def test_archives_to_predictions_end_to_end(spark, sample_dir, tmp_path, monkeypatch):
    lines = pd.read_parquet(f"{sample_dir}/trip_csv_lines.parquet").sort_values(
        "line_no"
    )
    archives = [
        (
            f"{i}/201501-ostrel-tripdata.zip",
            make_archive(f"t{name[-4:]}", *file_lines.line_text),
        )
        for i, (name, file_lines) in enumerate(lines.groupby("source_file"))
    ]
    corrupt_archive = ("x/201501-ostrel-tripdata.zip", b"made up for the test")
    data_dir = write_tables(tmp_path, trip_archives=[*archives, corrupt_archive])
    result_df = end_to_end.archives_to_predictions(
        spark, data_dir, tmp_path, FEW_TREES_PARAMS
    )

    expected = run_reference_query("files_to_features", sample_dir).to_pandas()
    expected = expected.query("2015 <= year <= 2024 and year != 2020").set_index(
        ["station_name", "date"]
    )
    actual = result_df.toArrow().to_pandas().set_index(expected.index.names)
    numeric_cols = ["latitude", "longitude", "nearby_avg_popularity", "departure_count"]
    pd.testing.assert_frame_equal(
        actual[numeric_cols], expected[numeric_cols], check_like=True
    )
    train = actual.query("split == 'train'")
    assert len(train) == (expected.year < 2024).sum()
    errors = train.predicted_departure_count - train.departure_count
    assert (errors**2).mean() < train.departure_count.var(ddof=0)
    importances = read_csv_export(tmp_path / "without_weather", "location_importances")
    used_features = {row["feature"] for row in importances}
    assert len(used_features - set(WEATHER_COLUMNS)) == len(used_features) == 9
    assert len(read_csv_export(tmp_path, "corrupt_archives")) == 1

    for step in ("land_archives", "publish_cleaned_trips"):
        monkeypatch.delattr(end_to_end, step)
    monkeypatch.delattr(training, "publish_model")
    rerun_df = end_to_end.archives_to_predictions(
        spark, data_dir, tmp_path, FEW_TREES_PARAMS
    )
    assert collect_sorted(rerun_df) == collect_sorted(result_df)


def test_predictions_are_null_without_training_years(spark, tmp_path):
    archive = make_archive("trips 12:00 [a].csv", OLD_HEADER, make_old_format_line())
    data_dir = write_tables(
        tmp_path, trip_archives=[("x/202407-ostrel-tripdata.zip", archive)]
    )
    result_df = end_to_end.archives_to_predictions(
        spark, data_dir, boosting=FEW_TREES_PARAMS
    )
    assert collect_sorted(result_df, "split", "predicted_departure_count") == [
        ("test", None)
    ]


def test_files_to_sites_end_to_end(spark, sample_dir, tmp_path, monkeypatch):
    result_df = end_to_end.files_to_sites(
        spark, sample_dir, tmp_path, boosting=FEW_TREES_PARAMS
    )
    cells = result_df.toArrow().to_pandas().sort_values("grid_id")
    assert cells.grid_id.tolist() == list(range(1892))
    assert cells.predicted_demand.corr(cells.actual_demand) > 0
    station_days = (
        run_reference_query("files_to_features", sample_dir)
        .to_pandas()
        .query("year == 2024")
    )
    on_grid = station_days.query(
        "42.227 <= latitude < 42.4205 and -71.191 <= longitude < -70.993"
    )
    station_means = on_grid.groupby("station_name").departure_count.mean()
    assert cells.actual_demand.sum() == pytest.approx(station_means.sum())
    assert cells.station_count.sum() == len(station_means)

    ranks = cells[["predicted_demand", "station_count"]].rank(
        method="first", ascending=False
    )
    assert np.array_equal(cells[["predicted_rank", "station_rank"]], ranks)
    overlap_labels = np.array(["neither", "stations_only", "predicted_only", "both"])
    for k in (20, 100):
        assert (cells[f"top{k}_side"] == overlap_labels[(ranks <= k) @ [2, 1]]).all()
    overlap = [
        row
        for row in read_csv_export(tmp_path, "top_cell_overlap")
        if row["k"] == "100"
    ]
    assert len(overlap) == (cells.top100_side == "both").sum()
    assert "nearby_shops_count" in read_csv_export(tmp_path, "grid_comparison")[0]

    monkeypatch.delattr(training, "publish_model")
    rerun_df = end_to_end.files_to_sites(
        spark, sample_dir, tmp_path, boosting=FEW_TREES_PARAMS
    )
    assert collect_sorted(rerun_df) == collect_sorted(result_df)
