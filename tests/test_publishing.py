"""Tests for batch job outputs and for resuming interrupted runs."""

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from spokecast import cli
from spokecast.functions.calendar import year_period
from spokecast.plans import (
    baseline,
    deliveries,
    demand,
    end_to_end,
    evaluation,
    features,
    grid,
    ingestion,
    places,
    reports,
    siting,
)
from spokecast.schemas import TRIP_COLUMNS, WEATHER_COLUMNS
from spokecast.settings import Bounds, GridSpec, YearSplit
from spokecast.sources import files
from spokecast.sources.fingerprints import fingerprint
from spokecast.sources.tables import read_input, read_trips_in_periods
from spokecast.sources.upserts import PERIOD_CONF
from spokecast.sources.workspace import Workspace
from tests.builders import (
    OLD_HEADER,
    Stopped,
    read_csv_export,
    make_file_lines,
    make_df,
    make_old_format_line,
    payload,
    place,
    get_executed_plan,
    read_json_report,
    read_rows_by_year,
    stop,
    make_trip,
    collect_sorted,
    write_tables,
    get_file_mtimes,
)
from tests.compare import assert_matches_reference


def test_output_is_replaced_only_on_success_and_old_version_is_archived(
    spark, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    workspace.write_table("numbers", spark.range(1))
    with pytest.raises(Stopped):
        workspace.publish("numbers", stop)
    assert workspace.read_table("numbers").count() == 1

    assert workspace.write_table("numbers", spark.range(2)).count() == 2
    (archived_dir,) = tmp_path.glob("_replaced/numbers-*")
    assert pq.read_table(sorted(archived_dir.glob("part-*"))).num_rows == 1


def test_daily_table_is_sorted_and_exports_preview_and_summary(
    spark, sample_dir, tmp_path
):
    demand.daily_departures(spark, sample_dir, tmp_path)
    rows_by_year = read_rows_by_year(
        tmp_path / "daily_departures", "station_name", "date", "departure_count"
    )
    sorted_rows = sorted(row for rows in rows_by_year.values() for row in rows)
    for year, rows in rows_by_year.items():
        assert [row[:2] for row in rows] == [
            row[:2] for row in sorted_rows if row[1].year == year
        ]
    keys = [(name, str(date)) for name, date, _ in sorted_rows]
    preview = read_csv_export(tmp_path, "daily_departures_preview")
    assert [(row["station_name"], row["date"]) for row in preview] == keys[:1000]
    (summary,) = read_csv_export(tmp_path, "daily_departures_summary")
    assert int(summary["total_departures"]) == sum(count for *_, count in sorted_rows)


def test_grain_controls_whether_relocated_station_is_split(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips=[make_trip(lat=42.360), make_trip(lat=42.361)]
    )
    assert collect_sorted(
        demand.daily_departures(spark, data_dir), "departure_count"
    ) == [(1,), (1,)]
    by_name_df = demand.daily_departures(spark, data_dir, grain="name")
    assert collect_sorted(by_name_df, "departure_count") == [(2,)]


def test_reports_station_days_without_coordinates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, trips=[make_trip(), make_trip(lat=0.0), make_trip("Lost", lat=None)]
    )
    located_df = demand.station_days_located(spark, data_dir, tmp_path)
    assert collect_sorted(located_df, "latitude", "departure_count") == [(42.36, 2)]
    assert read_json_report(tmp_path, "station_days_located") == {
        "rows": 1,
        "rows_without_position": 1,
    }


def test_parsed_weather_is_reused_until_payload_is_changed_or_removed(spark, tmp_path):
    days = ["2023-12-31", "2024-01-01", "2024-01-02"]
    trips = [make_trip(start=f"{day} 08:00") for day in days]
    initial_payloads = [
        payload(1, days[:2], temperature_2m_mean=[1, 2]),
        payload(2, '{"error": true}'),
    ]
    data_dir = write_tables(tmp_path, trips=trips, weather_payloads=initial_payloads)
    features.station_days_weather(spark, data_dir, tmp_path)

    def rerun(payloads):
        write_tables(tmp_path, weather_payloads=payloads)
        joined_df = features.station_days_weather(spark, data_dir, tmp_path)
        mean_temps = [
            mean for _, mean in collect_sorted(joined_df, "date", "temperature_2m_mean")
        ]
        return mean_temps, read_json_report(tmp_path, "weather_progress")["parsed"]

    revised_payload = payload(
        3, days[1:2], fetched="2025-06-01", temperature_2m_mean=[5]
    )
    assert rerun([*initial_payloads, revised_payload]) == ([1, 5, None], 1)
    assert rerun([revised_payload, *initial_payloads]) == ([1, 5, None], 0)
    assert [
        row["request_id"] for row in read_csv_export(tmp_path, "unusable_payloads")
    ] == ["2"]
    assert read_json_report(tmp_path, "station_days_weather") == {
        "rows_with_weather": 2,
        "rows_without_weather": 1,
    }

    corrected_payload = payload(1, days, temperature_2m_mean=[9, 9, 9])
    assert rerun([corrected_payload, initial_payloads[1], revised_payload]) == (
        [9, 5, 9],
        3,
    )
    assert rerun([revised_payload]) == ([None, 5, None], 1)


def test_poi_features_are_recomputed_only_for_new_or_moved_stations_or_new_pois(
    spark, tmp_path
):
    initial_trips = [make_trip("Stays"), make_trip("Moves"), make_trip("Closes")]
    shops = [place(poi_id, 42.36, -71.09, shop="books") for poi_id in range(2)]
    data_dir = write_tables(tmp_path, trips=initial_trips, pois=shops[:1])
    places.station_poi_features(spark, data_dir, tmp_path)

    def rerun(**tables):
        stations_df = places.station_poi_features(
            spark, write_tables(tmp_path, **tables), tmp_path
        )
        shop_counts = dict(
            collect_sorted(stations_df, "station_name", "nearby_shops_count")
        )
        return shop_counts | read_json_report(tmp_path, "station_surroundings_progress")

    updated_trips = [
        make_trip("Stays"),
        make_trip("Moves", lat=42.4),
        make_trip("Opens"),
    ]
    assert rerun(trips=updated_trips) == {
        "Stays": 1,
        "Moves": 0,
        "Opens": 1,
        "done": 1,
        "remaining": 2,
    }
    assert rerun(pois=shops) == {
        "Stays": 2,
        "Moves": 0,
        "Opens": 2,
        "done": 0,
        "remaining": 3,
    }


def test_demand_and_grid_features_handle_missing_weather(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips=[make_trip(start="2023-07-04 08:00")])
    row = features.demand_features(spark, data_dir, tmp_path).first()
    assert (row.is_holiday, row.nearby_avg_popularity, row.rain_sum) == (1, 1, None)
    assert read_json_report(tmp_path, "demand_features")["holiday_pct"] == 100

    small_grid = GridSpec(Bounds(42.0, 42.2, -71.0, -70.7), 0.1)
    cells_df = grid.grid_scenario_features(
        spark, data_dir, tmp_path, small_grid, dt.date(2021, 12, 25)
    )
    assert collect_sorted(
        cells_df, "season", "is_weekend", "is_holiday", *WEATHER_COLUMNS
    ) == 6 * [("Winter", 1, 1, 28, 20, 24, 0, 0, 0, 0, 15, 25)]
    assert len(read_csv_export(tmp_path, "grid_scenario_preview")) == 6


def test_interrupted_pipeline_resumes_from_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(end_to_end, "publish_baseline", stop)
        end_to_end.files_to_forecast(spark, awkward_dir, tmp_path)

    monkeypatch.setattr(end_to_end, "publish_cleaned_trips", stop)
    monkeypatch.setattr(demand, "publish_daily", stop)
    result_df = end_to_end.files_to_forecast(spark, awkward_dir, tmp_path)
    assert_matches_reference(result_df, "files_to_forecast", awkward_dir)
    assert len(read_csv_export(tmp_path, "baseline_predictions")) == result_df.count()


def test_interrupted_feature_pipeline_resumes_and_preserves_daily_table(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(features, "publish_features", stop)
        end_to_end.files_to_features(spark, awkward_dir, tmp_path)
    (tmp_path / "demand_features" / "_temporary").mkdir(parents=True)

    with monkeypatch.context() as patch:
        patch.setattr(end_to_end, "publish_cleaned_trips", stop)
        patch.setattr(features, "publish_days_with_weather", stop)
        result_df = end_to_end.files_to_features(spark, awkward_dir, tmp_path)
    assert_matches_reference(result_df, "files_to_features", awkward_dir)

    daily_paths = set((tmp_path / "daily_departures").iterdir())
    end_to_end.files_to_forecast(spark, awkward_dir, tmp_path)
    assert set((tmp_path / "daily_departures").iterdir()) == daily_paths


@pytest.mark.parametrize(
    ("table", "folder"),
    [
        ("trips", "cleaned_trips"),
        ("cell_forecasts", "scored_grid"),
        ("station_forecasts", "own_forecasts/model_name=full"),
    ],
)
def test_uncommitted_table_raises_missing_input_error(spark, tmp_path, table, folder):
    (tmp_path / folder / "_temporary").mkdir(parents=True)
    with pytest.raises(files.MissingInputError, match=folder):
        read_input(spark, str(tmp_path), table)


def test_payload_must_be_single_json_value(spark, tmp_path):
    valid_json = '{"daily":{"time":["2024-01-01"],"rain_sum":[1]}}'
    suffixes = [
        ',"x":1',
        f",{valid_json}",
        ",null",
        "]",
        "}",
        '],"x":[1',
        ',"closed":true}',
        " x",
        ",",
    ]
    bodies = [
        f" {valid_json}\n",
        valid_json.replace("[1]", '"no list"'),
        *(valid_json + suffix for suffix in suffixes),
    ]
    payloads = [
        payload(request_id, body, str(request_id))
        for request_id, body in enumerate(bodies)
    ]
    weather_df = features.weather_days(
        spark, write_tables(tmp_path, weather_payloads=payloads)
    )
    assert collect_sorted(weather_df, "request_id", "rain_sum") == [(0, 1), (1, None)]


def test_fingerprint_changes_with_data_files_and_settings(spark, tmp_path):
    table_dir, seen = tmp_path / "table", set()
    (table_dir / "year=1").mkdir(parents=True)

    def has_new_fingerprint(settings=None):
        digest = fingerprint(
            spark, [str(table_dir), str(tmp_path / "absent")], settings
        )
        return digest not in seen and not seen.add(digest)

    assert (
        has_new_fingerprint()
        and has_new_fingerprint(YearSplit())
        and has_new_fingerprint(YearSplit(test_year=2023))
    )
    for name, text in [
        ("year=1/a", "one"),
        ("year=1/a", "two"),
        ("b", ""),
        ("../absent", "x"),
    ]:
        (table_dir / name).write_text(text)
        assert has_new_fingerprint()
    (table_dir / "year=1/a").rename(table_dir / "year=1/c")
    assert has_new_fingerprint()
    (table_dir / "_note").write_text("hidden")
    assert not has_new_fingerprint()


def test_pipeline_rewrites_outputs_only_when_inputs_change(spark, tmp_path):
    def make_trip_lines(count):
        return make_file_lines("a.csv", OLD_HEADER, *[make_old_format_line()] * count)

    def run_pipeline(**tables):
        write_tables(tmp_path, **tables)
        features_df = end_to_end.files_to_features(spark, str(tmp_path), tmp_path)
        return collect_sorted(features_df, "departure_count", "nearby_shops_count")

    assert run_pipeline(trip_csv_lines=make_trip_lines(1), pois=[]) == [(1, 0)]
    initial_mtimes = get_file_mtimes(tmp_path)
    assert run_pipeline() == [(1, 0)]
    features.stored_features(
        Workspace(spark, tmp_path), str(tmp_path), with_places=True
    )
    assert get_file_mtimes(tmp_path) == initial_mtimes

    base_feature_mtimes = get_file_mtimes(tmp_path / "demand_features")
    assert run_pipeline(pois=[place(1, 42.36, -71.09, shop="books")]) == [(1, 1)]
    assert get_file_mtimes(tmp_path / "demand_features") == base_feature_mtimes
    assert run_pipeline(trip_csv_lines=make_trip_lines(2)) == [(2, 1)]


def test_single_year_report_prunes_cleaned_trip_partitions(spark, tmp_path):
    lines = make_file_lines(
        "a.csv",
        OLD_HEADER,
        make_old_format_line(),
        make_old_format_line(start="2023-07-15 09:00:00"),
    )
    ingestion.clean_trip_files(
        spark, write_tables(tmp_path, trip_csv_lines=lines), tmp_path
    )
    profile_df = reports.typical_hourly_profile(spark, str(tmp_path))
    assert collect_sorted(profile_df, "hour") == [(8,)]
    trips_df = read_trips_in_periods(spark, str(tmp_path), year_period(2024))
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2024", get_executed_plan(trips_df)
    )
    assert (
        trips_df.columns
        == read_input(spark, str(tmp_path), "trips").columns
        == [*TRIP_COLUMNS]
    )


def test_stage_raises_when_upstream_output_is_missing(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(end_to_end, "publish_cleaned_trips", lambda *_: None)
    with pytest.raises(files.MissingInputError, match="cleaned_trips"):
        end_to_end.files_to_features(spark, awkward_dir, tmp_path)


def test_merge_deliveries_is_idempotent_across_replays_and_failures(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(spark, tmp_path)
    first_batch = [
        make_trip(start=f"{year}-07-15 08:00", source_file="a.csv")
        for year in (2022, 2023)
    ]
    second_batch = [
        make_trip(start=f"{year}-07-15 09:00", source_file="b.csv")
        for year in (2023, 2024)
    ]
    null_station_batch = [make_trip(None, source_file="c.csv")]

    deliveries.merge_deliveries(workspace, make_df(spark, first_batch, "trips"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "commit_text", stop)
        deliveries.merge_deliveries(workspace, make_df(spark, second_batch, "trips"))
    table = deliveries.open_count_table(workspace)
    assert collect_sorted(table.read(), "departure_count") == [(1,), (1,)]

    for batch in (first_batch + second_batch + null_station_batch, second_batch):
        deliveries.merge_deliveries(workspace, make_df(spark, batch, "trips"))
    counts = [row[2:] for row in collect_sorted(table.read())]
    assert counts == [(1, 1, "a.csv"), (2, 2, "b.csv"), (1, 1, "b.csv")]
    assert collect_sorted(deliveries.get_merged_deliveries(workspace)) == [
        ("a.csv",),
        ("b.csv",),
        ("c.csv",),
    ]
    rewritten_partitions = {
        path.name for path in tmp_path.glob("merged_departures/version=1/part=*")
    }
    assert rewritten_partitions == {"part=202307", "part=202407"}

    assert table.superseded_folders() == []
    deliveries.merge_deliveries(
        workspace, make_df(spark, [make_trip(source_file="d.csv")], "trips")
    )
    assert table.superseded_folders() == [f"{table.path}/version=0/part=202307"]


def test_table_keeps_its_original_partition_granularity(spark, tmp_path):
    daily_session = spark.newSession()
    daily_session.conf.set(PERIOD_CONF, "day")
    first_batch = [
        make_trip(start=f"2024-07-{day} 08:00", source_file="a.csv") for day in (15, 16)
    ]
    deliveries.merge_deliveries(
        Workspace(daily_session, tmp_path), make_df(daily_session, first_batch, "trips")
    )
    deliveries.merge_deliveries(
        Workspace(spark, tmp_path), make_df(spark, [make_trip()], "trips")
    )

    rewritten_partitions = [
        path.name for path in tmp_path.glob("merged_departures/version=1/part=*")
    ]
    assert rewritten_partitions == ["part=20240715"]
    counts_df = deliveries.open_count_table(Workspace(spark, tmp_path)).read()
    assert [row[2] for row in collect_sorted(counts_df)] == [2, 1]


def test_baseline_forecast_matches_expected_values(spark, tmp_path):
    counts = {("A", 2015): 100, ("A", 2020): 999, ("A", 2023): 120, ("B", 2023): 60}
    counts |= {(name, 2024): 10 for name in "ABC"}
    trips = [
        make_trip(name, f"{year}-07-01 08:00")
        for name, year in Counter(counts).elements()
    ]
    forecast_df = baseline.baseline_forecast(
        spark, write_tables(tmp_path, trips=trips), tmp_path
    )
    assert collect_sorted(
        forecast_df, "station_name", "predicted_departure_count", "is_valid"
    ) == [
        ("A", pytest.approx(198 * 220 / 280), True),
        ("B", pytest.approx(198 * 60 / 280), True),
        ("C", 0, False),
    ]
    (metrics,) = read_csv_export(tmp_path, "baseline_metrics")
    assert (metrics["valid_records"], metrics["skipped_records"]) == ("2", "1")
    assert float(metrics["total_predicted"]) == pytest.approx(198)


def test_metrics_from_csv_forecasts_match_expected_values(spark, tmp_path):
    trips = [
        make_trip(name)
        for name, n in {"A": 10, "B ": 20, "C": 30}.items()
        for _ in range(n)
    ]
    (tmp_path / "station_forecasts.csv").write_text(
        "model_name,station_name,forecast_date,predicted_departures\n"
        "m,A,2024-07-15,12\nm,B ,2024-07-15,18\nm,C,2024-07-15,36\nm,D,2024-07-15,1\n"
    )
    metrics_df = evaluation.forecast_metrics(
        spark, write_tables(tmp_path, trips=trips), tmp_path
    )
    (actual,) = collect_sorted(
        metrics_df, "mae", "rmse", "r2", "mape", "mpe", "overall_accuracy", "median_ae"
    )
    assert actual == pytest.approx(
        (3.3333, 3.8297, 0.78, 16.6667, 10, 83.3333, 2), abs=1e-4
    )
    assert read_csv_export(tmp_path, "forecast_metrics")[0]["skipped_records"] == "1"


def test_siting_exports_are_sorted_best_first(spark, sample_dir, tmp_path):
    siting.cell_demand_comparison(spark, sample_dir, tmp_path)
    predictions = [
        float(row["predicted_demand"])
        for row in read_csv_export(tmp_path, "cell_comparison")
    ]
    assert predictions == sorted(predictions, reverse=True)

    candidates_df = siting.expansion_opportunities(spark, sample_dir, tmp_path)
    ranked_cells = collect_sorted(candidates_df, "opportunity_rank", "cell_id")
    report = read_json_report(tmp_path, "expansion_opportunities")
    assert (
        report["candidates"]
        == len(read_csv_export(tmp_path, "expansion_opportunities"))
        == len(ranked_cells)
    )
    assert report["best_cells"] == [cell_id for _, cell_id in ranked_cells[:20]]


def test_station_on_cell_upper_bound_is_reported_as_unmatched(spark, tmp_path):
    trips = [make_trip("Lower", lat=42.36), make_trip("Upper", lat=42.37)]
    cells = [(1, 42.36, 42.37, -71.1, -71.0, 5.0)]
    data_dir = write_tables(tmp_path, trips=trips, cell_forecasts=cells)
    assert (
        siting.cell_demand_comparison(spark, data_dir, tmp_path).first().station_count
        == 1
    )
    assert [
        row["station_name"] for row in read_csv_export(tmp_path, "stations_in_no_cell")
    ] == ["Upper"]


def test_cli_passes_options_to_job(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, trips=[make_trip(), make_trip("Far", lat=42.49)])
    options = ["--out-dir", data_dir, "--period", "hourly"]
    assert cli.main(["publish_departures", data_dir, *options]) == 0
    assert "|hourly|" in capsys.readouterr().out
    assert (tmp_path / "hourly_departures").exists()
    assert not (tmp_path / "daily_departures").exists()

    options = [
        "--grid",
        '{"step": 0.1}',
        "--out-dir",
        data_dir,
        "--save",
        f"{data_dir}/cells",
    ]
    assert cli.main(["grid_actual_demand", data_dir, *options]) == 0
    assert spark.read.parquet(f"{data_dir}/cells").count() == 4
    assert read_json_report(tmp_path, "grid_stations") == {
        "stations_assigned": 1,
        "stations_off_grid": 1,
    }

    assert cli.main(["park_areas", data_dir]) == 1
    assert "'pois' is missing" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(["grid_actual_demand", data_dir, "--grid", '{"stride": 1}'])
