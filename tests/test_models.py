"""The demand models: held-out accuracy, no leakage, and saving and loading."""

import datetime as dt
import inspect
import itertools
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, expr

from spokecast.catalog import get_jobs
from spokecast.models import boosting, matrix
from spokecast.plans import evaluation, grid, monitoring, outlook, training
from spokecast.plans.features import stored_features
from spokecast.schemas import SURROUNDINGS_COLUMNS, WEATHER_COLUMNS
from spokecast.session import run_concurrently
from spokecast.settings import Boosting, YearSplit
from spokecast.sources.files import MissingInputError
from spokecast.sources.workspace import Workspace
from tests.builders import (
    read_csv_export,
    make_df,
    payload,
    make_trip,
    collect_sorted,
    write_tables,
    get_file_mtimes,
)
from tests.compare import assert_same_table, run_reference_query

FEW_TREES_PARAMS = Boosting(trees=2)
# Fewer, larger steps reach about the accuracy of the full schedule in a fraction of its time.
SHORT_TRAINING_PARAMS = Boosting(trees=20, rate=0.25)
# Without sampling, one tree learns a few rows exactly.
OVERFIT_PARAMS = Boosting(trees=1, row_sample=1, feature_sample=1, min_leaf_rows=1)
KEYS = ["station_name", "date"]


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def results(spark, sample_dir, out_dir):
    """The results of the model jobs in one folder. The later ones must not fit anything again."""

    def run(job):
        return (
            job.__name__,
            job(spark, sample_dir, out_dir, boosting=SHORT_TRAINING_PARAMS)
            .toArrow()
            .to_pandas(),
        )

    def run_all(*chosen):
        return dict(run_concurrently(spark, *(partial(run, job) for job in chosen)))

    store = partial(stored_features, Workspace(spark, out_dir), sample_dir)
    run_concurrently(
        spark, partial(store, with_places=False), partial(store, with_places=True)
    )
    trained = run_all(
        training.demand_model_location,
        training.demand_model_no_location,
        training.demand_model_poi_only,
        training.demand_model_full,
        training.hourly_demand_model,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(training, "fit_demand_model")
        patch.delattr(training, "fit_demand_models")
        patch.delattr("spokecast.plans.features.build_features")
        analyses = run_all(
            training.feature_set_ablation,
            training.feature_importance,
            training.trained_model_comparison,
            training.demand_learning_curve,
            grid.grid_demand_scoring,
            monitoring.saved_model_validation,
            outlook.station_demand_outlook,
        )
        return trained | analyses | run_all(monitoring.own_forecast_diagnosis)


@pytest.fixture(scope="module")
def expected(sample_dir):
    """The training and the test rows, by SQL."""
    rows = run_reference_query("model_matrix", sample_dir).to_pandas()
    return rows[rows.split == "train"], rows[rows.split == "test"]


@pytest.fixture(scope="module")
def features(spark, sample_dir, out_dir):
    return stored_features(Workspace(spark, out_dir), sample_dir, with_places=False)


def rmse(predicted, actual):
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


@pytest.mark.parametrize("feature_set", matrix.DAILY_FEATURE_SETS)
def test_held_out_accuracy(results, expected, out_dir, feature_set):
    train, test = expected
    job = f"demand_model_{feature_set}"
    scored = results[job].merge(test, on=[*KEYS, "departure_count"], validate="1:1")
    assert len(scored) == len(results[job]) == len(test)

    error = rmse(scored.predicted_departure_count, scored.departure_count)
    error_of_mean = rmse(train.departure_count.mean(), test.departure_count)
    assert error <= error_of_mean * (1.1 if feature_set == "no_location" else 0.95)
    assert scored.predicted_departure_count.corr(scored.departure_count) > 0

    (metrics,) = read_csv_export(out_dir, f"{feature_set}_metrics")
    assert float(metrics["rmse"]) == pytest.approx(error)
    assert len(read_csv_export(out_dir, f"{feature_set}_predictions")) == len(test)

    row = results["feature_set_ablation"].set_index("feature_set").loc[feature_set]
    assert (row.train_rows, row.test_rows) == (len(train), len(test))
    assert (row.rmse, row.mean_rmse) == pytest.approx((error, error_of_mean))


def test_position_and_surroundings_improve_on_the_control(results):
    assert (
        results["feature_set_ablation"].set_index("feature_set").rmse.idxmax()
        == "no_location"
    )


def test_importances_are_shares_in_rank_order(results, out_dir):
    ranking = results["feature_importance"]
    assert ranking.category.value_counts().to_dict() == {
        "Weather": 36,
        "Temporal": 24,
        "POI": 20,
        "Location": 6,
    }
    for name, rows in ranking.sort_values("importance_rank").groupby("feature_set"):
        assert set(rows.feature) == set(matrix.FEATURE_SETS[name])
        assert rows.importance.sum() == pytest.approx(1)
        assert rows.importance.is_monotonic_decreasing
        export = read_csv_export(out_dir, f"{name}_importances")
        assert [row["feature"] for row in export] == list(rows.feature)


def test_the_hourly_model(results, sample_dir, expected):
    hours = run_reference_query("hourly_departures", sample_dir).to_pandas()
    train, test = (hours.merge(days[KEYS]) for days in expected)
    scored = results["hourly_demand_model"]
    assert len(scored) == len(scored.merge(test)) == len(test)
    predicted = scored.predicted_departure_count
    actual = scored.departure_count
    assert predicted.min() >= 0
    assert predicted.corr(actual) > 0
    assert rmse(predicted, actual) <= 1.05 * rmse(train.departure_count.mean(), actual)


def test_the_learning_curve_ends_at_the_published_model(results):
    curve = results["demand_learning_curve"].sort_values("trees")
    assert curve.trees.tolist() == list(range(1, SHORT_TRAINING_PARAMS.trees + 1))
    assert curve.train_rmse.iloc[-1] < curve.train_rmse.iloc[0]
    assert curve[curve.is_best].test_rmse.tolist() == [curve.test_rmse.min()]
    final = rmse(results["demand_model_location"].error, 0)
    assert curve.test_rmse.iloc[-1] == pytest.approx(final, rel=0.01)


def test_trained_models_are_compared_with_the_baseline(results):
    gains = results["trained_model_comparison"]
    assert len(gains) == 5 * 4 * 7
    errors = gains[gains.metric == "rmse"]
    assert set(errors.base_model) == {"baseline", *matrix.DAILY_FEATURE_SETS}
    assert ((errors.gain_pct > 0) == (errors.other_value < errors.base_value)).all()


def test_grid_scoring(results, sample_dir, out_dir):
    cells = results["grid_demand_scoring"].sort_values("grid_id", ignore_index=True)
    observed = (
        run_reference_query("grid_actual_demand", sample_dir)
        .sort_by("grid_id")
        .to_pandas()
    )
    assert np.allclose(cells[observed.columns], observed)
    assert cells.predicted_demand.min() >= 0
    assert cells.predicted_demand.corr(cells.actual_demand) > 0

    is_high = cells.predicted_demand > cells.predicted_demand.quantile(0.75)
    assert (cells.is_opportunity == (is_high & (cells.station_count == 0))).all()
    export = read_csv_export(out_dir, "grid_opportunities")
    assert len(export) == cells.is_opportunity.sum()

    nearby = run_reference_query("grid_poi_features", sample_dir).to_pandas()
    alike = cells.merge(nearby, on="grid_id").groupby(list(SURROUNDINGS_COLUMNS))
    assert alike.predicted_demand.nunique().max() == 1


def test_the_grid_can_be_scored_with_another_jobs_model(
    spark, results, sample_dir, out_dir
):
    saved = str(out_dir / "poi_only_model")
    cells = grid.grid_demand_scoring(spark, sample_dir, model_dir=saved)
    own = results["grid_demand_scoring"].sort_values("grid_id").predicted_demand
    assert np.allclose(
        [row[1] for row in collect_sorted(cells, "grid_id", "predicted_demand")], own
    )


def test_a_reloaded_model_predicts_the_same(spark, results, features, out_dir):
    model = boosting.load_model(spark, str(out_dir / "location_model"))
    again = boosting.predict(model, features.where("year = 2024"), clip=True)
    columns = [*KEYS, "predicted_departure_count"]
    published = results["demand_model_location"][columns]
    assert collect_sorted(again, *columns) == sorted(map(tuple, published.values))


def test_rows_outside_training_and_partitioning_leave_the_model_unchanged(
    spark, features
):
    untouched = "year < 2024 AND year != 2020"
    altered = features.repartition(5).withColumns(
        {
            name: expr(f"IF({untouched}, {name}, 999)")
            for name in ("departure_count", *WEATHER_COLUMNS)
        }
    )

    def predictions(rows):
        model = training.Experiment.prepare(rows).fit("location", FEW_TREES_PARAMS)
        return collect_sorted(
            boosting.predict(model, features), *KEYS, "predicted_departure_count"
        )

    assert predictions(features) == predictions(altered)


def test_missing_weather_takes_the_exact_training_median(spark):
    values = [
        (2015, 1.0),
        (2016, 2.0),
        (2017, 3.0),
        (2023, 10.0),
        (2020, 500.0),
        (2014, 500.0),
    ]
    rows = [
        ("A", dt.date(year, 1, 1), 1, *[value] * 9)
        for year, value in [*values, (2024, None)]
    ]
    weather = ", ".join(f"{name} double" for name in WEATHER_COLUMNS)
    days = make_df(
        spark, rows, f"station_name string, date date, departure_count int, {weather}"
    )
    filled = matrix.model_matrix(matrix.split_by_year(days), ["rain_sum"])
    assert collect_sorted(filled.where("split = 'test'"), "rain_sum") == [(2.5,)]


def test_another_year_can_be_held_out(spark, sample_dir, features):
    split = YearSplit(test_year=2023, skipped_years=())
    scored = training.demand_model_location(
        spark, sample_dir, boosting=FEW_TREES_PARAMS, split=split
    )
    assert collect_sorted(scored, *KEYS) == collect_sorted(
        features.where("year = 2023"), *KEYS
    )


def test_a_model_without_training_rows_predicts_zero(features):
    model = boosting.fit_demand_model(features.limit(0), "location", FEW_TREES_PARAMS)
    predictions = boosting.predict(model, features).select("predicted_departure_count")
    assert collect_sorted(predictions.distinct()) == [(0,)]


def test_training_from_a_stored_feature_table(spark, features, out_dir, tmp_path):
    (tmp_path / "demand_features").symlink_to(out_dir / "demand_features")
    scored = training.train_stored_features(
        spark, tmp_path, tmp_path, "no_location", FEW_TREES_PARAMS
    )
    assert scored.count() == features.where("year = 2024").count()
    with pytest.raises(MissingInputError, match="demand_features_poi"):
        training.train_stored_features(spark, tmp_path, tmp_path, "full")
    with pytest.raises(MissingInputError, match="model is missing"):
        boosting.load_model(spark, str(tmp_path / "full_model"))


def test_every_job_defaults_to_the_full_schedule():
    parameters = (inspect.signature(job).parameters for job in get_jobs().values())
    defaults = [each["boosting"].default for each in parameters if "boosting" in each]
    assert len(defaults) == 16
    assert set(defaults) == {
        Boosting(500, 5, 0.05, row_sample=0.8, feature_sample=0.8, seed=42)
    }


@pytest.mark.parametrize(("rate", "trees"), [(0.05, 30), (0.25, 8)])
def test_importances_are_shares_of_the_error_reduction(spark, rate, trees):
    flags = list(itertools.product((0, 1), repeat=2)) * 10
    rows = [(1, 1, 0, "Winter", *both, 11 * both[0] + 10 * both[1]) for both in flags]
    schema = """month int, day int, day_of_week int, season string, is_weekend int, is_holiday int,
        departure_count int"""
    stumps = Boosting(trees, depth=1, rate=rate, row_sample=1, feature_sample=1)
    model = boosting.fit_demand_model(make_df(spark, rows, schema), "poi_only", stumps)
    shares = dict(
        collect_sorted(
            boosting.compute_feature_importances(spark, model), "feature", "importance"
        )
    )
    unused = dict.fromkeys(matrix.TEMPORAL_FEATURES, 0)
    assert shares == pytest.approx(
        unused | {"is_weekend": 0.548, "is_holiday": 0.452}, abs=0.001
    )


def test_a_saved_model_of_other_settings_is_used_and_left_unchanged(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(MissingInputError, match="model is missing"):
        grid.grid_demand_scoring(
            spark, awkward_dir, model_dir=str(tmp_path / "poi_only_model")
        )

    def saved_files():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("poi_only_model/**/*")
        }

    first = collect_sorted(
        grid.grid_demand_scoring(
            spark, awkward_dir, tmp_path, boosting=FEW_TREES_PARAMS
        )
    )
    saved = saved_files()
    assert (
        collect_sorted(grid.grid_demand_scoring(spark, awkward_dir, tmp_path)) == first
    )
    curve = training.demand_learning_curve(
        spark, awkward_dir, tmp_path, "poi_only", Boosting(1)
    )
    assert curve.count() == 1
    assert saved_files() == saved != {}


def test_a_model_is_fitted_again_when_its_training_rows_change(
    spark, features, tmp_path
):
    def first_prediction(rows):
        experiment = training.Experiment.prepare(rows)
        workspace = Workspace(spark, tmp_path)
        model = training.load_or_fit_model(
            workspace, experiment, "no_location", FEW_TREES_PARAMS
        )
        return collect_sorted(
            experiment.score("no_location", model), *KEYS, "predicted_departure_count"
        )[0]

    doubled = features.withColumn("departure_count", 2 * col("departure_count"))
    assert first_prediction(features)[-1] * 2 == pytest.approx(
        first_prediction(doubled)[-1]
    )


def test_a_model_job_follows_new_trips_and_an_unchanged_restart_fits_nothing(
    spark, tmp_path, monkeypatch
):
    def run():
        scored = training.demand_model_location(
            spark, str(tmp_path), tmp_path, OVERFIT_PARAMS
        )
        return collect_sorted(scored, "departure_count", "predicted_departure_count")

    for copies in (1, 2):
        write_tables(
            tmp_path, trips=[make_trip(start="2023-07-15"), make_trip()] * copies
        )
        assert run() == [(copies, copies)]
    monkeypatch.delattr(training, "fit_demand_model")
    monkeypatch.delattr("spokecast.plans.features.build_features")
    assert run() == [(2, 2)]


def test_the_outlook_covers_every_active_station_and_day(results, sample_dir, expected):
    days = run_reference_query("demand_features", sample_dir).to_pandas()
    found = results["station_demand_outlook"].set_index(KEYS)
    dates = [dt.date(2025, 1, 1) + dt.timedelta(days) for days in range(273)]
    active = sorted(set(days.query("year == 2024").station_name))
    assert sorted(found.index) == list(itertools.product(active, dates))
    readings = (
        run_reference_query("weather_days", sample_dir).to_pandas().set_index(KEYS)
    )
    assert (found.has_weather == found.index.isin(readings.index)).all()

    known = days.set_index(KEYS).join(found, how="inner", rsuffix="_ahead")
    for name in ("latitude", "longitude", "nearby_avg_popularity", "is_holiday"):
        assert np.allclose(known[name], known[f"{name}_ahead"])
    by_mean = rmse(expected[0].departure_count.mean(), known.departure_count)
    assert rmse(known.predicted_departure_count, known.departure_count) < by_mean


def test_an_outlook_on_past_days_repeats_the_models_own_predictions(spark, tmp_path):
    trips = [
        make_trip(start=f"{year}-07-{day}")
        for year in (2023, 2024)
        for day in (13, 15, 15)
    ]
    payloads = [
        payload(1, ["2023-07-13", "2023-07-15", "2024-07-14"], rain_sum=[9, 0, None])
    ]
    data_dir = write_tables(tmp_path, trips=trips, weather_payloads=payloads)
    own = training.demand_model_location(spark, data_dir, tmp_path, OVERFIT_PARAMS)
    model = get_file_mtimes(tmp_path / "location_model")

    period = dt.date(2024, 7, 13), dt.date(2024, 7, 15)
    ahead = outlook.station_demand_outlook(spark, data_dir, tmp_path, *period)
    assert [flag for _, flag in collect_sorted(ahead, "date", "has_weather")] == [
        False,
        True,
        False,
    ]
    prediction = ("date", "predicted_departure_count")
    assert (
        collect_sorted(ahead, *prediction)[::2]
        == collect_sorted(own, *prediction)
        == [*zip(period, (1, 2))]
    )
    assert get_file_mtimes(tmp_path / "location_model") == model
    errors = dict(
        collect_sorted(
            evaluation.forecast_metrics(spark, data_dir), "model_name", "mae"
        )
    )
    assert errors[outlook.MODEL_NAME] == errors["location"]
    with pytest.raises(ValueError, match="ends before it starts"):
        outlook.station_demand_outlook(spark, data_dir, tmp_path, *period[::-1])


def test_saved_models_are_validated_by_month_and_on_new_stations(
    results, sample_dir, expected
):
    train, _ = expected
    days = (
        run_reference_query("station_days_located", sample_dir)
        .to_pandas()
        .query("year >= 2024")
    )
    months = days.assign(
        month_start=[date.replace(day=1) for date in days.date],
        is_new_station=~days.station_name.isin(train.station_name),
    ).groupby(["month_start", "is_new_station"])
    wanted = months.agg(
        scored_rows=("date", "size"),
        station_count=("station_name", "nunique"),
        total_actual=("departure_count", "sum"),
        mean_rmse=("departure_count", partial(rmse, train.departure_count.mean())),
    )
    validation = results["saved_model_validation"].set_index(
        ["feature_set", *wanted.index.names]
    )
    for name in ("location", "poi_only"):
        found = validation.loc[name].sort_index()
        assert found.index.equals(wanted.index)
        assert np.allclose(found[wanted.columns], wanted)
        year = found[[month.year == 2024 for month, _ in found.index]]
        overall = np.sqrt(np.average(year.rmse**2, weights=year.scored_rows))
        ablation = results["feature_set_ablation"].set_index("feature_set")
        assert overall == pytest.approx(ablation.rmse[name])


def test_own_forecasts_are_diagnosed_as_outside_ones_are(
    results, sample_dir, out_dir, tmp_path
):
    for table in ("trips.parquet", "weather_payloads.parquet"):
        (tmp_path / table).symlink_to(f"{sample_dir}/{table}")
    predictions = results["demand_model_location"][[*KEYS, "predicted_departure_count"]]
    write_tables(
        tmp_path, station_forecasts=[("own", *row) for row in predictions.values]
    )
    found = pa.Table.from_pandas(results["own_forecast_diagnosis"])
    assert found.num_rows == predictions.date.nunique()
    assert sorted(found["error_rank"].to_pylist()) == list(range(1, found.num_rows + 1))
    for name in ("daily_forecast_error", "overestimated_days", "capacity_signals"):
        wanted = run_reference_query(name, str(tmp_path)).drop_columns("model_name")
        same_days = found.filter(pc.is_in(found["date"], wanted["date"]))
        assert_same_table(same_days.select(wanted.column_names), wanted)
    assert [
        row["error_rank"] for row in read_csv_export(out_dir, "own_overestimated_days")
    ] == [*"123456"]


def test_unfinished_predictions_are_not_diagnosed(spark, tmp_path):
    (tmp_path / "location_predictions" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="location_predictions"):
        monitoring.diagnose_predictions(Workspace(spark, tmp_path), 2024)
