"""Tests that boosted tree training computes correct splits and leaf values from all rows in few jobs."""

import pickle
import uuid
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor

from spokecast.models import blocks, boosting, growth, matrix
from spokecast.session import run_concurrently
from spokecast.settings import Boosting

NO_SUBSAMPLING_PARAMS = Boosting(trees=12, depth=3, row_sample=1, feature_sample=1)


@pytest.fixture(scope="module")
def days(spark):
    """Synthetic station-day rows whose demand depends on location, month, weekday and rainfall."""
    rng = np.random.default_rng(1)
    dates = pd.date_range("2022-07-01", periods=300)
    station = np.repeat(np.arange(20), len(dates))
    date = pd.DatetimeIndex(np.tile(dates, 20))
    pdf = pd.DataFrame(
        {
            "station_name": station.astype(str),
            "date": date.date,
            "latitude": rng.random(20)[station],
            "longitude": rng.random(20)[station],
            "nearby_avg_popularity": rng.random(20)[station],
            "month": date.month,
            "day": date.day,
            "day_of_week": date.dayofweek,
            "season": "Winter",
            "is_weekend": (date.dayofweek > 4).astype(int),
            "is_holiday": 0,
            "rain_sum": rng.integers(200, size=len(date)) / 10,
        }
    )
    mean_demand = (
        30 * pdf.latitude * (1 + pdf.is_weekend)
        + pdf.month * pdf.longitude
        + pdf.rain_sum
    )
    pdf[matrix.LABEL_COLUMN] = rng.poisson(mean_demand)
    return spark.createDataFrame(pdf).coalesce(2).checkpoint()


def fit(df, settings):
    return boosting.fit_demand_model(df, "location", settings, fills={})


def predictions(model, df):
    scored_pdf = boosting.predict(model, df).toArrow().to_pandas()
    return scored_pdf.sort_values(
        ["station_name", "date"]
    ).predicted_departure_count.to_numpy()


def read_tree_nodes(model, model_dir):
    model.stages[-1].save(str(model_dir))
    return pd.json_normalize(pd.read_parquet(model_dir / "data").nodeData)


def test_trees_match_spark_ml_without_overlap(days):
    model = fit(days, replace(NO_SUBSAMPLING_PARAMS, overlap=False))
    *feature_stages, gbt_model = model.stages
    reference_model = GBTRegressor(
        featuresCol=gbt_model.getFeaturesCol(),
        labelCol=matrix.LABEL_COLUMN,
        predictionCol=gbt_model.getPredictionCol(),
        maxIter=12,
        maxDepth=3,
        stepSize=0.05,
        minInstancesPerNode=5,
        maxBins=256,
    ).fit(PipelineModel(feature_stages).transform(days))
    expected = predictions(PipelineModel([*feature_stages, reference_model]), days)
    assert predictions(model, days) == pytest.approx(expected, rel=1e-9)
    assert gbt_model.featureImportances.toArray() == pytest.approx(
        reference_model.featureImportances.toArray()
    )


def test_overlapping_trees_fit_exact_residuals_of_all_rows(days, monkeypatch):
    monkeypatch.setattr(growth, "_TREES_PER_CACHE", 2)
    monkeypatch.setattr(growth, "_LONGEST_LINEAGE", 2)
    model = fit(days, replace(NO_SUBSAMPLING_PARAMS, bins=16))
    *feature_stages, gbt_model = model.stages
    df = PipelineModel(feature_stages).transform(days)
    for index, tree in enumerate(gbt_model.trees):
        df = (
            tree.setPredictionCol(f"value{index}")
            .setLeafCol(f"leaf{index}")
            .transform(df)
        )
    df = df.drop(gbt_model.getFeaturesCol()).toArrow().to_pandas()
    residuals = df[matrix.LABEL_COLUMN]
    assert gbt_model.treeWeights == [1] + [0.05] * 11
    assert {tree.depth for tree in gbt_model.trees} == {3}
    for index, weight in enumerate(gbt_model.treeWeights):
        leaf_means = residuals.groupby(df[f"leaf{index}"]).transform("mean")
        assert np.allclose(
            df[f"value{index}"], leaf_means * (2 if index else 1), rtol=1e-9
        )
        residuals = residuals - weight * df[f"value{index}"]


def test_overlap_does_not_degrade_accuracy(spark, days):
    def compute_rmse(overlap):
        model = fit(days, Boosting(trees=40, depth=4, overlap=overlap))
        mse_expr = "avg(pow(predicted_departure_count - departure_count, 2))"
        return boosting.predict(model, days).selectExpr(f"sqrt({mse_expr})").first()[0]

    overlap_rmse, sequential_rmse = run_concurrently(
        spark, lambda: compute_rmse(True), lambda: compute_rmse(False)
    )
    assert overlap_rmse <= 1.01 * sequential_rmse


def test_fit_runs_one_job_per_extra_tree_and_unpersists_rdds(spark, days):
    sc = spark.sparkContext

    def count_jobs(num_trees):
        sc.setJobGroup(group_id := uuid.uuid4().hex, "fit")
        fit(days, Boosting(trees=num_trees))
        return len(sc.statusTracker().getJobIdsForGroup(group_id))

    persisted_before = set(sc._jsc.getPersistentRDDs())
    small_model_jobs, large_model_jobs = run_concurrently(
        spark, lambda: count_jobs(2), lambda: count_jobs(22)
    )
    assert large_model_jobs - small_model_jobs == pytest.approx(20, abs=3)
    assert set(sc._jsc.getPersistentRDDs()) <= persisted_before


def test_model_is_independent_of_partitioning_block_size_and_bundling(
    days, monkeypatch
):
    settings = Boosting(trees=4)
    expected = predictions(fit(days, settings), days)
    monkeypatch.setattr(growth, "_FEWEST_ROWS_PER_TASK", 700)
    monkeypatch.setattr(growth, "_MOST_ROWS_PER_TASK", 700)
    monkeypatch.setattr(growth, "_TOTALS_PER_MERGE", 4)
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 250)
    monkeypatch.setattr(blocks, "_MOST_COMBINATIONS", 0)
    assert predictions(fit(days.repartition(3), settings), days) == pytest.approx(
        expected, rel=1e-9
    )


def test_each_tree_subsamples_independently_with_duplicate_rows(days, tmp_path):
    constant_df = days.selectExpr(
        *(f"0 AS {name}" for name in matrix.TEMPORAL_FEATURES), matrix.LABEL_COLUMN
    )
    constant_df = constant_df.withColumn("season", constant_df.season.cast("string"))
    model = boosting.fit_demand_model(
        constant_df, "no_location", Boosting(trees=6, depth=0)
    )
    sample_sizes = read_tree_nodes(model, tmp_path / "trees").rawCount
    assert sample_sizes.tolist() == pytest.approx([0.8 * 6000] * 6, rel=0.03)
    assert sample_sizes.nunique() > 1


@pytest.mark.parametrize(
    "wrong", [{"rate": 0}, {"row_sample": 1.1}, {"bins": 1}, {"depth": -1}]
)
def test_rejects_invalid_boosting_params(wrong):
    with pytest.raises(ValueError):
        Boosting(**wrong)


def test_single_partition_input_is_scored_on_all_cores(spark, days):
    model = fit(days, Boosting(trees=1))
    df = days.coalesce(1)
    scored_df = boosting.predict(model, df)
    num_partitions = scored_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism
    expected_df = model.transform(df).select(
        *days.columns, model.stages[-1].getPredictionCol()
    )
    assert sorted(scored_df.collect()) == sorted(expected_df.collect())


def test_learning_curve_matches_spark_ml_without_checkpointing(days, monkeypatch):
    train_df = days.where("month > 3")
    test_df = days.where("month <= 3")
    model = fit(train_df, Boosting(trees=5))
    monkeypatch.setattr(type(days), "checkpoint", None)
    curve = (
        boosting.compute_learning_curve(model, train_df, test_df)
        .toArrow()
        .sort_by("trees")
        .to_pydict()
    )
    *feature_stages, gbt_model = model.stages
    for name, df in {"train": train_df, "test": test_df}.items():
        features_df = PipelineModel(feature_stages).transform(df)
        mse = list(gbt_model.evaluateEachIteration(features_df, "squared"))
        mae = list(gbt_model.evaluateEachIteration(features_df, "absolute"))
        assert curve[f"{name}_rmse"] == pytest.approx(np.sqrt(mse), rel=1e-9)
        assert curve[f"{name}_mae"] == pytest.approx(mae, rel=1e-9)
    train_only_curve_df = boosting.compute_learning_curve(
        model, train_df, test_df.limit(0)
    )
    assert (
        train_only_curve_df.select("test_rmse", "is_best").collect()
        == [(None, False)] * 5
    )


def generate_random_tree(rng, depth, bins):
    """Return a random perfect binary tree, its leaf values and each row's leaf by naive traversal."""
    num_internal = 2**depth - 1
    features = rng.integers(len(bins), size=num_internal)
    thresholds = rng.integers(8, size=num_internal)
    splits = [
        (int(features[n]), int(thresholds[n]), 2 * n + 1, 2 * n + 2)
        for n in range(num_internal)
    ]
    row_indices = np.arange(bins.shape[1])
    node_ids = np.zeros(bins.shape[1], int)
    for _ in range(depth):
        node_ids = (
            2 * node_ids
            + 1
            + (bins[features[node_ids], row_indices] > thresholds[node_ids])
        )
    root, _ = blocks.to_nested_tree(splits + [blocks.LEAF] * (num_internal + 1))
    return root, rng.normal(size=num_internal + 1), node_ids - num_internal


@pytest.mark.parametrize("depths", [(4, 3, 2, 1, 0), (9, 8, 7)])
def test_histograms_match_naive_computation_in_three_passes(depths, monkeypatch):
    rng, num_rows = np.random.default_rng(2), 5003
    bins = np.vstack([np.arange(num_rows) // 600, rng.integers(9, size=(4, num_rows))])
    labels = rng.normal(size=num_rows)
    draws = rng.integers(2**32, size=num_rows, dtype=np.uint32)
    batch = pa.record_batch([labels, draws, *bins], names=list("abcdefg"))
    (block_batch,) = blocks.binned([batch], [np.arange(8) + 0.5] * 5)
    active_trees, expected = [], []
    for depth in depths:
        root, leaf_values, leaf_ids = generate_random_tree(rng, depth, bins)
        multiplier, offset, threshold = sample_params = growth.Tree(
            depth, Boosting()
        ).sample
        histogram = np.zeros((len(leaf_values), 5, 9), complex)
        for row in np.flatnonzero(draws * multiplier + offset <= threshold):
            histogram[leaf_ids[row], range(5), bins[:, row]] += labels[row] + 1j
        active_trees.append((root, leaf_values, sample_params))
        expected.extend(histogram.ravel())
        labels = labels - leaf_values[leaf_ids]

    update_sizes = []

    def spy_add_at(array, indices, weights):
        update_sizes.append(len(indices))
        np.add.at(array, indices, weights)

    numpy_spy = SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=spy_add_at)})
    monkeypatch.setattr(blocks, "np", numpy_spy)
    _, _, bundles, _ = block = pickle.loads(block_batch["block"][0].as_py())
    (actual,) = blocks.totals([block], [], active_trees, np.arange(6) * 9)
    assert np.allclose(blocks.spread(actual), expected, rtol=0, atol=1e-10)
    assert update_sizes.count(num_rows) == 3 * len(bundles)


def test_cached_residuals_are_never_recomputed_from_labels(days, monkeypatch):
    applied_tree_counts = []

    def spy_partial(function, **kwargs):
        if function is blocks.advanced:
            applied_tree_counts.append(len(kwargs["trees"]))
        return partial(function, **kwargs)

    monkeypatch.setattr(growth, "partial", spy_partial)
    monkeypatch.setattr(growth, "_TREES_PER_CACHE", 1)
    monkeypatch.setattr(growth, "_LONGEST_LINEAGE", 4)
    fit(days, Boosting(trees=13, depth=1))
    assert applied_tree_counts == [1, 1, 1, 4] * 3


def test_models_fitted_together_match_models_fitted_separately(days):
    settings = Boosting(trees=10)
    models = boosting.fit_demand_models(
        days, ["no_location", "location"], settings, fills={}
    )
    for name, model in models.items():
        standalone_model = boosting.fit_demand_model(days, name, settings, fills={})
        assert predictions(model, days) == pytest.approx(
            predictions(standalone_model, days), rel=1e-9
        )


@pytest.mark.parametrize("depths", [(4, 3, 2, 1, 0), (1, 1, 1, 1, 1), (0, 0, 3, 2)])
def test_largest_leaf_histograms_are_computed_without_scanning_their_rows(
    depths, monkeypatch
):
    rng, num_rows = np.random.default_rng(3), 150_003
    bins = rng.integers(9, size=(5, num_rows)) * (rng.random((5, num_rows)) < 0.15)
    labels = rng.normal(size=num_rows)
    draws = rng.integers(2**32, size=num_rows, dtype=np.uint32)
    batch = pa.record_batch([labels, draws, *bins], names=list("abcdefg"))
    (block_batch,) = blocks.binned([batch], [np.arange(8) + 0.5] * 5)
    root, leaf_values, leaf_ids = generate_random_tree(rng, 9, bins)
    finished_trees = [(root, leaf_values)]
    labels = labels - leaf_values[leaf_ids]
    active_trees, expected = [], []
    for index, depth in enumerate(depths):
        root, leaf_values, leaf_ids = generate_random_tree(rng, depth, bins)
        multiplier, offset, threshold = sample_params = growth.Tree(
            index, Boosting()
        ).sample
        histogram = np.zeros((len(leaf_values), 5, 9), complex)
        is_sampled = draws * multiplier + offset <= threshold
        for feature in range(5):
            np.add.at(
                histogram,
                (leaf_ids, feature, bins[feature]),
                (labels + 1j) * is_sampled,
            )
        active_trees.append((root, leaf_values, sample_params))
        expected.extend(histogram.ravel())
        labels = labels - leaf_values[leaf_ids]

    scanned_row_counts = []

    def spy_add_at(array, indices, weights):
        scanned_row_counts.append(len(indices) if (weights.imag == 1).all() else 0)
        np.add.at(array, indices, weights)

    numpy_spy = SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=spy_add_at)})
    monkeypatch.setattr(blocks, "np", numpy_spy)
    _, _, bundles, _ = block = pickle.loads(block_batch["block"][0].as_py())
    (actual,) = blocks.totals([block], finished_trees, active_trees, np.arange(6) * 9)
    assert np.allclose(blocks.spread(actual), expected, rtol=0, atol=1e-7)
    num_earlier_batches = len(blocks._batch_trees(active_trees)) - 1
    assert sum(scanned_row_counts) < (1 + 0.6 * num_earlier_batches) * num_rows * len(
        bundles
    )


def test_skewed_stations_produce_balanced_partitions(days, monkeypatch):
    monkeypatch.setattr(growth, "_FEWEST_ROWS_PER_TASK", 800)
    monkeypatch.setattr(growth, "_MOST_ROWS_PER_TASK", 800)
    skewed_df = days.where(
        "datediff(date, DATE '2022-07-01') < 15 * (int(station_name) + 1)"
    )
    blocks_rdd = growth._build_binned_blocks(
        skewed_df, ["latitude"], [np.array([0.5])], 3150
    )
    sizes = [
        sum(len(block[0]) for block in partition)
        for partition in blocks_rdd.glom().collect()
    ]
    assert (len(sizes), sum(sizes)) == (4, 3150)
    assert max(sizes) < 1.05 * 3150 / 4


def test_blocks_are_cached_deserialized_to_avoid_decompression(
    spark, days, monkeypatch
):
    rdd_type = type(spark.sparkContext.emptyRDD())
    original_persist = rdd_type.persist
    storage_levels = []

    def spy_persist(rdd, level):
        storage_levels.append(original_persist(rdd, level).getStorageLevel())
        return rdd

    monkeypatch.setattr(rdd_type, "persist", spy_persist)
    fit(days, Boosting(trees=10, depth=1))
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2
