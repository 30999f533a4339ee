"""Jobs that train the demand models, evaluate them on the test year, and save them.

Jobs that share an output folder reuse each other's results. The feature table is built only if the
folder has none for the current inputs, and a model is fitted only if none was saved there with the
same hyperparameters and training data.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, sqrt

from spokecast.models import matrix
from spokecast.models.boosting import (
    fit_demand_model,
    fit_demand_models,
    compute_feature_importances,
    compute_learning_curve,
    load_model,
    predict,
)
from spokecast.operators import baseline, demand, evaluation
from spokecast.operators.staging import stage, stage_as_table
from spokecast.plans.baseline import publish_scored_forecasts
from spokecast.plans.features import load_features, stored_features
from spokecast.schemas import PARK_AREA_COLUMN, STATION_DAY_KEY
from spokecast.session import run_concurrently
from spokecast.settings import Boosting, YearSplit
from spokecast.sources import files
from spokecast.sources.tables import read_input
from spokecast.sources.workspace import Stage, Workspace

log = logging.getLogger(__name__)

_OUTCOME_COLUMNS = ("departure_count", "predicted_departure_count")
_PREDICTION_COLUMNS = (*STATION_DAY_KEY, *_OUTCOME_COLUMNS)
_TRAINING_CONFIG_FILE = "recipe.json"


class Experiment(NamedTuple):
    """A train/test split and its imputation values, reusable across models."""

    train: DataFrame
    test: DataFrame
    fills: matrix.FillValues

    @classmethod
    def prepare(cls, features: DataFrame, split: YearSplit = YearSplit()) -> Experiment:
        """Split a stored feature table into training and test sets by year."""
        df = matrix.split_by_year(features, split)
        year = matrix.get_year_column(features)
        train = df.filter(year < split.test_year)
        test = df.filter(year == split.test_year)
        return cls(train, test, matrix.compute_weather_medians(train))

    def recipe(self, feature_set: str, boosting: Boosting) -> str:
        """Return the training config as JSON: features, hyperparameters, row count and checksum."""
        features = matrix.get_available_features(feature_set, self.train.columns)
        # Cast to single precision so floating-point summation noise does not affect the checksum.
        exprs = (
            f"float({matrix.encode_feature_sql(name, self.fills)})" for name in features
        )
        checksum = f"sum(hash({matrix.LABEL_COLUMN}, {', '.join(exprs)})) AS checksum"
        stats = self.train.selectExpr("count(1) AS rows", checksum).first()
        return json.dumps({"features": features, **asdict(boosting), **stats.asDict()})

    def fit(self, feature_set: str, boosting: Boosting) -> PipelineModel:
        """Fit a model on the training set."""
        return fit_demand_model(self.train, feature_set, boosting, self.fills)

    def score(self, feature_set: str, model: PipelineModel) -> DataFrame:
        """Score the test set and return its keys, labels, predictions and residuals."""
        scored = predict(
            model, self.test, clip=feature_set in matrix.CLIPPED_FEATURE_SETS
        )
        hour = ["hour"] if "hour" in scored.columns else []
        return evaluation.with_residuals(
            scored.select(*STATION_DAY_KEY, *hour, *_OUTCOME_COLUMNS)
        )


def model_path(workspace: Workspace, feature_set: str) -> str:
    """Return the workspace path of a feature set's model."""
    return workspace.path(f"{feature_set}_model")


def load_or_fit_model(
    workspace: Workspace,
    experiment: Experiment,
    feature_set: str,
    boosting: Boosting,
    replace: bool = False,
) -> PipelineModel:
    """Load the saved model if its training config matches; otherwise fit and save a new one.

    A saved model with a different config is overwritten only if ``replace`` is set.
    """
    config = experiment.recipe(feature_set, boosting)
    if (model := _load_matching_model(workspace, feature_set, config)) is None:
        model = experiment.fit(feature_set, boosting)
        _save_model(workspace, feature_set, model, config, replace)
    return model


def load_or_fit_models(
    workspace: Workspace,
    experiment: Experiment,
    feature_sets: Sequence[str],
    boosting: Boosting,
) -> dict[str, PipelineModel]:
    """Load or fit a model per feature set, reading and binning the training data only once."""

    def run_each(names: Sequence[str], run: Callable) -> dict:
        return dict(
            zip(
                names,
                run_concurrently(
                    workspace.spark, *(partial(run, name) for name in names)
                ),
            )
        )

    configs = run_each(feature_sets, lambda name: experiment.recipe(name, boosting))
    models = run_each(
        feature_sets, lambda name: _load_matching_model(workspace, name, configs[name])
    )
    if missing := [name for name, model in models.items() if model is None]:
        models |= fit_demand_models(
            experiment.train, missing, boosting, experiment.fills
        )
        run_each(
            missing,
            lambda name: _save_model(workspace, name, models[name], configs[name]),
        )
    return models


def _load_matching_model(
    workspace: Workspace, feature_set: str, config: str
) -> PipelineModel | None:
    spark = workspace.spark
    path = model_path(workspace, feature_set)
    config_path = f"{path}/{_TRAINING_CONFIG_FILE}"
    if (
        files.exists(spark, config_path)
        and files.read_text(spark, config_path) == config
    ):
        log.info("Using the model at %s", path)
        return load_model(spark, path)
    return None


def _save_model(
    workspace: Workspace,
    feature_set: str,
    model: PipelineModel,
    config: str,
    replace: bool = False,
) -> None:
    spark = workspace.spark
    path = model_path(workspace, feature_set)

    def save(target: str) -> None:
        model.save(target)
        files.write_text(spark, f"{target}/{_TRAINING_CONFIG_FILE}", config)

    if replace or not files.exists(spark, path):
        files.publish(spark, path, save, at_once=True)


def ensure_model(
    workspace: Workspace,
    data_dir: str,
    feature_set: str,
    boosting: Boosting,
    split: YearSplit,
) -> str:
    """Return the model's path, training it only if missing. Its config is not checked."""
    path = model_path(workspace, feature_set)
    if not files.exists(workspace.spark, path):
        experiment = load_experiment(workspace, data_dir, feature_set, split)
        load_or_fit_model(workspace, experiment, feature_set, boosting)
    return path


def validate_daily_feature_sets(*feature_sets: str) -> None:
    """Raise ``ValueError`` for any feature set that cannot be trained on station-day data."""
    for name in feature_sets:
        if name not in matrix.DAILY_FEATURE_SETS:
            raise ValueError(
                f"Choose a feature set from {matrix.DAILY_FEATURE_SETS}: {name!r}"
            )


def _needs_poi_features(feature_set: str) -> bool:
    validate_daily_feature_sets(feature_set)
    return PARK_AREA_COLUMN in matrix.FEATURE_SETS[feature_set]


def publish_model(
    workspace: Workspace, experiment: Experiment, feature_set: str, boosting: Boosting
) -> DataFrame:
    """Load or fit a model and export its metrics, importances and predictions. Return the latter."""
    model = load_or_fit_model(
        workspace, experiment, feature_set, boosting, replace=True
    )
    scored = experiment.score(feature_set, model)
    predictions = workspace.write_table(f"{feature_set}_predictions", scored)
    export_actions = [
        lambda: workspace.write_csv(f"{feature_set}_predictions", predictions),
        lambda: workspace.write_csv(
            f"{feature_set}_metrics", evaluation.compute_accuracy_metrics(predictions)
        ),
        lambda: _export_importances(workspace, feature_set, model),
    ]
    if feature_set in matrix.DAILY_FEATURE_SETS:
        export_actions.append(
            lambda: publish_scored_forecasts(workspace, feature_set, predictions)
        )
    run_concurrently(workspace.spark, *export_actions)
    return predictions


def _export_importances(
    workspace: Workspace, feature_set: str, model: PipelineModel
) -> DataFrame:
    importances = compute_feature_importances(workspace.spark, model)
    workspace.write_csv(f"{feature_set}_importances", importances, ["importance_rank"])
    return importances


def _get_feature_table_name(feature_set: str) -> str:
    return (
        "demand_features_poi" if _needs_poi_features(feature_set) else "demand_features"
    )


def build_training_stage(
    workspace: Workspace, feature_set: str, boosting: Boosting, split: YearSplit
) -> Stage:
    """Build the stage that trains and publishes a model from the workspace's feature table."""
    table_name = _get_feature_table_name(feature_set)

    def train() -> None:
        experiment = Experiment.prepare(workspace.read_table(table_name), split)
        publish_model(workspace, experiment, feature_set, boosting)

    return Stage(
        f"{feature_set}_predictions",
        train,
        [workspace.path(table_name)],
        (boosting, split),
    )


def train_stored_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_set: str = "full",
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Train and publish a daily model from the feature table in an earlier job's output folder."""
    features = Workspace(spark, data_dir).read_table(
        _get_feature_table_name(feature_set)
    )
    experiment = Experiment.prepare(features, split)
    return publish_model(Workspace(spark, out_dir), experiment, feature_set, boosting)


def load_experiment(
    workspace: Workspace,
    data_dir: str,
    feature_set: str,
    split: YearSplit = YearSplit(),
) -> Experiment:
    """Load the feature table that a feature set requires and split it into train and test sets."""
    features = stored_features(
        workspace, data_dir, _needs_poi_features(feature_set), split
    )
    return Experiment.prepare(features, split)


def _train_daily(
    workspace: Workspace,
    data_dir: str,
    feature_set: str,
    boosting: Boosting,
    split: YearSplit,
) -> DataFrame:
    experiment = load_experiment(workspace, data_dir, feature_set, split)
    return publish_model(workspace, experiment, feature_set, boosting)


def demand_model_location(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Model existing stations from location, neighbourhood popularity, calendar and weather."""
    predictions = _train_daily(
        Workspace(spark, out_dir), data_dir, "location", boosting, split
    )
    return predictions.select(*_PREDICTION_COLUMNS, "error")


def demand_model_no_location(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Model demand from calendar and weather alone, as a control for the other models."""
    predictions = _train_daily(
        Workspace(spark, out_dir), data_dir, "no_location", boosting, split
    )
    return predictions.select(*_PREDICTION_COLUMNS)


def demand_model_poi_only(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Model demand from the features available for a new site: POIs, calendar and weather."""
    predictions = _train_daily(
        Workspace(spark, out_dir), data_dir, "poi_only", boosting, split
    )
    return predictions.select(*_PREDICTION_COLUMNS)


def demand_model_full(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Model demand from all features: location, popularity, POIs, calendar and weather."""
    predictions = _train_daily(
        Workspace(spark, out_dir), data_dir, "full", boosting, split
    )
    return predictions.select(*_PREDICTION_COLUMNS, "error")


def hourly_demand_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Model departures per station and hour from the hour of day and the daily features."""
    workspace = Workspace(spark, out_dir)
    hourly_df = demand.station_hours(read_input(spark, data_dir, "trips"))
    daily_df = stored_features(workspace, data_dir, False, split).drop(
        "departure_count"
    )
    experiment = Experiment.prepare(
        stage_as_table(hourly_df.join(daily_df, list(STATION_DAY_KEY))), split
    )
    predictions = publish_model(workspace, experiment, "hourly", boosting)
    return predictions.select(*STATION_DAY_KEY, "hour", *_OUTCOME_COLUMNS)


def model_matrix(
    spark: SparkSession, data_dir: str, split: YearSplit = YearSplit()
) -> DataFrame:
    """Split the feature table by year and encode it as model input."""
    features = load_features(spark, data_dir, with_places=True, split=split)
    return matrix.model_matrix(stage(matrix.split_by_year(features, split)))


def _run_per_feature_set(
    spark: SparkSession, run: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``run`` concurrently per daily feature set and union the results, tagged by set."""

    def run_and_tag(feature_set: str) -> DataFrame:
        return run(feature_set).select(lit(feature_set).alias("feature_set"), "*")

    results = run_concurrently(
        spark, *(partial(run_and_tag, name) for name in matrix.DAILY_FEATURE_SETS)
    )
    return reduce(DataFrame.unionByName, results)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Rank and export the feature importances of the four daily models, labelled by category."""
    workspace = Workspace(spark, out_dir)
    experiment = load_experiment(workspace, data_dir, "full", split)
    models = load_or_fit_models(
        workspace, experiment, matrix.DAILY_FEATURE_SETS, boosting
    )
    return _run_per_feature_set(
        spark, lambda name: _export_importances(workspace, name, models[name])
    )


def feature_set_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Export ablation metrics for the four feature sets, trained with the same hyperparameters.

    The metrics show what the location and POI features add. ``mean_rmse`` is the baseline: the RMSE
    of always predicting the training mean.
    """
    workspace = Workspace(spark, out_dir)
    experiment = load_experiment(workspace, data_dir, "full", split)
    train_count, training_mean = experiment.train.agg(
        count("*"), avg(matrix.LABEL_COLUMN)
    ).first()
    baseline_error = col("y") - lit(training_mean).cast("double")
    models = load_or_fit_models(
        workspace, experiment, matrix.DAILY_FEATURE_SETS, boosting
    )

    def compute_metrics(name: str) -> DataFrame:
        scored = experiment.score(name, models[name])
        return scored.selectExpr("departure_count AS y", "error AS e").agg(
            lit(train_count).cast("bigint").alias("train_rows"),
            count("*").alias("test_rows"),
            F.sum("y").alias("total_actual"),
            sqrt(avg(baseline_error * baseline_error)).alias("mean_rmse"),
            *(
                expr(evaluation.METRICS[metric]).alias(metric)
                for metric in ("mae", "rmse", "r2")
            ),
        )

    return workspace.export(
        "feature_set_metrics", _run_per_feature_set(spark, compute_metrics)
    )


def trained_model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Compare the seasonal baseline and the four daily models by percentage improvement.

    All five are evaluated on the same station-days: those for which the baseline has history.
    """
    workspace = Workspace(spark, out_dir)
    experiment = load_experiment(workspace, data_dir, "full", split)
    daily_demand = demand.station_days(read_input(spark, data_dir, "trips"))
    baseline_predictions = stage(
        baseline.forecast(daily_demand, split)
        .filter("is_valid")
        .drop("is_valid")
        .join(experiment.test, list(STATION_DAY_KEY), "left_semi")
    )
    models = load_or_fit_models(
        workspace, experiment, matrix.DAILY_FEATURE_SETS, boosting
    )
    model_predictions = _run_per_feature_set(
        spark, lambda name: experiment.score(name, models[name])
    )
    residuals = (
        model_predictions.join(baseline_predictions, list(STATION_DAY_KEY), "left_semi")
        .withColumnRenamed("feature_set", "model_name")
        .unionByName(baseline_predictions.withColumn("model_name", lit("baseline")))
    )
    return evaluation.compare_models(
        evaluation.compute_accuracy_metrics(residuals, ["model_name"])
    )


def demand_learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_set: str = "location",
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Compute training and test error after each tree, to show where overfitting begins."""
    workspace = Workspace(spark, out_dir)
    experiment = load_experiment(workspace, data_dir, feature_set, split)
    model = load_or_fit_model(workspace, experiment, feature_set, boosting)
    return compute_learning_curve(model, experiment.train, experiment.test)
