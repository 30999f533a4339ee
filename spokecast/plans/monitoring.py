"""Jobs that monitor the pipeline's saved models and their predictions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from spokecast.models import matrix
from spokecast.models.boosting import load_model, predict
from spokecast.operators import diagnostics, evaluation
from spokecast.operators.staging import stage
from spokecast.plans import demand, training
from spokecast.plans.features import stored_features
from spokecast.session import run_concurrently
from spokecast.settings import Boosting, YearSplit
from spokecast.sources import files
from spokecast.sources.tables import resolve_input_paths
from spokecast.sources.workspace import Stage, Workspace

SUMMARIZED_DAYS = 6


def diagnose_predictions(workspace: Workspace, year: int) -> DataFrame:
    """Diagnose daily errors in the location model's saved predictions and export the worst days."""
    predictions = workspace.read_table("location_predictions")
    daily_errors = stage(
        evaluation.compute_daily_errors(
            predictions.withColumn("model_name", lit("location"))
        )
    )
    daily_features = workspace.read_table("demand_features").filter(col("year") == year)
    hourly_totals = stage(
        workspace.read_table("hourly_departures")
        .filter(col("year") == year)
        .groupBy("date", "hour")
        .agg(F.sum("departure_count").alias("departure_count"))
    )
    findings = stage(
        diagnostics.diagnose_year(
            daily_errors, daily_features, hourly_totals, year
        ).drop("model_name")
    )
    csv_findings = findings.withColumn("weak_hours", array_join("weak_hours", " "))
    workspace.write_csv(
        "own_overestimated_days", csv_findings, ["error_rank"], first=SUMMARIZED_DAYS
    )
    return findings


def own_forecast_diagnosis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Compute the location model's error for each test day and check for signs of capacity limits.

    A rerun in the same output directory reuses the stored features, model and predictions whose
    inputs are unchanged.
    """
    workspace = Workspace(spark, out_dir)
    stored_features(workspace, data_dir, False, split)
    build_hourly_departures = partial(
        demand.hourly_departures, spark, data_dir, workspace.root
    )
    workspace.refresh(
        Stage(
            "hourly_departures",
            build_hourly_departures,
            resolve_input_paths(spark, data_dir, "trips"),
        ),
        training.build_training_stage(workspace, "location", boosting, split),
    )
    return diagnose_predictions(workspace, split.test_year)


def saved_model_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature_sets: tuple[str, ...] = ("location", "poi_only"),
    boosting: Boosting = Boosting(),
    split: YearSplit = YearSplit(),
) -> DataFrame:
    """Export each saved model's monthly accuracy since training, for new and existing stations.

    A model is trained only if it is missing from the output directory. Saved models are never
    modified.
    """
    workspace = Workspace(spark, out_dir)
    features = stored_features(workspace, data_dir, True, split)
    is_before_test_year = col("year") < split.test_year
    model_paths = {name: training.model_path(workspace, name) for name in feature_sets}
    if missing := [
        name for name, path in model_paths.items() if not files.exists(spark, path)
    ]:
        training.validate_daily_feature_sets(*missing)
        experiment = training.Experiment.prepare(features, split)
        training.load_or_fit_models(workspace, experiment, missing, boosting)

    def compute_residuals(feature_set: str) -> DataFrame:
        clip = feature_set in matrix.CLIPPED_FEATURE_SETS
        predictions = predict(
            load_model(spark, model_paths[feature_set]),
            features.filter(~is_before_test_year),
            clip,
        )
        return evaluation.with_residuals(predictions).withColumn(
            "feature_set", lit(feature_set)
        )

    residual_dfs = run_concurrently(
        spark, *(partial(compute_residuals, name) for name in feature_sets)
    )
    train = matrix.split_by_year(features, split).filter(is_before_test_year)
    monthly_metrics = evaluation.compute_monthly_accuracy(
        reduce(DataFrame.union, residual_dfs), train, ["feature_set"]
    )
    sort_keys = ["feature_set", "month_start", "is_new_station"]
    return workspace.export("model_validation", monthly_metrics, sort_keys)
