"""Train, save and inspect demand models.

A model is a plain ``PipelineModel`` that embeds its season encoding and imputation values, so any
Spark job can load it and score rows exactly as the training job would.
"""

from __future__ import annotations

import json
import logging
import math
import time
import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokecast.models import blocks
from spokecast.models.growth import Tree, grow_trees
from spokecast.models.matrix import (
    FEATURE_CATEGORIES,
    LABEL_COLUMN,
    FillValues,
    encode_feature_sql,
    get_available_features,
    compute_weather_medians,
)
from spokecast.session import new_scratch_path, run_concurrently
from spokecast.settings import Boosting
from spokecast.sources import files

log = logging.getLogger(__name__)

_INPUT_PREFIX = "input_"
_VECTOR = "feature_vector"
_RAW_PREDICTION = "raw_prediction"

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


def fit_demand_model(
    train: DataFrame,
    feature_set: str,
    boosting: Boosting = Boosting(),
    fills: FillValues | None = None,
) -> PipelineModel:
    """Fit gradient-boosted regression trees with squared error loss on all given rows.

    ``train`` is scanned up to three times, so it should be a stored or staged table. ``fills`` holds
    its weather medians; pass it to reuse them across models. Weather and surroundings features
    missing from ``train`` are excluded from the model.
    """
    return fit_demand_models(train, [feature_set], boosting, fills)[feature_set]


def fit_demand_models(
    train: DataFrame,
    feature_sets: Sequence[str],
    boosting: Boosting = Boosting(),
    fills: FillValues | None = None,
) -> dict[str, PipelineModel]:
    """Fit one model per feature set as in ``fit_demand_model``, binning the rows only once."""
    spark, fills = train.sparkSession, (
        compute_weather_medians(train) if fills is None else fills
    )
    feature_lists = [
        get_available_features(name, train.columns) for name in feature_sets
    ]
    all_features = tuple(
        dict.fromkeys(name for features in feature_lists for name in features)
    )
    encoded_df = _build_encoder_stages(all_features, fills)[0].transform(
        _prepare_training_rows(train, all_features)
    )
    encoders = [_build_encoder_stages(features, fills) for features in feature_lists]
    ensembles = grow_trees(
        encoded_df, [assembler.getInputCols() for _, assembler in encoders], boosting
    )
    models = run_concurrently(
        spark,
        *(
            partial(_to_spark_model, spark, *ensemble, boosting)
            for ensemble in ensembles
        ),
    )
    return {
        name: PipelineModel([*encoder, gbt_model])
        for name, encoder, gbt_model in zip(feature_sets, encoders, models, strict=True)
    }


def _to_spark_model(
    spark: SparkSession, trees: Sequence[Tree], cuts: list, boosting: Boosting
) -> GBTRegressionModel:
    """Convert the trees to a Spark ML model by writing them in its saved format and loading it."""
    tree_params = {
        "featuresCol": _VECTOR,
        "labelCol": LABEL_COLUMN,
        "predictionCol": _RAW_PREDICTION,
        "impurity": "variance",
        "maxDepth": boosting.depth,
        "minInstancesPerNode": boosting.min_leaf_rows,
        "maxBins": boosting.bins,
        "seed": boosting.seed,
    }
    ensemble_params = {
        "lossType": "squared",
        "maxIter": boosting.trees,
        "stepSize": float(boosting.rate),
        "subsamplingRate": float(boosting.row_sample),
        "featureSubsetStrategy": str(float(boosting.feature_sample)),
    }

    def build_metadata_json(class_name: str, params: dict, **extra_fields: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    nodes = [
        {"treeID": tree_index, "nodeData": _serialize_node(tree, node, cuts)}
        for tree_index, tree in enumerate(trees)
        for node in range(len(tree.splits))
    ]
    trees_metadata = {
        "treeID": pa.array(range(len(trees)), pa.int32()),
        "metadata": [
            build_metadata_json("DecisionTreeRegressionModel", tree_params)
            for _ in trees
        ],
        "weights": [tree.weight for tree in trees],
    }
    sizes = {"numFeatures": len(cuts), "numTrees": len(trees)}
    with files.scratch_folder(spark, "trees") as model_dir:
        spark.createDataFrame(pa.Table.from_pylist(nodes), _NODE_SCHEMA).write.parquet(
            f"{model_dir}/data"
        )
        spark.createDataFrame(pa.table(trees_metadata)).write.parquet(
            f"{model_dir}/treesMetadata"
        )
        metadata_json = build_metadata_json(
            "GBTRegressionModel", tree_params | ensemble_params, **sizes
        )
        files.write_text(spark, f"{model_dir}/metadata/part-00000", metadata_json)
        return GBTRegressionModel.load(model_dir)


def _serialize_node(tree: Tree, node: int, cuts: list) -> dict:
    """Serialize a node in Spark ML's saved format. Its variance is never used, so it is left as NaN."""
    feature, cut, left, right = tree.splits[node]
    value = tree.value(node)
    num_rows = tree.totals[node].imag
    return {
        "id": node,
        "prediction": value,
        "impurity": math.nan,
        "impurityStats": [num_rows, value * num_rows, math.nan],
        "rawCount": int(num_rows),
        "gain": -1.0 if left < 0 else tree.gain(node),
        "leftChild": left,
        "rightChild": right,
        "split": {
            "featureIndex": feature,
            "leftCategoriesOrThreshold": (
                [] if left < 0 else [float(cuts[feature][cut])]
            ),
            "numCategories": -1,
        },
    }


def _build_encoder_stages(features: tuple[str, ...], fills: FillValues) -> list:
    """Build the stages that encode features as a vector. Remaining null or non-finite values become 0."""
    input_exprs = {
        f"{_INPUT_PREFIX}{name}": f"double({encode_feature_sql(name, fills)})"
        for name in features
    }
    select_list = ", ".join(
        f"IF(abs({expr}) < double('inf'), {expr}, 0D) AS {name}"
        for name, expr in input_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(input_exprs), outputCol=_VECTOR),
    ]


def _prepare_training_rows(train: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Return ``train``, or a single placeholder row with label 0 if it is empty."""
    if not train.isEmpty():
        return train
    log.warning("There are no training rows; the model will predict 0 everywhere")
    null_exprs = (f"NULL AS {name}" for name in features)
    return train.sparkSession.range(1).selectExpr(f"0 AS {LABEL_COLUMN}", *null_exprs)


def predict(
    model: PipelineModel,
    rows: DataFrame,
    clip: bool = False,
    column: str = "predicted_departure_count",
) -> DataFrame:
    """Add a prediction column to the rows, clipping negative values to 0 if ``clip`` is set."""
    prediction_expr = f"greatest({_RAW_PREDICTION}, 0D)" if clip else _RAW_PREDICTION
    scored_df = model.transform(_repartition_for_scoring(rows))
    return scored_df.selectExpr(*rows.columns, f"{prediction_expr} AS {column}")


def _repartition_for_scoring(rows: DataFrame) -> DataFrame:
    """Repartition to evaluate hundreds of trees in parallel.

    Size-based partitioning could otherwise assign a whole year to a single task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model saved by a training job."""
    files.require_path(spark, f"{path}/metadata", "The saved demand model")
    return PipelineModel.load(path)


def _load_tree_nodes(spark: SparkSession, trees: GBTRegressionModel) -> DataFrame:
    """Return the nodes of all trees by saving the model and reading back its node table."""
    model_dir = new_scratch_path(spark, "trees")
    trees.save(model_dir)
    return spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")


def _compute_error_reductions(
    spark: SparkSession, trees: GBTRegressionModel
) -> dict[int, float]:
    """Compute the reduction in squared training error from the splits on each feature.

    Spark's built-in importances weight the gains of all trees equally, but only the first tree fits
    the label at full weight. Each later tree fits twice the residual and is shrunk by the learning
    rate, so it reduces the error by ``rate * (1 - rate)`` times its gain.
    """
    nodes_df = _load_tree_nodes(spark, trees)
    rate = trees.getStepSize()
    weight = when(col("treeID") == 0, 1.0).otherwise(rate * (1 - rate))
    reductions_df = (
        nodes_df.filter("leftChild >= 0")
        .groupBy("split.featureIndex")
        .agg(F.sum(weight * F.expr("gain * impurityStats[0]")))
    )
    return dict(reductions_df.collect())


def compute_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's category, share of the total error reduction, and importance rank."""
    _, assembler, gbt_model = model.stages
    names = [column.removeprefix(_INPUT_PREFIX) for column in assembler.getInputCols()]
    reductions = _compute_error_reductions(spark, gbt_model)
    total = sum(reductions.values()) or 1.0
    importances = {
        name: reductions.get(index, 0.0) / total for index, name in enumerate(names)
    }
    ranked = sorted(names, key=lambda name: (-importances[name], name))
    return spark.createDataFrame(
        pa.table(
            {
                "feature": ranked,
                "category": [FEATURE_CATEGORIES[name] for name in ranked],
                "importance": [importances[name] for name in ranked],
                "importance_rank": pa.array(range(1, len(ranked) + 1), pa.int32()),
            }
        )
    )


def _to_block_trees(spark: SparkSession, trees: GBTRegressionModel) -> list[tuple]:
    """Convert a model's trees to the ``blocks`` format, with thresholds on unbinned feature values."""
    weights = trees.treeWeights
    flat_trees = [([], []) for _ in weights]
    for node in sorted(
        _load_tree_nodes(spark, trees).collect(), key=lambda node: node.id
    ):
        splits, values = flat_trees[node.treeID]
        values.append(weights[node.treeID] * node.prediction)
        if node.leftChild < 0:
            splits.append(blocks.LEAF)
        else:
            (threshold,) = node.split.leftCategoriesOrThreshold
            splits.append(
                (node.split.featureIndex, threshold, node.leftChild, node.rightChild)
            )
    nested_trees = (
        (*blocks.to_nested_tree(splits), values) for splits, values in flat_trees
    )
    return [(split, np.take(values, leaves)) for split, leaves, values in nested_trees]


def compute_learning_curve(
    model: PipelineModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute train and test RMSE and MAE after each tree. ``is_best`` marks the lowest test RMSE."""
    spark = train.sparkSession
    encoder, assembler, gbt_model = model.stages
    num_trees = gbt_model.getNumTrees
    sum_errors = partial(blocks.errors, trees=_to_block_trees(spark, gbt_model))

    def compute_metrics(rows: DataFrame) -> tuple[list, list]:
        encoded_df = encoder.transform(rows).selectExpr(
            f"double({LABEL_COLUMN})", *assembler.getInputCols()
        )
        metrics = sorted(
            _repartition_for_scoring(encoded_df)
            .mapInArrow(
                sum_errors, "tree bigint, n bigint, squared double, absolute double"
            )
            .groupBy("tree")
            .agg(
                F.expr("sqrt(sum(squared) / sum(n)) AS rmse"),
                F.expr("sum(absolute) / sum(n) AS mae"),
            )
            .collect()
        )
        if not metrics:
            return [None] * num_trees, [None] * num_trees
        return [row.rmse for row in metrics], [row.mae for row in metrics]

    (train_rmse, train_mae), (test_rmse, test_mae) = run_concurrently(
        spark, lambda: compute_metrics(train), lambda: compute_metrics(test)
    )
    best_index = None if None in test_rmse else test_rmse.index(min(test_rmse))
    return spark.createDataFrame(
        pa.table(
            {
                "trees": pa.array(range(1, num_trees + 1), pa.int32()),
                "train_rmse": pa.array(train_rmse, pa.float64()),
                "test_rmse": pa.array(test_rmse, pa.float64()),
                "train_mae": pa.array(train_mae, pa.float64()),
                "test_mae": pa.array(test_mae, pa.float64()),
                "is_best": [index == best_index for index in range(num_trees)],
            }
        )
    )
