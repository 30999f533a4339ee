"""Jobs that train multiple models read and bin the training data only once."""

import pytest

from spokecast.models import boosting, matrix
from spokecast.plans import monitoring, training
from spokecast.settings import Boosting
from tests.builders import collect_sorted, get_file_mtimes

ONE_TREE_PARAMS = Boosting(trees=1)


@pytest.fixture
def fits(monkeypatch):
    """Record the model inputs passed to each `grow_trees` call during a test."""
    calls, grow_trees = [], boosting.grow_trees

    def grow_trees_spy(df, inputs, params):
        calls.append(inputs)
        return grow_trees(df, inputs, params)

    monkeypatch.setattr(boosting, "grow_trees", grow_trees_spy)
    return calls


def test_ablation_bins_training_data_once(spark, awkward_dir, fits):
    scores_df = training.feature_set_ablation(
        spark, awkward_dir, boosting=ONE_TREE_PARAMS
    )
    assert [name for (name,) in collect_sorted(scores_df, "feature_set")] == sorted(
        matrix.DAILY_FEATURE_SETS
    )
    assert len(fits) == 1


def test_feature_importance_bins_training_data_once(spark, awkward_dir, fits):
    assert (
        training.feature_importance(
            spark, awkward_dir, boosting=ONE_TREE_PARAMS
        ).count()
        == 86
    )
    assert len(fits) == 1


def test_model_validation_writes_and_bins_features_once(
    spark, awkward_dir, tmp_path, fits
):
    monitoring.saved_model_validation(
        spark, awkward_dir, tmp_path, boosting=ONE_TREE_PARAMS
    )
    assert (tmp_path / "demand_features_poi").exists()
    assert not (tmp_path / "demand_features").exists()
    model_mtimes = get_file_mtimes(tmp_path / "location_model")
    monitoring.saved_model_validation(
        spark, awkward_dir, tmp_path, boosting=Boosting(trees=2)
    )
    assert get_file_mtimes(tmp_path / "location_model") == model_mtimes
    assert len(fits) == 1


def test_baseline_comparison_bins_training_data_once(spark, awkward_dir, fits):
    training.trained_model_comparison(
        spark, awkward_dir, boosting=ONE_TREE_PARAMS
    ).collect()
    assert [[len(inputs) for inputs in fit] for fit in fits] == [[18, 15, 25, 28]]
