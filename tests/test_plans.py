"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from spokecast.catalog import get_jobs
from spokecast.operators import places
from spokecast.session import get_checkpoint_dir


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch):
    """Return a function that runs a job and captures its physical plans.

    The plans of every checkpointed DataFrame and of the final result are returned as one string.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df_class = type(session.range(1))
    original_checkpoint = df_class.checkpoint
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def run_job(job_name):
        record_plan(get_jobs()[job_name](session, sample_dir))
        return "\n".join(plans)

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    return run_job


def find_trip_scans(plans):
    return re.findall(r"FileScan parquet .*/trips\.parquet.*", plans)


@pytest.mark.parametrize("name", ["model_matrix", "top_stations"])
def test_features_use_single_column_pruned_scan_and_only_equi_joins(plans_of, name):
    plans = plans_of(name)
    assert not re.search("Cartesian|NestedLoop|Python|MapIn", plans)
    (scan,) = find_trip_scans(plans)
    assert scan.split("ReadSchema: ")[1].count(":") == 4


@pytest.mark.parametrize("name", ["daily_forecast_error", "typical_hourly_profile"])
def test_date_filter_is_pushed_down_to_scan(plans_of, name):
    (scan,) = find_trip_scans(plans_of(name))
    assert "GreaterThanOrEqual(start_time,2024-" in scan


@pytest.mark.parametrize("name", ["station_profiles", "grid_poi_layers"])
def test_pois_are_scanned_once_and_pruned_before_any_shuffle(
    plans_of, monkeypatch, name
):
    monkeypatch.setattr(places, "_FEW_PAIRS", 0)
    (poi_plan,) = [
        plan for plan in plans_of(name).split("\n\n") if "/pois.parquet" in plan
    ]
    assert poi_plan.count("/pois.parquet") == 1
    assert "LeftSemi" in poi_plan
    assert "hashpartitioning" not in poi_plan


def test_top_n_limit_is_applied_before_shuffle(plans_of):
    plans = plans_of("top_cell_coverage")
    assert re.search(r"WindowGroupLimit .* 100, Partial", plans)
    assert not re.search("Cartesian|NestedLoop", plans)


def test_header_filter_is_pushed_down_to_scan(plans_of):
    assert "LessThanOrEqual(line_no,1)" in plans_of("read_trip_files")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
