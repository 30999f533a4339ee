"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest

from spokecast.operators.joins import BROADCAST_BYTES_CONF, GROUP_VALUES_CONF
from spokecast.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # As on a cluster, tasks cannot import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Force the large-data code paths: no broadcasts, whole-group collection or coalescing."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(GROUP_VALUES_CONF, "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
