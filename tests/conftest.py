"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from fuelstats.operators.groups import MAX_GROUP_ROWS_SETTING
from fuelstats.operators.joins import MAX_BROADCAST_KEYS_SETTING
from fuelstats.session import build_session
from tests.builders import settings, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the rating tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a directory of small tables with many nulls, ties, duplicates and unusual strings."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_tasks(spark):
    """Lower the size limits so that a few dozen rows exercise every oversized-group code path."""
    limits = {
        MAX_GROUP_ROWS_SETTING: "5",
        MAX_BROADCAST_KEYS_SETTING: "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, limits):
        yield


@pytest.fixture(params=["groups_fit", "groups_oversized"])
def either_route(request):
    """Run a test once with the default limits and once with the ``tiny_tasks`` limits."""
    if request.param == "groups_oversized":
        request.getfixturevalue("tiny_tasks")
