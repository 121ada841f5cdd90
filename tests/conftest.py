"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from blotter import limits
from blotter.session import build_session, overridden
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to catch results that depend on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small():
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large():
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def as_if_huge(spark):
    """Lower the limits to force the large-input code paths: no broadcast joins, salted keys and split groups."""
    settings = {
        limits.BROADCAST_BYTES_KEY: "0",
        limits.ROWS_PER_TASK_KEY: "60",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(params=["as_small", "as_if_huge"])
def any_size(request):
    """Run a test once with the default limits and once with the large-input code paths forced."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
