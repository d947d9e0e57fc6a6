"""Shared fixtures for the Spark session and sample data directories."""

import os
from pathlib import Path

import pytest

from carryover.session import build_session
from tests.support import read_tables, inject_dirty_data, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def medium(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory):
    """Write a copy of the small dataset with injected nulls, empty strings, duplicate rows and duplicate keys."""
    return write_tables(
        tmp_path_factory.mktemp("rough"), inject_dirty_data(read_tables(small))
    )
