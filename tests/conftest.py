"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

from fraglens.session import build_session

sys.path.insert(0, os.path.dirname(__file__))


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "fraglens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{_data_root()}/sf0.1"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{_data_root()}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
