"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest

from kiln.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(app_name="kiln-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"
