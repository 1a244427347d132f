"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from ordermarts.session import build_session
from tiny_sources import write_tiny_sources


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="ordermarts-tests-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = build_session(
        "ordermarts-tests", master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch_dir, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch_dir, "checkpoints"),
            "spark.driver.memory": "4g",
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def tiny(scratch_dir) -> str:
    """Folder of the tiny made-up sources."""
    return write_tiny_sources(scratch_dir)
