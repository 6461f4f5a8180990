"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and ``odd``, a
small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from crease.session import build_session


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]",
        app_name="crease-tests",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g", "spark.sql.ansi.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crease-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(_data_root() / "odd")
