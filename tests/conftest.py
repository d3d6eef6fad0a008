"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterflow.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def data_sets() -> list[Path]:
    """The scales to check against oracles, plus the copy with odd rows when present."""
    root = data_root()
    sets = [root / "sf0.001", root / "sf0.01"]
    odd = root / "odd"
    if odd.is_dir():
        sets.append(odd)
    return sets


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session(app_name="meterflow-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-tests-"))
    yield s
    s.stop()
