"""Shared fixtures: one local Spark session with a scratch shared folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from warestar.session import build_session
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": folder})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    from warestar.session import new_run_dir
    return new_run_dir(spark, "test")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")
