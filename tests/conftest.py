"""Shared fixtures: a local Spark session with a scratch shared folder, and the test data
folder taken from TEST_DATA_DIR (it holds sf0.001, sf0.01 and sf0.1)."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are rendered in the Python process's zone; UTC keeps them
    # comparable with the DuckDB statements.
    os.environ["TZ"] = "UTC"
    time.tzset()
    scratch = tempfile.mkdtemp(prefix="viewscope-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("viewscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for a test's own tables and checkpoints."""
    return tempfile.mkdtemp(prefix="viewscope-case-", dir="/tmp")
