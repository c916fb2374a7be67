"""Shared fixtures: a local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("epicohort-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    # Tests set a checkpoint folder only when the environment names none; it is a static
    # setting, so the session is rebuilt with it.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        folder = tempfile.mkdtemp(prefix="epicohort-ckpt-")
        session = builder.config("spark.checkpoint.dir", folder).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for the files one test writes."""
    return tempfile.mkdtemp(prefix="epicohort-test-")
