"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="forumlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("forumlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def forum_dir(spark) -> str:
    """Tables made up for the tests in which tags have several hundred questions a year."""
    from tests.forum import write_forum

    return write_forum(spark, tempfile.mkdtemp(prefix="forumlens-forum-"))


@pytest.fixture(scope="session")
def odd() -> str:
    """The small tables with NULLs, copies and repeated keys; sf0.01 if they are absent."""
    path = data_dir("odd")
    return path if os.path.isdir(path) else data_dir("sf0.01")
