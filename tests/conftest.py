"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = ["partd_claims", "specialty_aliases", "drug_catalog", "state_territories", "specialty_factors"]


def data_dir(name: str) -> str:
    """A data set under the test data folder: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rxreach-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rxreach-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
