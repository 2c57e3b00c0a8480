"""Shared fixtures: one local Spark session and the table folders from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row table set next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from lampkit.session import DEFAULT_CONF
    scratch = tempfile.mkdtemp(prefix="run-")
    builder = SparkSession.builder.master("local[4]").appName("lampkit-tests")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: trains models on the sf0.01 tables")
