"""Shared fixtures: one local Spark session and the table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import time

import pytest
from pyspark import SparkConf

from cabmetrics.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g",
            "spark.sql.maxMetadataStringLength": "10000"}
    if not SparkConf().get("spark.checkpoint.dir", None):
        conf["spark.checkpoint.dir"] = str(tmp_path_factory.mktemp("checkpoint"))
    session = build_session("local[4]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def work(tmp_path) -> str:
    return str(tmp_path)
