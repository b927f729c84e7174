"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding `sf0.001`, `sf0.01`, `sf0.1` (and `odd`, a small copy
with nulls, repeats and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="clickflow-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clickflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders():
    base = data_dir()
    out = {"small": os.path.join(base, "sf0.001"), "medium": os.path.join(base, "sf0.01")}
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out["odd"] = odd
    return out
