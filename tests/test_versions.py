"""Published tables: whole versions only, whatever stops a write."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.sources.versions import Versions

SCHEMA = StructType().add("key", "string").add("n", "long")


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA).withColumn("part", F.col("key"))


def held(version, *parts):
    return sorted(tuple(r) for r in version.read("t", SCHEMA, list(parts) or None).collect())


def test_parts_are_replaced_kept_and_emptied(spark):
    path = tempfile.mkdtemp()
    assert held(Versions(spark, path)) == []
    Versions(spark, path).publish({"t": (rows(spark, ("a", 1), ("b", 2), ("c/ =%", 3)), [])}, batch=4)
    version = Versions(spark, path)
    assert version.batch == 4 and held(version) == [("a", 1), ("b", 2), ("c/ =%", 3)] and held(version, "c/ =%", "x") == [("c/ =%", 3)]
    version.publish({"t": (rows(spark, ("a", 7)), ["a", "b"]), "u": (rows(spark, ("z", 0)), [])})
    assert held(Versions(spark, path)) == [("a", 7), ("c/ =%", 3)]
    assert held(version) == [("a", 1), ("b", 2), ("c/ =%", 3)]  # a reader of the earlier version isn't disturbed


def test_a_write_that_stops_midway_changes_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp()
    Versions(spark, path).publish({"t": (rows(spark, ("a", 1)), [])})
    broken = rows(spark, ("a", 2), ("b", 3)).withColumn("n", F.when(F.col("key") == "b", F.raise_error(F.lit("stopped"))).otherwise(F.col("n")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        Versions(spark, path).publish({"t": (broken, ["a"])})
    assert held(Versions(spark, path)) == [("a", 1)]


def test_a_second_writer_is_refused(spark):
    path = tempfile.mkdtemp()
    first, second = Versions(spark, path), Versions(spark, path)
    first.publish({"t": (rows(spark, ("a", 1)), [])})
    with pytest.raises(RuntimeError):
        second.publish({"t": (rows(spark, ("a", 2)), [])})
    assert held(Versions(spark, path)) == [("a", 1)]
