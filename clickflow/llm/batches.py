"""How many texts go to a Python worker at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Send a thousand rows at a time instead of Spark's usual ten thousand.

    Texts are long, and both the executor and its workers hold whole batches.
    A number that the session has set itself stays.
    """
    if spark.conf.get(_SETTING) == "10000":
        spark.conf.set(_SETTING, "1000")
