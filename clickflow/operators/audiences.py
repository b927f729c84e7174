"""Audiences of categories, kept as one small summary per category and day.

A summary is a theta sketch: the users with the smallest hashes.  Sketches of
any days can be united, and two categories' sketches intersected, without the
log.  Up to 16,384 users a sketch is exact; beyond that, a count's standard
error is 0.8% of the users in either audience.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.session import materialise
from clickflow.sources.versions import Versions

#: Users that a sketch keeps, as a power of two.
LOG_SIZE = 14
TABLE = "audiences"
AUDIENCE_SCHEMA = StructType().add("category_id", "long").add("users", "binary")


def store_audiences(raw: DataFrame, path: str) -> None:
    """Store who clicked each category on each load date of ``raw``, replacing what was stored for these dates."""
    clicks = raw.where((F.col("click_category_id") != -1) & (F.col("user_id") != -1))
    audiences = clicks.groupBy(F.col("date").alias("part"), F.col("click_category_id").alias("category_id")).agg(
        F.theta_sketch_agg("user_id", LOG_SIZE).alias("users")
    )
    dates = [r.date for r in raw.select("date").distinct().collect()]  # bounded by the calendar
    # One file per date: a date has one small row per category.
    Versions(raw.sparkSession, path).publish({TABLE: (audiences.repartition("part"), dates)})


def audience_overlap(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Users that any two categories share, and users of either, on stored dates strictly between the bounds.

    The result has a row for every pair of categories by its nature, so the
    join of the categories with themselves holds no more rows than that.
    """
    stored = Versions(spark, path)
    dates = [d for d in stored.parts.get(TABLE, {}) if (start is None or d > start) and (end is None or d < end)]
    audiences = materialise(
        stored.read(TABLE, AUDIENCE_SCHEMA, dates).groupBy("category_id").agg(F.theta_union_agg("users", LOG_SIZE).alias("users"))
    )
    a, b = (audiences.select(F.col("category_id").alias(f"category_{x}"), F.col("users").alias(x)) for x in "ab")
    either = F.theta_sketch_estimate(F.theta_union("a", "b", LOG_SIZE))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    # Spread the pairs over all tasks, however few files the audiences fill.
    pairs = a.repartition(spark.sparkContext.defaultParallelism, "category_a").join(b, F.col("category_a") < F.col("category_b"))
    return pairs.select("category_a", "category_b", F.least(both, either).alias("common_users"), either.alias("all_users"))
