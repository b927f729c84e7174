"""Approximate distinct counts with bounded memory per group.

``approx_count_distinct`` keeps one HyperLogLog++ sketch per group and
partition and merges sketches in the shuffle, so memory does not grow with
the number of distinct users or sessions.  ``rsd`` is the relative standard
deviation; the defaults keep the error bounds below at four or more standard
deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.categories import category_events


def _known_user():
    return F.when(F.col("user_id") != -1, F.col("user_id"))


def approx_distinct_users_per_category(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users (null and -1 excluded) mentioning each active category."""
    events = category_events(raw, extra=["user_id"])
    return events.groupBy("category_id").agg(F.approx_count_distinct(_known_user(), rsd).cast("bigint").alias("users_est"))


def approx_daily_active_users(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct users and sessions per load date."""
    return raw.groupBy(F.to_date("date").alias("date")).agg(
        F.approx_count_distinct(_known_user(), rsd).cast("bigint").alias("users_est"),
        F.approx_count_distinct("session_id", rsd).cast("bigint").alias("sessions_est"),
    )
