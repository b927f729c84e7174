"""Reproducible session samples stratified by start day and hour.

A fixed total is split equally over the days that have sessions and, within
a day, in proportion to each hour's sessions, flooring in exact integer
arithmetic.  Each hour then yields exactly its quota of sessions, chosen
uniformly without replacement by a seeded hash, so the same seed and input
always give the same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.sessions import sessions_per_hour

DEFAULT_SALT_BUCKETS = 64


def hourly_quotas(sessions: DataFrame, total: int = 100) -> DataFrame:
    """Per (day, hour): ``sessions``, ``day_sessions`` and the ``quota`` to draw.

    ``per_day = total div days``; ``quota = min(n_hour, n_hour * per_day div n_day)``.
    The windows run over the per-hour table, whose size is bounded by the
    calendar (24 rows per day), never over sessions.
    """
    hours = sessions_per_hour(sessions)
    day_sessions = F.sum("sessions").over(Window.partitionBy("day"))
    days = F.size(F.collect_set("day").over(Window.partitionBy(F.lit(1))))
    with_day = hours.select("day", "hour", "sessions", day_sessions.cast("bigint").alias("day_sessions"), days.alias("_days"))
    per_day = F.expr(f"CAST({int(total)} AS BIGINT) div _days")
    quota = F.least(F.col("sessions"), F.expr("sessions * _per_day div day_sessions"))
    with_day = with_day.withColumn("_per_day", per_day)
    return with_day.select("day", F.col("hour").cast("int"), "sessions", "day_sessions", quota.cast("bigint").alias("quota"))


def _draw_key(seed: int) -> F.Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("session_id")))


def sample_by_quota(sessions: DataFrame, quotas: DataFrame, seed: int = 0, salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Exactly ``quota`` sessions of each (day, hour), the smallest by a seeded hash.

    A busy hour must not land in one task, so selection runs in two rounds:
    sessions are spread over ``salt_buckets`` sub-groups of their hour, each
    sub-group keeps its own ``quota`` best candidates, and only those
    candidates (at most ``salt_buckets * quota`` per hour) are ranked per
    hour.  The result equals ranking the whole hour at once.  The quota
    table is one row per day-hour, so it is broadcast.
    """
    keyed = sessions.select(
        "*",
        F.to_date("start_time").alias("_day"),
        F.hour("start_time").alias("_hour"),
        _draw_key(seed).alias("_key"),
    ).withColumn("_salt", F.pmod(F.xxhash64("session_id"), F.lit(int(salt_buckets))))
    q = quotas.select(F.col("day").alias("_day"), F.col("hour").alias("_hour"), "quota").where(F.col("quota") > 0)
    keyed = keyed.join(F.broadcast(q), ["_day", "_hour"], "inner")
    order = [F.col("_key"), F.col("session_id")]
    first = keyed.withColumn("_r1", F.row_number().over(Window.partitionBy("_day", "_hour", "_salt").orderBy(*order)))
    candidates = first.where(F.col("_r1") <= F.col("quota"))
    second = candidates.withColumn("_r2", F.row_number().over(Window.partitionBy("_day", "_hour").orderBy(*order)))
    return second.where(F.col("_r2") <= F.col("quota")).drop("_day", "_hour", "_key", "_salt", "quota", "_r1", "_r2")


def session_random_extract(sessions: DataFrame, total: int = 100, seed: int = 0, task_id: str | None = None) -> DataFrame:
    """The sample as stored: ``task_id, session_id, start_time`` and comma-joined lists."""
    picked = sample_by_quota(sessions, hourly_quotas(sessions, total), seed)
    return picked.select(
        F.lit(task_id).cast("string").alias("task_id"),
        "session_id",
        "start_time",
        F.array_join(F.col("search_keywords"), ",").alias("search_keywords"),
        F.array_join(F.col("click_category_ids").cast("array<string>"), ",").alias("click_category_ids"),
    )
