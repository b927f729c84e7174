"""Running click counts of advertisements, without users who click one ad suspiciously often.

A user can be blocked after their clicks were counted.  So the counts of each
known user are kept by day, and a newly blocked user's are taken back from
the published ones.  All tables change in one step per batch, which carries
the batch's number: a batch that runs again after a stop is either missing
as a whole or recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickflow.functions.times import parse_action_time
from clickflow.session import materialise
from clickflow.sources.versions import Versions
from clickflow.streaming.sources import run_until_caught_up

NOT_LOGGED_IN = -1
COUNT_SCHEMA = StructType().add("day", "date").add("city_id", "long").add("ad_id", "long").add("clicks", "long")
USER_SCHEMA = StructType([*StructType().add("user_id", "long").fields, *COUNT_SCHEMA.fields])
BLOCKED_SCHEMA = StructType().add("user_id", "long")
COUNTS, BY_USER, BLOCKED = "clicks", "user_clicks", "blocked_users"


def _add_up(*tables: DataFrame) -> DataFrame:
    """Rows with equal keys as one, their clicks added; ``tables`` have the same columns."""
    rows = tables[0]
    for more in tables[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy([c for c in rows.columns if c != "clicks"]).agg(F.sum("clicks").alias("clicks"))


def _days(rows: DataFrame) -> list[str]:
    return [str(r.day) for r in rows.select("day").distinct().collect()]  # bounded by the calendar


def _by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.col("day").cast("string"))


def count_batch(batch: DataFrame, number: int, path: str, limit: int) -> None:
    """Add a batch of distinct, typed clicks to the tables at ``path`` and correct what blocked users had given.

    Clicks arrive roughly in time order, so a batch rewrites the few days it
    has clicks of.  Other days are only read, and rewritten, where a newly
    blocked user clicked on them.
    """
    # Read even a batch that was published before a stop: reading it also saves which clicks the stream has seen.
    added = materialise(batch.groupBy("user_id", "day", "city_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks")))
    version = Versions(batch.sparkSession, path)
    if version.batch is not None and version.batch >= number:
        return
    days = _days(added)
    known = added.where(F.col("user_id") != NOT_LOGGED_IN)
    users = materialise(_add_up(version.read(BY_USER, USER_SCHEMA, days), known))
    blocked = version.read(BLOCKED, BLOCKED_SCHEMA)
    over = users.groupBy("user_id", "day", "ad_id").agg(F.sum("clicks").alias("n")).where(F.col("n") > limit).select("user_id").distinct()
    newly = materialise(over.join(blocked, "user_id", "left_anti"))
    tables = {BY_USER: (_by_day(users), days)}

    counted = added.join(blocked.unionByName(newly), "user_id", "left_anti")
    if not newly.isEmpty():
        given = version.read(BY_USER, USER_SCHEMA).join(newly, "user_id", "left_semi")
        counted = counted.unionByName(given.withColumn("clicks", -F.col("clicks")))
        tables[BLOCKED] = (blocked.unionByName(newly).withColumn("part", F.lit("all")), ["all"])
    change = materialise(_add_up(counted.drop("user_id")))
    changed = _days(change)
    tables[COUNTS] = (_by_day(_add_up(version.read(COUNTS, COUNT_SCHEMA, changed), change).where("clicks > 0")), changed)
    version.publish(tables, number)


def stream_ad_clicks(stream: DataFrame, folder: str, limit: int = 100, every: str | None = None) -> StreamingQuery:
    """Keep click counts per day, city and ad current in ``folder``, which also holds the stream's progress.

    A click counts once however often it is delivered.  A user with more than
    ``limit`` clicks on one ad within one day is blocked for good, and none
    of their clicks count.  Clicks without a valid time are skipped; users
    who aren't logged in are never blocked.  Starting again in the same
    folder goes on where the stream stopped; see ``every`` in
    :func:`run_until_caught_up`.
    """
    day: Column = F.to_date(parse_action_time("click_time"))
    clicks = stream.select("click_id", day.alias("day"), "user_id", "city_id", "ad_id").where("day is not null")
    writer = clicks.dropDuplicates(["click_id"]).writeStream.foreachBatch(lambda batch, number: count_batch(batch, number, f"{folder}/tables", limit))
    return run_until_caught_up(writer, f"{folder}/progress", every)


def read_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The current counts: `day, city_id, ad_id, clicks`."""
    return Versions(spark, f"{folder}/tables").read(COUNTS, COUNT_SCHEMA)


def read_blocked_users(spark: SparkSession, folder: str) -> DataFrame:
    return Versions(spark, f"{folder}/tables").read(BLOCKED, BLOCKED_SCHEMA)
