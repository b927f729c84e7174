"""Visits of users, kept current as actions arrive in any order.

A visit ends once its user has paused.  Actions less than a pause apart are
always of one visit, so they are kept as pieces: per user, stretch of time
and session, the first and last action and their number.  A batch adds up the
pieces of the days it has actions of.  Its pieces are then laid between the
visits stored around these days, which they lengthen or join, and only
visits that changed are counted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickflow.functions.times import parse_action_time
from clickflow.session import materialise
from clickflow.sources.versions import Versions
from clickflow.streaming.sources import run_until_caught_up

PIECES, VISITS = "pieces", "visits"
PIECE_KEYS = ["user_id", "day", "stretch", "session_id"]
PIECE_SCHEMA = (
    StructType().add("user_id", "long").add("day", "date").add("stretch", "long").add("session_id", "string")
    .add("first", "timestamp").add("last", "timestamp").add("actions", "long")
)
VISIT_SCHEMA = (
    StructType().add("user_id", "long").add("visit_start", "timestamp").add("visit_end", "timestamp").add("actions", "long").add("sessions", "long")
)


def _pieces(actions: DataFrame, seconds: int) -> DataFrame:
    rows = actions.where(F.col("user_id") != -1).select("user_id", "session_id", parse_action_time().alias("at")).where(F.col("at").isNotNull())
    rows = rows.withColumn("day", F.to_date("at")).withColumn("stretch", F.floor(F.unix_seconds("at") / seconds))
    return rows.groupBy(PIECE_KEYS).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("actions"))


def _days(rows: DataFrame) -> list[str]:
    return [str(r.day) for r in rows.select("day").distinct().collect()]  # bounded by the calendar


def _around(part: str, days: list[str], pause: int) -> bool:
    """Whether visits that start and end on the days named by ``part`` can be joined by actions on one of ``days``."""
    start, end = map(dt.date.fromisoformat, part.split("_"))
    margin = dt.timedelta(days=1 + pause // 86400)
    return any(start - margin <= dt.date.fromisoformat(day) <= end + margin for day in days)


def _joined(visits: DataFrame, added: DataFrame, pause: int) -> DataFrame:
    """Stored visits and new pieces as visits; ``actions`` is null where a visit has to be counted again.

    A user has at most one row per stretch here, so the number of rows that a
    task orders for one user is bounded by the calendar.
    """
    spans = added.groupBy("user_id", "day", "stretch").agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"))
    rows = visits.unionByName(spans.drop("day", "stretch"), allowMissingColumns=True)
    in_time = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    before = F.max("visit_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_seconds("visit_start") - F.unix_seconds(before) > pause, F.lit(True))
    rows = rows.withColumn("opens", opens.cast("int"))
    rows = rows.withColumn("visit", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    counted = F.bool_and(F.col("actions").isNotNull())
    return rows.groupBy("user_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *[F.when(counted, F.max(c)).alias(c) for c in ("actions", "sessions")]
    ).drop("visit")


def add_batch(batch: DataFrame, number: int, path: str, pause: int) -> None:
    """Bring the tables at ``path`` up to date with a batch; they change in one step, once per batch number."""
    added = materialise(_pieces(batch, pause))
    version = Versions(batch.sparkSession, path)
    days = _days(added)
    if not days or version.batch is not None and version.batch >= number:
        return
    pieces = version.read(PIECES, PIECE_SCHEMA, days).unionByName(added).groupBy(PIECE_KEYS)
    pieces = materialise(pieces.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions")))

    around = [part for part in version.parts.get(VISITS, {}) if _around(part, days, pause)]
    visits = materialise(_joined(version.read(VISITS, VISIT_SCHEMA, around), added, pause))
    changed = visits.where(F.col("actions").isNull()).select("user_id", "visit_start", "visit_end")
    changed = changed.withColumn("day", F.explode(F.sequence(F.to_date("visit_start"), F.to_date("visit_end"))))
    other_days = sorted(set(_days(changed)) - set(days))
    held = pieces.unionByName(version.read(PIECES, PIECE_SCHEMA, other_days))
    counted = changed.join(held, ["user_id", "day"]).where(F.col("first").between(F.col("visit_start"), F.col("visit_end")))
    counted = counted.groupBy("user_id", "visit_start", "visit_end").agg(F.sum("actions").alias("actions"), F.countDistinct("session_id").alias("sessions"))
    current = visits.where(F.col("actions").isNotNull()).unionByName(counted)
    part = F.concat_ws("_", F.to_date("visit_start").cast("string"), F.to_date("visit_end").cast("string"))
    version.publish({PIECES: (pieces.withColumn("part", F.col("day").cast("string")), days), VISITS: (current.withColumn("part", part), around)}, number)


def stream_user_visits(stream: DataFrame, folder: str, minutes: int = 30, every: str | None = None) -> StreamingQuery:
    """Keep every user's visits current in ``folder``, which also holds the stream's progress.

    A visit ends where its user does nothing for more than ``minutes``,
    whatever the sessions.  Late rows, however late, lengthen visits or join
    two into one.  Rows without a known user or a valid time are skipped.
    Starting again in the same folder goes on where the stream stopped; see
    ``every`` in :func:`run_until_caught_up`.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, number: add_batch(batch, number, f"{folder}/tables", int(minutes) * 60))
    return run_until_caught_up(writer, f"{folder}/progress", every)


def read_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The current visits: `user_id, visit_start, visit_end, actions, sessions`."""
    return Versions(spark, f"{folder}/tables").read(VISITS, VISIT_SCHEMA)
