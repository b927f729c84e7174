"""Accounts that act faster than people can, and the action log without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.times import parse_action_time
from clickflow.schema import RAW_ACTION_COLUMNS
from clickflow.session import selecting


def find_crawlers(raw: DataFrame, limit: int = 100, minutes: int = 10) -> DataFrame:
    """Users with more than ``limit`` actions within some span of ``minutes``, with their fastest span.

    A re-delivered row counts once.  Accounts whose rows in two neighbouring
    stretches of ``minutes``, re-deliveries included, don't exceed ``limit``
    are ruled out first.  The actions of the others are counted per user and
    second.  Seconds are then laid into their own stretch of ``minutes`` and
    the one before, so a span that starts in a stretch lies within it, and no
    task orders all actions of one account.
    """
    length = int(minutes) * 60
    second = F.unix_seconds(parse_action_time())
    known = raw.where((F.col("user_id") != -1) & second.isNotNull())
    busy = known.groupBy("user_id", F.floor(second / length).alias("stretch")).agg(F.count("*").alias("n"))
    two = F.sum("n").over(Window.partitionBy("user_id").orderBy("stretch").rangeBetween(0, 1))
    fast = busy.select("user_id", two.alias("n")).where(F.col("n") > limit).select("user_id").distinct()
    rows = known.join(selecting(fast), "user_id", "left_semi").select(*RAW_ACTION_COLUMNS).distinct()
    seconds = rows.select("user_id", second.alias("second"))
    seconds = seconds.groupBy("user_id", "second").agg(F.count("*").alias("n"))
    own = F.floor(F.col("second") / length)
    laid = seconds.select("*", own.alias("own"), F.explode(F.array(own, own - 1)).alias("stretch"))
    span = Window.partitionBy("user_id", "stretch").orderBy("second").rangeBetween(0, length - 1)
    spans = laid.withColumn("in_span", F.sum("n").over(span)).where(F.col("own") == F.col("stretch"))
    peak = F.max(F.struct("in_span", (-F.col("second")).alias("earliness")))
    found = spans.groupBy("user_id").agg(F.sum("n").alias("actions"), peak.alias("peak")).where(F.col("peak.in_span") > limit)
    return found.select("user_id", "actions", F.col("peak.in_span").alias("peak_actions"), F.timestamp_seconds(-F.col("peak.earliness")).alias("peak_start"))


def without_users(raw: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of all other users as they are, repeats and unreadable times included."""
    return raw.join(selecting(users.select("user_id")), "user_id", "left_anti").select(*raw.columns)
