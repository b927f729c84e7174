"""What clicks on advertisements lead to: visits of the shop, orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.times import parse_action_time


def _visits(actions: DataFrame) -> DataFrame:
    """``user_id, at, visit`` per session with a known user; ``visit`` tells whether it ordered and paid."""
    rows = actions.where(F.col("session_id").isNotNull()).withColumn("at", parse_action_time()).where(F.col("at").isNotNull())
    sessions = rows.groupBy("session_id").agg(
        F.min(F.when(F.col("user_id") != -1, F.struct("at", "user_id")))["user_id"].alias("user_id"),
        F.min("at").alias("at"),
        *[F.max(F.coalesce(F.col(f"{c}_category_ids") != "", F.lit(False))).alias(c) for c in ("order", "pay")],
    )
    return sessions.where(F.col("user_id").isNotNull()).select("user_id", "at", F.struct("session_id", "at", "order", "pay").alias("visit"))


def ad_click_visits(clicks: DataFrame, actions: DataFrame, hours: int = 24) -> DataFrame:
    """Per advertisement, its clicks, those that led to a visit, and what became of these visits.

    A click leads to its user's next session, if that starts at most
    ``hours`` later.  Time is cut into stretches of that length, so the next
    visit starts in the click's stretch or in the one after.  Each visit is
    therefore laid into its own stretch and the one before, and no task
    orders more of a busy user than two stretches.  Clicks of one user on one
    ad within a second are one row by then.
    """
    seconds = int(hours) * 3600
    stretch = F.floor(F.unix_seconds("at") / seconds)
    counted = clicks.dropDuplicates(["click_id"]).where(F.col("user_id") != -1).withColumn("at", parse_action_time("click_time"))
    counted = counted.where(F.col("at").isNotNull()).groupBy("user_id", "at", "ad_id").agg(F.count("*").alias("n"))
    visits = _visits(actions).select("*", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    rows = counted.withColumn("stretch", stretch).unionByName(visits, allowMissingColumns=True)

    # Latest first; at equal times visits come before clicks, and the smallest session comes last of them.
    backwards = Window.partitionBy("user_id", "stretch").orderBy(F.desc("at"), F.desc_nulls_last("visit.session_id"))
    following = F.last("visit", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    led = rows.withColumn("next", following).where(F.col("n").isNotNull())
    in_time = F.unix_seconds("next.at") - F.unix_seconds("at") <= seconds
    by_visit = led.groupBy("ad_id", F.when(in_time, F.col("next")).alias("visit")).agg(F.sum("n").alias("n"))
    return by_visit.groupBy("ad_id").agg(
        F.sum("n").alias("clicks"),
        F.sum(F.when(F.col("visit").isNotNull(), F.col("n")).otherwise(0)).alias("led_clicks"),
        F.count("visit").alias("visits"),
        F.count_if("visit.order").alias("ordered_visits"),
        F.count_if("visit.pay").alias("paid_visits"),
    )
