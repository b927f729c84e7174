"""How visits unfold: category funnels, time spent on pages, and what searchers click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.times import parse_action_time
from clickflow.operators.categories import KIND_CLICK, KIND_ORDER, KIND_PAY, category_events
from clickflow.operators.ingest import counted_actions
from clickflow.operators.keywords import _searches_by_raw_text
from clickflow.operators.ranking import top_k_per_group


def category_funnel_by_day(raw: DataFrame) -> DataFrame:
    """Sessions that clicked a category, then ordered it, then paid for it, by the day of the first click.

    Each step looks for its earliest event at or after the step before, so
    every join has one row per session and category on its left.
    """
    events = category_events(raw.where(F.col("session_id").isNotNull()), extra=["action_time"])
    events = events.withColumn("at", parse_action_time("action_time")).where(F.col("at").isNotNull())
    keys = ["session_id", "category_id"]
    steps = events.where(F.col("kind") == KIND_CLICK).groupBy(*keys).agg(F.min("at").alias("clicked"))
    for kind, before, name in ((KIND_ORDER, "clicked", "ordered"), (KIND_PAY, "ordered", "paid")):
        later = events.where(F.col("kind") == kind).select(*keys, "at").join(steps.select(*keys, before), keys)
        steps = steps.join(later.where(F.col("at") >= F.col(before)).groupBy(*keys).agg(F.min("at").alias(name)), keys, "left")
    return steps.groupBy(F.to_date("clicked").alias("day"), "category_id").agg(
        *[F.count(c).alias(f"{c}_sessions") for c in ("clicked", "ordered", "paid")]
    )


def page_dwell_times(raw: DataFrame, start: str | None = None, end: str | None = None, inclusive: bool = False) -> DataFrame:
    """Number of stays on each page that another action followed, and their exact median in seconds."""
    following = F.lead("action_time").over(Window.partitionBy("session_id").orderBy("action_time", "page_id"))
    rows = counted_actions(raw, start, end, inclusive).select("session_id", "page_id", "action_time")
    stays = rows.select("page_id", F.timestamp_diff("SECOND", F.col("action_time"), following).alias("seconds"))
    counts = stays.where(F.col("seconds").isNotNull()).groupBy("page_id", "seconds").agg(F.count("*").alias("n"))
    return counts.groupBy("page_id").agg(F.sum("n").alias("dwells"), F.percentile("seconds", F.lit(0.5), F.col("n")).alias("median_seconds"))


def session_keyword_affinity(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories most clicked by the sessions that searched each keyword."""
    searched = _searches_by_raw_text(raw).select("keyword", "session_id").distinct()
    clicked = counted_actions(raw).where(F.col("click_category_id").isNotNull())
    clicked = clicked.groupBy("session_id", F.col("click_category_id").alias("category_id")).agg(F.count("*").alias("n"))
    pairs = searched.join(clicked, "session_id").groupBy("keyword", "category_id").agg(F.sum("n").alias("clicks"), F.count("*").alias("sessions"))
    ranked = top_k_per_group(pairs, ["keyword"], [F.desc("clicks"), F.asc("category_id")], k)
    return ranked.select("keyword", "rank", "category_id", "clicks", "sessions")
