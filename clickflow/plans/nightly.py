"""The nightly run: every valid stored task evaluated in shared scans of the log.

The log is reduced once, per session and load date, and these summaries are
joined to the tasks whose dates they fall in, so each further task costs a
pass over the summaries and not over the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clickflow.operators.ingest import counted_actions, distinct_users
from clickflow.operators.pages import with_next_page
from clickflow.operators.sessions import PROFILE_COLUMNS, session_ratios_by
from clickflow.plans.params import parse_task_params
from clickflow.session import BROADCAST_DIGESTS, materialise, selecting
from clickflow.sources.tables import ShopTables
from clickflow.sources.versions import Versions

RESULT_SCHEMA = StructType([StructField("task_id", StringType()), StructField("metric", StringType()), StructField("value", DoubleType())])
SESSION_TABLE, PAGE_TABLE = "session_statistics", "page_conversion"


def _days(tasks: DataFrame, dates: tuple, *columns: str) -> DataFrame:
    """``columns`` of each task with every load date strictly between its bounds that the log can hold."""
    first, last = (F.lit(d).cast("date") for d in dates)
    begin, end = F.greatest(F.date_add("start_date", 1), first), F.least(F.date_sub("end_date", 1), last)
    return tasks.where(begin <= end).select(*columns, F.explode(F.sequence(begin, end)).alias("date")).distinct()


def _passes(wanted: str, value: str) -> Column:
    return (F.size(wanted) == 0) | F.array_contains(wanted, F.col(value))


def session_results(actions: DataFrame, users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Session statistics of each task's cohort, one row per statistic; ``actions`` are typed and counted."""
    daily = actions.groupBy("session_id", "date").agg(
        F.min(F.when(F.col("user_id").isNotNull(), F.struct("action_time", "user_id"))).alias("first_user"),
        F.min("action_time").alias("first"),
        F.max("action_time").alias("last"),
        F.count(F.lit(1)).alias("steps"),
        F.collect_set("search_keyword").alias("searched"),
        F.collect_set("click_category_id").alias("clicked"),
    )
    # A session's few days stay in one row, so that no task's rows are sorted or moved to put them together again.
    days = daily.groupBy("session_id").agg(F.collect_list(F.struct("date", "first_user", "first", "last", "steps", "searched", "clicked")).alias("days"))
    wanted = tasks.select("task_id", "start_date", "end_date", "keywords", "category_ids")
    within = F.filter("days", lambda d: (d["date"] > F.col("start_date")) & (d["date"] < F.col("end_date")))
    chosen = days.crossJoin(F.broadcast(wanted)).select("task_id", "session_id", "keywords", "category_ids", within.alias("days"))
    whole = chosen.where(F.size("days") > 0).select(
        "task_id",
        F.array_min("days.first_user").alias("first_user"),
        F.timestamp_diff("SECOND", F.array_min("days.first"), F.array_max("days.last")).alias("visit_length"),
        F.aggregate("days.steps", F.lit(0).cast("long"), lambda n, steps: n + steps).alias("step_length"),
        ((F.size("keywords") == 0) | F.exists("days.searched", lambda words: F.arrays_overlap(words, F.col("keywords")))).alias("searched"),
        ((F.size("category_ids") == 0) | F.exists("days.clicked", lambda ids: F.arrays_overlap(ids, F.col("category_ids")))).alias("clicked"),
    )
    known = whole.where("searched and clicked").withColumn("user_id", F.col("first_user.user_id"))
    profiled = known.join(distinct_users(users).select("user_id", *PROFILE_COLUMNS), "user_id")
    filters = tasks.select("task_id", "min_age", "max_age", "professionals", "cities", F.col("sex").alias("wanted_sex"))
    cohort = profiled.join(filters, "task_id").where(
        (F.col("min_age").isNull() | F.col("age").between(F.col("min_age"), F.col("max_age")))
        & _passes("professionals", "professional")
        & _passes("cities", "city")
        & (F.col("wanted_sex").isNull() | (F.col("sex") == F.col("wanted_sex")))
    )
    report = tasks.select("task_id").join(session_ratios_by(cohort, "task_id"), "task_id", "left").fillna(0)
    names = [c for c in report.columns if c != "task_id"]
    return report.select("task_id", F.inline(F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names))))


def page_results(actions: DataFrame, tasks: DataFrame, dates: tuple) -> DataFrame:
    """One-step conversion along each task's flow over its dates, one row per step.

    Nearly every session has one load date.  Its page pairs are counted once
    per date, and each task adds up its dates.  Only sessions with rows of
    several dates are ordered anew for each span of dates, since a task can
    leave out some of their rows.
    """
    spans = _days(tasks, dates, "start_date", "end_date")
    # Sessions are named by digests of 128 bits, which take half the memory of their ids.
    digests = [F.xxhash64("session_id").alias("digest_a"), F.xxhash64(F.lit("b"), "session_id").alias("digest_b")]
    rows = actions.select(*digests, "date", "action_time", "page_id")
    # Half of a digest can name two sessions; both are then ordered anew, which is right for any session.
    several = selecting(rows.groupBy("digest_a").agg(F.min("date").alias("a"), F.max("date").alias("b")).where("a < b").select("digest_a"), BROADCAST_DIGESTS)

    def pairs(chosen: DataFrame, *within: str) -> DataFrame:
        keyed = chosen.select(F.struct(*within, "digest_a", "digest_b").alias("session_id"), "action_time", "page_id")
        return with_next_page(keyed).groupBy(*(f"session_id.{c}" for c in within), "from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))

    once = pairs(rows.join(several, "digest_a", "left_anti"), "date").join(spans, "date").drop("date")
    # Dealt out before they are repeated for each span, since a task that reads the log can hold very many of them.
    spread = rows.join(several, "digest_a", "left_semi").repartition("digest_a", "digest_b", "date")
    anew = pairs(spread.join(spans, "date"), "start_date", "end_date")
    keys = ["start_date", "end_date", "from_page"]
    counts = materialise(once.unionByName(anew).groupBy(*keys, "to_page").agg(F.sum("n").alias("n")))

    steps = tasks.where(F.size("flow") > 1).select("task_id", "start_date", "end_date", "flow", F.explode(F.sequence(F.lit(0), F.size("flow") - 1)).alias("step"))
    steps = steps.select("task_id", "start_date", "end_date", "step", F.get("flow", F.greatest(F.col("step") - 1, F.lit(0))).alias("from_page"), F.when(F.col("step") > 0, F.get("flow", F.col("step"))).alias("to_page"))
    views = steps.where("step = 0").join(counts.groupBy(*keys).agg(F.sum("n").alias("n")), keys, "left").select("task_id", "step", "n")
    moves = steps.where("step > 0").join(counts, [*keys, "to_page"], "left").select("task_id", "step", "n")
    value = F.coalesce("n", F.lit(0)).cast("double")
    before = F.lag(value).over(Window.partitionBy("task_id").orderBy("step"))
    rated = views.unionByName(moves).select("task_id", "step", F.try_divide(value, before).alias("value"))
    return rated.where("step > 0").select("task_id", F.concat(F.lit("step_"), F.col("step").cast("string")).alias("metric"), "value")


def run_stored_tasks(tables: ShopTables, results: str) -> DataFrame:
    """Run all valid session and page tasks and return what the result tables at ``results`` now hold for them.

    Each task's rows replace those of its earlier run, even by none; the rows
    of all other tasks stay.  Both tables change in one step.
    """
    tasks = materialise(parse_task_params(tables.tasks).where(F.col("valid") & F.col("task_type").isin("session", "page")))
    ids = {kind: [r.task_id for r in tasks.where(F.col("task_type") == kind).select("task_id").collect()] for kind in ("session", "page")}  # one row per stored task
    bounds = tasks.agg(F.min("start_date"), F.max("end_date")).first()
    actions = counted_actions(tables.actions, *bounds)
    dates = tuple(actions.agg(F.min("date"), F.max("date")).first())
    by_kind = [tasks.where(F.col("task_type") == kind) for kind in ("session", "page")]
    found = session_results(actions, tables.users, by_kind[0]), page_results(actions, by_kind[1], dates)
    rows = [r.withColumn("part", F.col("task_id")) for r in found]
    new = Versions(tables.spark, results).publish({SESSION_TABLE: (rows[0], ids["session"]), PAGE_TABLE: (rows[1], ids["page"])})
    return new.read(SESSION_TABLE, RESULT_SCHEMA, ids["session"]).unionAll(new.read(PAGE_TABLE, RESULT_SCHEMA, ids["page"]))
