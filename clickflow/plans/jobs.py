"""Jobs that write: ingest, reloads, merges, upserts and stored report runs.

Each job takes the table locations it reads and writes as arguments and is
safe to start again after a stop: it either replaces whole partitions or a
whole run's rows, and every write commits atomically through Spark's file
commit protocol.  Where a job rewrites partitions of the table it also
reads, the rows to write are first checkpointed to the session's shared
checkpoint folder, which cuts the lineage to the files being replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickflow.operators import categories, crawlers, ingest, pages, sessions
from clickflow.operators.cohort import Cohort
from clickflow.schema import (
    CLEAN_ACTION_COLUMNS,
    CLEAN_ACTION_SCHEMA,
    RAW_ACTION_COLUMNS,
    RAW_ACTION_SCHEMA,
    SESSION_SUMMARY_SCHEMA,
)
from clickflow.session import BROADCAST_DIGESTS, ensure_checkpoint_dir, selecting
from clickflow.sources import sinks, versions

QUARANTINE_DDL = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in RAW_ACTION_SCHEMA.fields] + ["reason string"])
CLEAN_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_ACTION_SCHEMA.fields)


def _with_field(schema: StructType, name: str, data_type) -> StructType:
    return StructType([*schema.fields, StructField(name, data_type)])


def new_run_id() -> str:
    """A fresh run id: 32 hex digits, shared by every row of one run."""
    return uuid.uuid4().hex


def _materialise(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_ACTION_SCHEMA).parquet(path).select(*CLEAN_ACTION_COLUMNS)


def write_quarantine(raw: DataFrame, path: str) -> None:
    """Replace the quarantine table with the invalid rows of ``raw``, partitioned by load date."""
    sinks.replace_table(ingest.quarantine_actions(raw), path, ["date"])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    schema = _with_field(RAW_ACTION_SCHEMA, "reason", StringType())
    return spark.read.schema(schema).parquet(path).select(*RAW_ACTION_COLUMNS, "reason")


def ingest_actions(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate and type the raw log into a clean table partitioned by load date.

    Replaces both tables; every input row lands in exactly one of them.
    Returns the clean table as written.
    """
    sinks.replace_table(ingest.clean_actions(raw), clean_path, ["date"])
    write_quarantine(raw, quarantine_path)
    return read_clean(raw.sparkSession, clean_path)


def reload_action_dates(raw: DataFrame, dates: list[str], clean_path: str, quarantine_path: str) -> DataFrame:
    """Re-ingest the raw rows of the listed load dates, replacing only those partitions.

    The raw rows are filtered on the partition column, so only those dates
    are read.  A listed date that has no valid rows any more ends as an empty
    partition of the clean table, one without invalid rows as an empty one of
    the quarantine.
    Both writes replace whole partitions, so a restart gives the same table.
    """
    spark = raw.sparkSession
    wanted = sorted({str(d) for d in dates})
    chosen = raw.where(F.col("date").isin(wanted))
    for rows, path, ddl in (
        (ingest.clean_actions(chosen), clean_path, CLEAN_DDL),
        (ingest.quarantine_actions(chosen), quarantine_path, QUARANTINE_DDL),
    ):
        sinks.replace_partitions(rows, path, ["date"])
        present = {str(r["date"]) for r in rows.select("date").distinct().collect()}  # listed dates at most
        for day in wanted:
            if day not in present:
                sinks.empty_partition(spark, path, ddl, "date", day)
    return read_clean(spark, clean_path).where(F.col("date").isin([F.lit(d).cast("date") for d in wanted]))


def write_action_log(log: DataFrame, path: str) -> None:
    """Store a raw log with its ``source`` column, partitioned by load date."""
    with_source = log if "source" in log.columns else log.withColumn("source", F.lit("log"))
    sinks.replace_table(with_source.select(*RAW_ACTION_COLUMNS, "source"), path, ["date"])


def read_action_log(spark: SparkSession, path: str) -> DataFrame:
    schema = _with_field(RAW_ACTION_SCHEMA, "source", StringType())
    return spark.read.schema(schema).parquet(path).select(*RAW_ACTION_COLUMNS, "source")


def merge_late_into(spark: SparkSession, log_path: str, late: DataFrame) -> DataFrame:
    """Add the late batch's new rows to the stored log, writing only into their dates.

    New rows are late rows equal to no stored row.  They are checkpointed
    and then appended, partitioned by load date, so only the partitions
    that receive late rows get new files and no existing file is rewritten.
    A rerun finds every row already present and writes nothing, and an
    interrupted append commits no files, so the job is safe to restart.
    """
    log = read_action_log(spark, log_path)
    added = _materialise(ingest.new_late_rows(log, late).withColumn("source", F.lit("late")))
    if not added.isEmpty():
        added.select(*RAW_ACTION_COLUMNS, "source").write.mode("append").partitionBy("date").parquet(log_path)
    return read_action_log(spark, log_path)


def remove_crawlers(raw: DataFrame, log_path: str, limit: int = 100, minutes: int = 10) -> DataFrame:
    """Write the action log by load date without the rows of accounts that act too fast, and return these accounts."""
    found = _materialise(crawlers.find_crawlers(raw, limit, minutes))
    sinks.replace_table(crawlers.without_users(raw, found), log_path, ["date"])
    return found


def write_session_table(summary: DataFrame, path: str) -> None:
    """Store session summaries by session id."""
    versions.write_keyed(summary.select(*sessions.SUMMARY_COLUMNS), path, F.xxhash64("session_id"))


def read_session_table(spark: SparkSession, path: str) -> DataFrame:
    return versions.read_keyed(spark, path, SESSION_SUMMARY_SCHEMA)


def rows_of_sessions(log: DataFrame, added: DataFrame) -> DataFrame:
    """All log rows of the sessions in ``added``.

    Sessions are named by 64-bit digests, which are small enough to be sent to
    every task, so that the log stays where it is.  Two sessions with the same
    digest are both selected, and with all their rows.
    """
    digest = F.xxhash64("session_id").alias("session_digest")
    touched = selecting(added.select(digest).distinct(), BROADCAST_DIGESTS)
    return log.select(*RAW_ACTION_COLUMNS, digest).join(touched, "session_digest", "left_semi").select(*RAW_ACTION_COLUMNS)


def refresh_sessions_after_late(spark: SparkSession, log: DataFrame, late: DataFrame, table_path: str) -> DataFrame:
    """Upsert stored session summaries so they match the merged log.

    Only sessions that receive new late rows are recomputed, from their
    stored log rows plus the new rows.  A rerun recomputes the same rows, so
    it changes nothing.
    """
    added = _materialise(ingest.new_late_rows(log, late).select(*RAW_ACTION_COLUMNS))
    fresh = sessions.session_summary(rows_of_sessions(log, added).unionByName(added))
    versions.upsert(fresh.select(*sessions.SUMMARY_COLUMNS), table_path, ["session_id"], F.xxhash64("session_id"))
    return read_session_table(spark, table_path)


def store_top_categories_run(raw: DataFrame, results_path: str, task_id: str, k: int = 10, with_rank: bool = False) -> DataFrame:
    """Compute the top-category report and store it under ``task_id``, replacing that run.

    The stored table has the report table's columns; ``with_rank`` also
    stores each row's rank, for callers that read the run back ranked.
    """
    top = categories.top_categories(raw, k)
    extra = ["rank"] if with_rank else []
    rows = top.select(F.lit(task_id).alias("task_id"), *extra, "category_id", "click_count", "order_count", "pay_count")
    return versions.replace_run(rows, results_path, task_id)


def read_stored_category_run(runs: DataFrame, task_id: str) -> DataFrame:
    """One stored top-category run, rows appended twice collapsed, ranked as stored."""
    chosen = runs.where(F.col("task_id") == F.lit(task_id)).distinct()
    rank = F.row_number().over(Window.partitionBy("task_id").orderBy(*categories.rank_order())).cast("bigint")
    return chosen.select(rank.alias("rank"), "category_id", "click_count", "order_count", "pay_count")


def top_sessions_for_stored_run(raw: DataFrame, runs: DataFrame, task_id: str, k: int = 10) -> DataFrame:
    """Top ``k`` sessions of each category in a stored run chosen by task id."""
    wanted = runs.where(F.col("task_id") == F.lit(task_id)).select("category_id").distinct()
    return categories.top_sessions_in(raw, wanted, k)


def run_session_report(raw: DataFrame, users: DataFrame, cohort: Cohort, task_id: str, results_path: str) -> DataFrame:
    """The session statistics report of a cohort, stored under ``task_id``."""
    report = sessions.session_ratios(sessions.cohort_sessions(raw, users, cohort))
    rows = report.select(F.lit(task_id).alias("task_id"), *report.columns)
    return versions.replace_run(rows, results_path, task_id)


def run_page_report(raw: DataFrame, flow, start, end, task_id: str, results_path: str) -> DataFrame:
    """The page conversion report along ``flow``, stored under ``task_id``."""
    steps = pages.page_convert_rate(raw, flow, start, end)
    rows = steps.select(F.lit(task_id).alias("task_id"), *steps.columns)
    return versions.replace_run(rows, results_path, task_id)
