"""Structured Streaming versions of the ingest, merge and counting jobs.

Every job reads arriving action rows with :func:`read_action_stream`, keeps
its progress in a checkpoint folder and is safe to stop and start again:

* ingest writes through Spark's file sink, which commits each batch exactly
  once;
* de-duplication and the late merge append only rows absent from the
  target, so a replayed batch finds its rows already there;
* running counts, windows and session summaries are streaming aggregations
  in update mode whose changed rows replace stored rows by key, so a replay
  writes the same values again;
* the top-k table is rebuilt from the complete aggregate after each batch.

No job uses a watermark: late rows, however late, still update their
group, at the price of keeping every group in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickflow.functions.times import parse_action_time
from clickflow.operators import categories, ingest, sessions
from clickflow.operators.ranking import top_k
from clickflow.schema import RAW_ACTION_COLUMNS, RAW_ACTION_SCHEMA
from clickflow.session import materialise
from clickflow.sources import sinks
from clickflow.sources.versions import read_keyed, upsert
from clickflow.streaming.sources import read_action_stream, run_until_caught_up


def stream_ingest(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Append valid typed rows by load date and rejected rows to quarantine, exactly once."""
    clean = ingest.clean_actions(stream)
    bad = ingest.quarantine_actions(stream)
    run_until_caught_up(clean.writeStream.format("parquet").partitionBy("date").option("path", clean_path), f"{checkpoint}/clean")
    run_until_caught_up(bad.writeStream.format("parquet").option("path", quarantine_path), f"{checkpoint}/quarantine")


def _append_absent(batch: DataFrame, target_path: str, extra: dict | None = None) -> None:
    """Append the batch's distinct rows that the target does not hold yet."""
    spark = batch.sparkSession
    if sinks.path_exists(spark, target_path):
        schema = StructType([*RAW_ACTION_SCHEMA.fields, *[StructField(k, StringType()) for k in extra or {}]])
        rows = ingest.new_late_rows(spark.read.schema(schema).parquet(target_path), batch)
    else:
        rows = batch.select(*RAW_ACTION_COLUMNS).distinct()
    for name, value in (extra or {}).items():
        rows = rows.withColumn(name, F.lit(value))
    rows.write.mode("append").partitionBy("date").parquet(target_path)


def stream_dedupe(stream: DataFrame, target_path: str, checkpoint: str) -> None:
    """Keep each distinct raw row once in the target, however far apart copies arrive."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: _append_absent(batch, target_path))
    run_until_caught_up(writer, checkpoint)


def stream_merge_late(stream: DataFrame, target_path: str, checkpoint: str) -> None:
    """Upsert arriving late rows into the stored log: only rows it lacks are added, as 'late'."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: _append_absent(batch, target_path, {"source": "late"}))
    run_until_caught_up(writer, checkpoint)


def _category_counts(stream: DataFrame) -> DataFrame:
    events = categories.category_events(stream)
    return events.groupBy("category_id").agg(
        F.count_if(F.col("kind") == categories.KIND_CLICK).alias("click_count"),
        F.count_if(F.col("kind") == categories.KIND_ORDER).alias("order_count"),
        F.count_if(F.col("kind") == categories.KIND_PAY).alias("pay_count"),
    )


def stream_category_counts(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Running click, order and payment counts per category, updated in place by key."""
    counts = _category_counts(stream)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert(batch, table_path, ["category_id"], F.xxhash64("category_id"))
    )
    run_until_caught_up(writer, checkpoint)


def stream_top_categories(stream: DataFrame, table_path: str, checkpoint: str, k: int = 10) -> None:
    """A top-k category table replaced after every batch from the complete running counts."""
    counts = _category_counts(stream)

    def replace(batch: DataFrame, _):
        sinks.replace_table(top_k(batch, categories.rank_order(), k), table_path)

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def stream_page_views_by_window(stream: DataFrame, table_path: str, checkpoint: str, minutes: int = 10) -> None:
    """Views per page in aligned event-time windows; late rows update their window."""
    rows = stream.where(F.col("session_id").isNotNull()).select(parse_action_time("action_time").alias("t"), "page_id")
    counts = rows.where(F.col("t").isNotNull()).groupBy(F.window("t", f"{int(minutes)} minutes"), "page_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    out = counts.select(F.col("window.start").alias("window_start"), "page_id", "views")
    writer = out.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert(batch, table_path, ["window_start", "page_id"], F.xxhash64(F.to_date("window_start")))
    )
    run_until_caught_up(writer, checkpoint)


def stream_session_summary(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Per-session summaries kept current as rows arrive, upserted by session id."""
    counted = stream.where(F.col("session_id").isNotNull()).select(*ingest.typed_columns(strict_lists=False))
    summary = sessions.summarise_sessions(counted.where(F.col("action_time").isNotNull()))
    writer = summary.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert(batch, table_path, ["session_id"], F.xxhash64("session_id"))
    )
    run_until_caught_up(writer, checkpoint)


SESSION_BUCKETS = 64
PAIR_SCHEMA = StructType([StructField("session_id", StringType()), *(StructField(c, LongType()) for c in ("from_page", "to_page", "transitions"))])


def _refresh_session_pairs(batch: DataFrame, batch_id: int, rows_path: str, pairs_path: str) -> None:
    """Store the batch's rows, then recompute the page pairs of every session it touches.

    Rows are stored partitioned by session bucket and batch id, so a replay
    of the batch rewrites the same partition.  The touched sessions' pairs
    are recomputed from all their stored rows in time order and replace
    their earlier pairs, so a row arriving between two earlier ones splits
    their pair in two.
    """
    spark = batch.sparkSession
    typed = batch.where(F.col("session_id").isNotNull()).select(
        "session_id", parse_action_time("action_time").alias("action_time"), "page_id"
    ).where(F.col("action_time").isNotNull())
    typed = typed.withColumn("bucket", F.pmod(F.xxhash64("session_id"), F.lit(SESSION_BUCKETS)).cast("int")).withColumn(
        "batch", F.lit(int(batch_id))
    )
    typed = materialise(typed)
    if typed.isEmpty():
        return
    sinks.replace_partitions(typed, rows_path, ["bucket", "batch"])
    touched = typed.select("session_id", "bucket").distinct()
    stored = spark.read.parquet(rows_path).join(F.broadcast(touched.select("bucket").distinct()), "bucket", "left_semi")
    session_rows = stored.join(touched.select("session_id"), "session_id", "left_semi")
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    pairs = session_rows.select(
        "session_id", F.col("page_id").alias("from_page"), F.lead("page_id").over(w).alias("to_page")
    ).where(F.col("to_page").isNotNull())
    per_session = pairs.groupBy("session_id", "from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions"))
    upsert(per_session, pairs_path, ["session_id"], F.xxhash64("session_id"))


def stream_page_transition_counts(stream: DataFrame, rows_path: str, pairs_path: str, checkpoint: str) -> None:
    """Page pair counts per session, kept in time order as rows arrive out of order."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: _refresh_session_pairs(batch, batch_id, rows_path, pairs_path))
    run_until_caught_up(writer, checkpoint)


def transition_totals(spark: SparkSession, pairs_path: str) -> DataFrame:
    """Global transition counts from the per-session pair table."""
    pairs = read_keyed(spark, pairs_path, PAIR_SCHEMA)
    return pairs.groupBy("from_page", "to_page").agg(F.sum("transitions").cast("bigint").alias("transitions"))


__all__ = [
    "read_action_stream",
    "stream_category_counts",
    "stream_dedupe",
    "stream_ingest",
    "stream_merge_late",
    "stream_page_transition_counts",
    "stream_page_views_by_window",
    "stream_session_summary",
    "stream_top_categories",
    "transition_totals",
]
