"""Streams fed in several batches, out of order and across a restart, end as one batch run would."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from clickflow.operators import categories, pages, sessions
from clickflow.schema import SESSION_SUMMARY_SCHEMA
from clickflow.sources.tables import ShopTables
from clickflow.sources.versions import read_keyed
from clickflow.streaming import jobs
from clickflow.streaming.reports import CATEGORY_COUNTS_SCHEMA
from clickflow.streaming.sources import read_action_stream
from compare import canon


def _bag(df) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def _split_files(raw, folder: str, parts: int, seed: int) -> list[str]:
    """Write the rows, shuffled, as ``parts`` separate drops of files."""
    shuffled = raw.withColumn("_part", F.pmod(F.xxhash64(F.rand(seed)), F.lit(parts)))
    drops = []
    for i in range(parts):
        path = f"{folder}/drop_{i}"
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        drops.append(path)
    return drops


def _feed(spark, drops, inbox: str, upto: int):
    """Copy the first ``upto`` drops into the stream's input folder."""
    for i, d in enumerate(drops[:upto]):
        spark.read.parquet(d).coalesce(1).write.mode("append").parquet(inbox)


def test_streams_survive_restart_and_disorder(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    base = tempfile.mkdtemp(prefix="stream-restart-")
    drops = _split_files(raw, f"{base}/drops", 4, seed=5)
    inbox = f"{base}/inbox"
    _feed(spark, drops, inbox, 2)
    for round_ in range(2):
        stream = read_action_stream(spark, inbox, max_files_per_trigger=1)
        jobs.stream_category_counts(stream, f"{base}/counts", f"{base}/ck_counts")
        stream = read_action_stream(spark, inbox, max_files_per_trigger=1)
        jobs.stream_session_summary(stream, f"{base}/sessions", f"{base}/ck_sessions")
        stream = read_action_stream(spark, inbox, max_files_per_trigger=1)
        jobs.stream_page_transition_counts(stream, f"{base}/rows", f"{base}/pairs", f"{base}/ck_pairs")
        stream = read_action_stream(spark, inbox, max_files_per_trigger=1)
        jobs.stream_dedupe(stream, f"{base}/dedupe", f"{base}/ck_dedupe")
        if round_ == 0:
            # The second start resumes from the checkpoints with the remaining files.
            for d in drops[2:]:
                spark.read.parquet(d).coalesce(1).write.mode("append").parquet(inbox)

    counts = read_keyed(spark, f"{base}/counts", CATEGORY_COUNTS_SCHEMA)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, categories.category_action_counts(raw).collect()))

    summaries = read_keyed(spark, f"{base}/sessions", SESSION_SUMMARY_SCHEMA)
    assert sorted(map(tuple, summaries.collect())) == sorted(map(tuple, sessions.session_summary(raw).collect()))

    totals = jobs.transition_totals(spark, f"{base}/pairs")
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, pages.page_transition_counts(raw).collect()))

    deduped = spark.read.parquet(f"{base}/dedupe").select(*raw.columns)
    assert deduped.count() == raw.distinct().count()
    assert deduped.distinct().count() == deduped.count()


def test_stream_ingest_exactly_once_across_restart(spark, folders):
    from clickflow.operators import ingest
    from clickflow.plans.jobs import read_clean

    raw = ShopTables(spark, folders["odd"] if "odd" in folders else folders["small"]).actions
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    drops = _split_files(raw, f"{base}/drops", 3, seed=9)
    inbox = f"{base}/inbox"
    _feed(spark, drops, inbox, 1)
    jobs.stream_ingest(read_action_stream(spark, inbox, 1), f"{base}/clean", f"{base}/bad", f"{base}/ck")
    for d in drops[1:]:
        spark.read.parquet(d).coalesce(1).write.mode("append").parquet(inbox)
    jobs.stream_ingest(read_action_stream(spark, inbox, 1), f"{base}/clean", f"{base}/bad", f"{base}/ck")
    jobs.stream_ingest(read_action_stream(spark, inbox, 1), f"{base}/clean", f"{base}/bad", f"{base}/ck")
    clean = read_clean(spark, f"{base}/clean")
    assert _bag(clean) == _bag(ingest.clean_actions(raw))
    assert spark.read.parquet(f"{base}/bad").count() == ingest.quarantine_actions(raw).count()
