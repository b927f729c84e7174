"""Physical plans: no Python in the hot path, one scan per report, filters in the scan."""

from __future__ import annotations

import re

from clickflow.operators import categories, crawlers, ingest, pages, sessions
from clickflow.plans import jobs, nightly, params
from clickflow.schema import RAW_ACTION_SCHEMA
from clickflow.sources.tables import ShopTables, table_path
from clickflow.streaming.sources import read_action_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_report_scans_log_once_without_python(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    plan = _plan(categories.top_categories(raw, 10))
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan
    assert "TakeOrderedAndProject" in plan or "limit" in plan.lower()


def test_date_filter_and_columns_reach_the_scan(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    plan = _plan(pages.page_transition_counts(raw, start="2019-08-01", end="2019-09-30"))
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date,2019-08-01), LessThan(date,2019-09-30)" in plan
    assert plan.count("FileScan parquet") == 1
    assert "search_keyword" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan


def test_session_summary_has_partial_aggregation(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    plan = sessions.session_summary(raw)._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan
    assert "Python" not in plan


def test_top_sessions_limit_runs_before_shuffle(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    df = categories.top_sessions_per_category(raw, 10)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_logs_are_read_in_small_tasks(spark, folders):
    ShopTables(spark, folders["small"]).actions
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"


def test_streams_read_logs_in_small_tasks(spark, folders):
    own = spark.newSession()
    assert own.conf.get("spark.sql.files.maxPartitionBytes") != "16m"
    read_action_stream(own, table_path(folders["small"], "user_visit_action"))
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert own.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_streams_write_load_dates_side_by_side(spark, folders):
    own = spark.newSession()
    read_action_stream(own, table_path(folders["small"], "user_visit_action"))
    assert int(own.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 366


def test_tasks_do_not_sort_their_rows_to_write_load_dates(spark, folders, tmp_path):
    ingest.clean_actions(ShopTables(spark, folders["small"]).actions).createOrReplaceTempView("clean_rows")
    spark.sql(f"CREATE TABLE clean_by_date ({jobs.CLEAN_DDL}) USING parquet PARTITIONED BY (date) LOCATION '{tmp_path}/clean'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO clean_by_date BY NAME SELECT * FROM clean_rows").first()[0]
    finally:
        spark.sql("DROP TABLE clean_by_date")
    assert "WriteFiles" in plan and "Sort" not in plan


def test_sessions_of_late_rows_are_selected_without_moving_the_log(spark, folders):
    t = ShopTables(spark, folders["small"])
    found = jobs.rows_of_sessions(t.actions, t.late_actions)
    assert "BroadcastHashJoin" in _plan(found) and "hashpartitioning" not in _plan(found)
    assert found.count() == t.actions.join(t.late_actions.select("session_id").distinct(), "session_id", "left_semi").count() > 0


def test_nightly_run_puts_sessions_together_before_tasks_repeat_them(spark, folders):
    t = ShopTables(spark, folders["small"])
    tasks = params.parse_task_params(t.tasks).where("valid and task_type = 'session'")
    plan = _plan(nightly.session_results(ingest.counted_actions(t.actions), t.users, tasks))
    assert not re.search(r"hashpartitioning\(task_id#\d+, session_id#\d+", plan)


def test_late_merge_moves_only_digests_of_the_log(spark, folders):
    t = ShopTables(spark, folders["small"])
    plan = ingest.new_late_rows(t.actions, t.late_actions)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(digest_a" in plan


def test_late_merge_never_broadcasts_digests_of_the_log(spark, folders):
    t = ShopTables(spark, folders["small"])
    plan = ingest.new_late_rows(t.actions, t.late_actions)._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "LeftAnti" in line and "SortMergeJoin" in line]


def test_rows_without_copies_are_not_moved_to_count_copies(spark):
    rows = [("2019-08-01", 1, "a", 1, None), ("2019-08-01", 1, "a", 1, None), ("2019-08-01", 1, "a", 2, None), ("2019-08-01", 1, "a", 2, "x")]  # made up for the test
    raw = spark.createDataFrame([(*r, *[None] * 8) for r in rows], RAW_ACTION_SCHEMA)
    expected = [(1, None, 2), (2, None, 1), (2, "x", 1)]
    for most_repeated, joins in ((1, 2), (0, 0)):
        found = ingest.dedupe_actions(raw, most_repeated)
        assert _plan(found).count("BroadcastHashJoin") == joins
        assert sorted(((r.page_id, r.action_time, r.copies) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_slow_accounts_are_ruled_out_before_rows_move(spark, folders):
    assert "LeftSemi" in _plan(crawlers.find_crawlers(ShopTables(spark, folders["small"]).actions))
