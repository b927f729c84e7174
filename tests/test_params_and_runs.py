"""Task parameters, stored runs, reloads, merges and upserts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clickflow.operators import categories, ingest, sessions
from clickflow.sources.versions import Versions
from clickflow.plans import jobs, params
from clickflow.schema import PRODUCT_SCHEMA, TASK_SCHEMA
from clickflow.sources.tables import ShopTables
from fixtures import actions, golden_actions


def _tasks(spark, params_text):
    rows = [(f"t{i}", "n", "session", p, "2019-09-20 17:03:00") for i, p in enumerate(params_text)]
    return spark.createDataFrame(rows, TASK_SCHEMA)


def test_parse_task_params(spark):
    texts = [
        '{startDate:"2019-08-01", endDate:"2019-09-30", startAge: 20, endAge: 50, professionals: "a, b,,", cities: "", '
        'sex: "male", keywords: "tea set", categoryIds: "5,7", targetPageFlow: "1,2,3"}',
        '{startDate:"2019-08-07", endDate:"2019-08-04", startAge: 31, endAge: ""}',
        '{endDate:"2019-09-15", startAge: 18, endAge: 39}',
        '{startDate:"2019-07-30", endDate:"2019-09-12", targetPageFlow: "37,8"',
    ]
    rows = {r.task_id: r for r in params.parse_task_params(_tasks(spark, texts)).collect()}
    a = rows["t0"]
    assert a.valid and a.problem is None
    assert (a.start_date, a.end_date, a.min_age, a.max_age) == (dt.date(2019, 8, 1), dt.date(2019, 9, 30), 20, 50)
    assert a.professionals == ["a", "b"] and a.cities == [] and a.sex == "male"
    assert a.keywords == ["tea set"] and a.category_ids == [5, 7] and a.flow == [1, 2, 3]
    assert (rows["t1"].problem, rows["t1"].min_age, rows["t1"].max_age) == ("date_order", None, None)
    assert rows["t2"].problem == "missing_date" and rows["t2"].min_age == 18
    assert rows["t3"].problem == "unparseable" and rows["t3"].valid is False


def test_text_after_an_object_makes_it_unreadable(spark):
    whole = ["{}", ' {"a": "x}"} ', '{"a": [1, {}]}\n']
    broken = ['{"a": 1} x', "{}}", "{}]", "{},{}", '{}, "b": {}', "{}} ]", "[{}]", "5", "", None]
    parsed = params.parse_task_params(_tasks(spark, whole + ['{sex: " male"}'] + broken)).orderBy(F.substring("task_id", 2, 9).cast("int")).collect()
    assert [r.problem for r in parsed] == ["missing_date"] * 4 + ["unparseable"] * len(broken)
    assert parsed[3].sex == " male"
    products = spark.createDataFrame([(i, "p", text) for i, text in enumerate(whole + broken)], PRODUCT_SCHEMA)
    assert [r.extend_valid for r in ingest.typed_products(products).orderBy("product_id").collect()] == [True] * 3 + [False] * len(broken)


def test_stored_run_replaces_itself(spark):
    raw = golden_actions(spark)
    path = tempfile.mkdtemp(prefix="runs-") + "/runs"
    jobs.store_top_categories_run(raw, path, "other", 2)
    jobs.store_top_categories_run(raw, path, "mine", 3)
    again = jobs.store_top_categories_run(raw, path, "mine", 3)
    assert again.count() == 3
    assert Versions(spark, path).read("runs", again.schema, ["other"]).count() == 2
    assert jobs.store_top_categories_run(raw.where("false"), path, "mine", 3).count() == 0
    assert Versions(spark, path).read("runs", again.schema).count() == 2


def test_reload_replaces_only_listed_dates(spark):
    raw = golden_actions(spark)
    base = tempfile.mkdtemp(prefix="reload-")
    jobs.ingest_actions(raw, f"{base}/clean", f"{base}/q")
    before = jobs.read_clean(spark, f"{base}/clean").where(F.col("date") != dt.date(2019, 8, 2)).count()
    trimmed = raw.where(~((F.col("date") == "2019-08-02") & (F.col("session_id") == "s1")))
    after = jobs.reload_action_dates(trimmed, ["2019-08-02", "2019-12-31"], f"{base}/clean", f"{base}/q")
    assert after.count() == 3
    assert jobs.read_clean(spark, f"{base}/clean").where(F.col("date") != dt.date(2019, 8, 2)).count() == before
    jobs.reload_action_dates(trimmed, ["2019-08-02"], f"{base}/clean", f"{base}/q")
    assert jobs.read_clean(spark, f"{base}/clean").count() == before + 3


def test_reload_clears_dates_that_lost_their_rows(spark):
    good, late = ("s1", 1, "2019-08-02 7:00:00", 1), ("s2", 2, "2019-08-03 7:00:00", 1)
    # Made-up faults: no time, and an order id that no bigint holds.
    bad = {"session": "s3", "user": 3, "time": "", "page": 2, "date": "2019-08-03"}
    long = {"session": "s4", "user": 3, "time": "2019-08-04 7:00:00", "page": 2, "orders": "7,99999999999999999999"}
    base = tempfile.mkdtemp(prefix="reload-")
    clean, quarantine = f"{base}/clean", f"{base}/q"
    jobs.ingest_actions(actions(spark, [good, late, bad, long]), clean, quarantine)
    days = lambda table: sorted(r.date if isinstance(r.date, str) else r.date.isoformat() for r in table.collect())
    assert days(jobs.read_clean(spark, clean)) == ["2019-08-02", "2019-08-03"]
    assert days(jobs.read_quarantine(spark, quarantine)) == ["2019-08-03", "2019-08-04"]
    now_bad = {"session": "s1", "user": 1, "time": "", "page": 1, "date": "2019-08-02"}
    assert jobs.reload_action_dates(actions(spark, [now_bad, late]), ["2019-08-02", "2019-08-03"], clean, quarantine).count() == 1
    assert days(jobs.read_clean(spark, clean)) == ["2019-08-03"]
    assert days(jobs.read_quarantine(spark, quarantine)) == ["2019-08-02", "2019-08-04"]


def test_merge_is_idempotent(spark):
    log = golden_actions(spark)
    late = actions(spark, [("s1", 1, "2019-08-02 7:00:00", 1, "apple pie"), ("s1", 1, "2019-08-02 7:00:05", 9),
                           ("s1", 1, "2019-08-02 7:00:05", 9), ("s7", 1, "2019-08-04 8:00:00", 2)])
    path = tempfile.mkdtemp(prefix="merge-") + "/log"
    jobs.write_action_log(log, path)
    first = jobs.merge_late_into(spark, path, late)
    second = jobs.merge_late_into(spark, path, late)
    assert first.count() == second.count() == log.count() + 2
    assert second.where(F.col("source") == "late").count() == 2


def test_session_upsert_matches_full_recompute(spark):
    log = golden_actions(spark)
    late = actions(spark, [("s1", 1, "2019-08-02 7:10:00", 9), ("s8", 2, "2019-08-05 9:00:00", 1), ("s8", 2, "2019-08-05 9:00:00", 1)])
    path = tempfile.mkdtemp(prefix="sessions-") + "/t"
    jobs.write_session_table(sessions.session_summary(log), path)
    jobs.refresh_sessions_after_late(spark, log, late, path)
    table = jobs.refresh_sessions_after_late(spark, log, late, path)
    full = sessions.session_summary(ingest.merge_late_actions(log, late).drop("source"))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, full.collect()))


def test_category_ranking_is_consecutive(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    ranked = categories.category_ranking(raw).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r.click_count, -r.order_count, -r.pay_count, r.category_id) for r in ranked]
    assert keys == sorted(keys)
