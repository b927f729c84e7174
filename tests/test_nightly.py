"""The nightly run against each task run alone, and what stays in its tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clickflow.operators import pages, sessions
from clickflow.plans import nightly, params
from clickflow.sources.tables import ShopTables
from clickflow.sources.versions import Versions


class Tables:
    """Given tables with other tasks."""

    def __init__(self, tables, tasks):
        self.spark, self.actions, self.users, self.tasks = tables.spark, tables.actions, tables.users, tasks


def alone(tables, task):
    """The task's rows from the reports that take one set of parameters."""
    start, end = str(task.start_date), str(task.end_date)
    if task.task_type == "page":
        steps = pages.page_convert_rate(tables.actions, list(task.flow), start, end).collect()
        return {(task.task_id, f"step_{r.step}", r.rate) for r in steps}
    report = sessions.session_ratios(sessions.cohort_sessions(tables.actions, tables.users, params.cohort_from_params(task))).first()
    return {(task.task_id, name, float(value)) for name, value in report.asDict().items()}


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def with_filters(spark, tables):
    """Tasks made up for the test, one for each filter, with values that the tables hold."""
    user = tables.users.where("professional is not null and city is not null and sex is not null and user_id <> 42").groupBy("professional", "city").count().orderBy(F.desc("count")).first()
    words = [r[0] for r in tables.actions.where("length(search_keyword) between 3 and 20 and search_keyword rlike '^[a-z]+$'").groupBy("search_keyword").count().orderBy(F.desc("count")).limit(2).collect()]
    category = tables.actions.where("click_category_id >= 0").groupBy("click_category_id").count().orderBy(F.desc("count")).first()[0]
    dates = 'startDate:"2019-07-01",endDate:"2019-12-31"'
    filters = ["", f',professionals:"{user.professional}"', f',cities:"nowhere,{user.city}"', ',sex:"female"', f',keywords:"{",".join(words)}"', f',categoryIds:"{category}"', ',startAge:"30",endAge:"40"', ',sex:"none"']
    sets = [("session", dates + f) for f in filters] + [("page", dates + f',targetPageFlow:"{flow}"') for flow in ("1,2,3,2,2", "5", "", "99,1,2")]
    sets += [("page", 'startDate:"2019-08-01",endDate:"2019-08-04",targetPageFlow:"1,2,3"'), ("Session", dates), ("session", "broken")]
    return spark.createDataFrame([(f"t{i:02d}", "made up", kind, "{" + text + "}", "") for i, (kind, text) in enumerate(sets)], tables.tasks.schema)


@pytest.mark.parametrize("size", ["small", "odd"])
def test_every_task_equals_its_run_alone(spark, folders, size):
    tables = ShopTables(spark, folders[size])
    tables = Tables(tables, with_filters(spark, tables))
    found = rows_of(nightly.run_stored_tasks(tables, tempfile.mkdtemp()))
    tasks = params.parse_task_params(tables.tasks).where("valid and task_type in ('session', 'page')").collect()
    assert found == set().union(*(alone(tables, t) for t in tasks))
    counts = {task: value for task, metric, value in found if metric == "session_count"}
    assert size == "odd" or all(counts[f"t{i:02d}"] > 0 for i in range(7))
    assert counts["t07"] == 0


def test_rerun_replaces_one_task_and_keeps_the_others(spark, folders):
    given = ShopTables(spark, folders["small"])
    store = tempfile.mkdtemp()
    other = spark.createDataFrame([("other", "session_count", 5.0, "other"), ("t1", "step_1", 0.5, "t1")], "task_id string, metric string, value double, part string")
    Versions(spark, store).publish({nightly.PAGE_TABLE: (other, [])})
    tasks = spark.createDataFrame([("t1", "made up", "page", '{startDate:"2019-07-01",endDate:"2019-12-31",targetPageFlow:"1"}', "")], given.tasks.schema)
    for _ in range(2):
        assert nightly.run_stored_tasks(Tables(given, tasks), store).collect() == []
        assert rows_of(Versions(spark, store).read(nightly.PAGE_TABLE, nightly.RESULT_SCHEMA)) == {("other", "session_count", 5.0)}
