"""Running stored tasks by id: session and page reports, invalid and unknown tasks."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import pytest

from clickflow.plans.tasks import InvalidTask, run_task
from clickflow.schema import TASK_SCHEMA
from fixtures import golden_actions, golden_users


@dataclass
class _Tables:
    actions: object
    users: object
    tasks: object


def _tables(spark):
    # Task rows made up for the test.
    tasks = spark.createDataFrame(
        [
            ("s", "stats", "session", '{startDate:"2019-08-01", endDate:"2019-09-30", startAge: 20, endAge: 50}', "2019-09-01 00:00:00"),
            ("p", "flow", "page", '{startDate:"2019-08-01", endDate:"2019-09-30", targetPageFlow: "1,2,3,5,6"}', "2019-09-01 00:00:00"),
            ("bad", "broken", "page", '{startDate:"2019-08-07", endDate:"2019-08-04"}', "2019-09-01 00:00:00"),
        ],
        TASK_SCHEMA,
    )
    return _Tables(golden_actions(spark), golden_users(spark), tasks)


def test_session_task_stores_its_report(spark):
    out = tempfile.mkdtemp(prefix="tasks-")
    row = run_task(_tables(spark), "s", out).first()
    assert row.task_id == "s" and row.session_count == 3 and row.step_length_1_3_ratio == 0.67


def test_page_task_stores_its_conversion(spark):
    out = tempfile.mkdtemp(prefix="tasks-")
    rows = run_task(_tables(spark), "p", out).orderBy("step").collect()
    assert [r.rate for r in rows] == [0.5, 1.0, 0.0, None]
    assert {r.task_id for r in rows} == {"p"}


def test_invalid_and_unknown_tasks_are_refused(spark):
    out = tempfile.mkdtemp(prefix="tasks-")
    with pytest.raises(InvalidTask, match="date_order"):
        run_task(_tables(spark), "bad", out)
    with pytest.raises(InvalidTask, match="unknown"):
        run_task(_tables(spark), "missing", out)
