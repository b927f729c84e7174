"""Run a stored analysis task by its id: validate its parameters, run, store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.plans import jobs, params
from clickflow.sources.tables import ShopTables


class InvalidTask(ValueError):
    """The task id is unknown or its parameters fail validation."""


def run_task(tables: ShopTables, task_id: str, results_dir: str) -> DataFrame:
    """Run the report that task ``task_id`` names and return the stored rows.

    A ``session`` task stores the session statistics of its cohort; a
    ``page`` task stores the page conversion along its flow over its dates
    (the cohort does not apply to page reports).  Reports are stored in
    ``results_dir/<task type>`` under the task id, replacing an earlier run
    of the same task.  Only the one parameter row is brought to the driver.
    """
    parsed = params.parse_task_params(tables.tasks.where(F.col("task_id") == F.lit(task_id)))
    row = parsed.first()
    if row is None:
        raise InvalidTask(f"unknown task {task_id!r}")
    if not row["valid"]:
        raise InvalidTask(f"task {task_id!r}: {row['problem']}")
    start, end = str(row["start_date"]), str(row["end_date"])
    if row["task_type"] == "page":
        flow = [int(p) for p in row["flow"]]
        return jobs.run_page_report(tables.actions, flow, start, end, task_id, f"{results_dir}/page")
    cohort = params.cohort_from_params(row)
    return jobs.run_session_report(tables.actions, tables.users, cohort, task_id, f"{results_dir}/session")
