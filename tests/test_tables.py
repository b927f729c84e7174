"""Catalog round trips and mixed-direction sorting."""

from __future__ import annotations

from clickflow.operators.ranking import sort_by_keys
from clickflow.operators import pages
from clickflow.sources import sinks
from clickflow.sources.tables import ShopTables, read_catalog_table


def test_sort_by_keys(spark):
    # Four people made up for the test, sorted by age up, then weight down.
    people = spark.createDataFrame([("a", 30, 60), ("b", 20, 50), ("c", 30, 80), ("d", 20, 70)], "name string, age int, weight int")
    assert [r.name for r in sort_by_keys(people, [("age", "asc"), ("weight", "desc")]).collect()] == ["d", "b", "c", "a"]


def test_catalog_round_trip_prunes_dates(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    name = "clickflow_actions_round_trip"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    sinks.replace_catalog_table(raw, name, ["date"])
    back = read_catalog_table(spark, name, "user_visit_action")
    assert back.count() == raw.count()
    counts = pages.page_transition_counts(back, start="2019-08-01", end="2019-08-05")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    report = pages.page_convert_rate(back, start="2019-08-01", end="2019-08-05")
    expected = pages.page_convert_rate(raw, start="2019-08-01", end="2019-08-05")
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, expected.collect()))
    spark.sql(f"DROP TABLE {name}")
