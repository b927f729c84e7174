"""The twelve-action fixture: every report's expected values, worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from clickflow.operators import categories, pages, sampling, sessions
from clickflow.operators.cohort import Cohort
from fixtures import golden_actions, golden_users

START, END = "2019-08-01", "2019-09-30"


def test_session_summaries(spark):
    rows = {r.session_id: r for r in sessions.session_summary(golden_actions(spark), START, END).collect()}
    assert {k: (r.visit_length, r.step_length) for k, r in rows.items()} == {
        "s1": (3, 4),
        "s2": (1800, 3),
        "s3": (0, 1),
        "s4": (31, 2),
        "s5": (0, 1),
    }
    assert rows["s1"].search_keywords == ["apple", "apple pie"]
    assert rows["s1"].click_category_ids == [5]
    assert rows["s2"].search_keywords == []


def test_cohort_and_ratios(spark):
    cohort = sessions.cohort_sessions(golden_actions(spark), golden_users(spark), Cohort(start=START, end=END))
    assert sorted(r.session_id for r in cohort.collect()) == ["s1", "s2", "s3"]
    report = sessions.session_ratios(cohort).first().asDict()
    assert report["session_count"] == 3
    assert report["visit_length_1s_3s_ratio"] == 0.33
    assert report["visit_length_10m_30m_ratio"] == 0.33
    assert report["step_length_1_3_ratio"] == 0.67
    assert report["step_length_4_6_ratio"] == 0.33
    others = [v for k, v in report.items() if k.endswith("_ratio") and k not in {
        "visit_length_1s_3s_ratio", "visit_length_10m_30m_ratio", "step_length_1_3_ratio", "step_length_4_6_ratio"}]
    assert all(v == 0.0 for v in others)


@pytest.mark.parametrize(
    "chosen, expected",
    [
        ({"professionals": ("professional_2", "none")}, ["s2", "s3"]),
        ({"cities": ("city_1",)}, ["s1"]),
        ({"sex": "female"}, ["s2", "s3"]),
        ({"keywords": ("tea", "apple")}, ["s1"]),
        ({"category_ids": (5, 6)}, ["s1"]),
        ({"category_ids": (5, 7)}, ["s1", "s2", "s3"]),
        ({"min_age": 19, "max_age": 20}, ["s1", "s4"]),
        ({"cities": ("city_2",), "category_ids": (5,)}, []),
    ],
)
def test_each_choice_of_a_cohort(spark, chosen, expected):
    cohort = sessions.cohort_sessions(golden_actions(spark), golden_users(spark), Cohort(start=START, end=END, **chosen))
    assert sorted(r.session_id for r in cohort.collect()) == expected


def test_empty_cohort_reports_zero(spark):
    cohort = sessions.cohort_sessions(golden_actions(spark), golden_users(spark), Cohort(start=START, end=END, sex="nobody"))
    report = sessions.session_ratios(cohort).first().asDict()
    assert report["session_count"] == 0
    assert all(v == 0.0 for k, v in report.items() if k.endswith("_ratio"))


def test_sample_by_quota(spark):
    cohort = sessions.cohort_sessions(golden_actions(spark), golden_users(spark), Cohort(start=START, end=END))
    four = sampling.session_random_extract(cohort, total=4, seed=3, task_id="t")
    two = sampling.session_random_extract(cohort, total=2, seed=3, task_id="t")
    assert sorted(r.session_id for r in four.collect()) == ["s1", "s2", "s3"]
    assert [r.session_id for r in two.collect()] == ["s3"]


def test_top_categories(spark):
    rows = categories.top_categories(golden_actions(spark), k=10).collect()
    assert [(r.category_id, r.click_count, r.order_count, r.pay_count) for r in rows] == [
        (7, 3, 1, 0),
        (5, 3, 0, 0),
        (8, 0, 2, 1),
        (9, 0, 0, 1),
    ]
    assert [r.rank for r in rows] == [1, 2, 3, 4]


def test_top_sessions(spark):
    rows = categories.top_sessions_per_category(golden_actions(spark), k=10).collect()
    got = {(r.category_id, r.session_id, r.click_count) for r in rows}
    assert got == {(7, "s2", 1), (7, "s3", 1), (7, "s6", 1), (5, "s1", 2), (5, "s4", 1)}


def test_page_conversion(spark):
    rows = pages.page_convert_rate(golden_actions(spark), flow=[1, 2, 3, 5, 6], start=START, end=END).orderBy("step").collect()
    assert [(r.transitions, r.denominator) for r in rows] == [(2, 4), (2, 2), (0, 2), (0, 0)]
    assert [r.rate for r in rows] == [0.5, 1.0, 0.0, None]


def test_one_page_flow_gives_no_rows(spark):
    assert pages.page_convert_rate(golden_actions(spark), flow=[1]).count() == 0


def test_repeated_pair_in_flow_gives_a_row_per_step(spark):
    rows = pages.page_convert_rate(golden_actions(spark), flow=[1, 2, 1, 2], start=START, end=END).orderBy("step").collect()
    assert [(r.from_page, r.to_page) for r in rows] == [(1, 2), (2, 1), (1, 2)]
    assert rows[2].denominator == rows[1].transitions


def test_packed_export(spark):
    steps = pages.page_convert_rate(golden_actions(spark), flow=[1, 2, 3, 5, 6], start=START, end=END)
    packed = pages.pack_conversion(steps, "t").first()
    assert packed.convert == "1_2=0.50|2_3=1.00|3_5=0.00|5_6="
    assert pages.pack_conversion(pages.page_convert_rate(golden_actions(spark), flow=[1]), "t").first().convert == ""


def test_rerun_is_order_independent(spark):
    raw = golden_actions(spark)
    shuffled = raw.orderBy(F.rand(11)).repartition(5)
    a = sorted(map(tuple, sessions.session_summary(raw).collect()))
    b = sorted(map(tuple, sessions.session_summary(shuffled).collect()))
    assert a == b


def test_path_order_does_not_depend_on_chunking(spark, folders):
    from clickflow.operators.ingest import counted_actions
    from clickflow.sources.tables import ShopTables

    actions_ = counted_actions(ShopTables(spark, folders["small"]).actions)
    one_chunk = pages.with_next_page(actions_, with_day=True, chunk_seconds=10**9)
    tiny_chunks = pages.with_next_page(actions_, with_day=True, chunk_seconds=1)
    assert sorted(map(tuple, one_chunk.collect())) == sorted(map(tuple, tiny_chunks.collect()))
