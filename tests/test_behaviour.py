"""Funnels, dwell times and keyword affinity over a few rows made up for the tests."""

import datetime as dt

from clickflow.operators import behaviour
from fixtures import actions


def row(session, time, page=1, **rest):
    return {"session": session, "user": 1, "time": f"2019-08-{time}", "page": page} | rest


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_category_funnel(spark):
    log = [
        row("a", "02 7:00:00", click=5), row("a", "02 7:00:00", click=5), row("a", "02 7:00:00", orders="5,5"), row("a", "03 7:00:00", pays="5"),
        row("b", "02 9:00:00", click=5), row("b", "02 8:00:00", orders="5"), row("b", "02 9:30:00", pays="5"),
        row("c", "02 9:00:00", click=5), row("c", "02 9:01:00", orders="5"), row("c", "02 9:00:30", pays="5"), row("d", "02 9:00:00", orders="7"),
    ]
    assert rows(behaviour.category_funnel_by_day(actions(spark, log))) == [(dt.date(2019, 8, 2), 5, 3, 2, 1)]


def test_dwell_times(spark):
    log = [row("a", "02 7:00:00", 1), row("a", "02 7:00:10", 2), row("a", "02 7:00:10", 1), row("a", "02 7:01:00", 3), row("b", "03 7:00:00", 1), row("b", "03 7:00:05", 1)]
    assert rows(behaviour.page_dwell_times(actions(spark, log))) == [(1, 3, 5.0), (2, 1, 50.0)]
    assert rows(behaviour.page_dwell_times(actions(spark, log), "2019-08-03", "2019-08-03", inclusive=True)) == [(1, 1, 5.0)]


def test_keyword_affinity(spark):
    log = [row("a", "02 7:00:00", keyword="Tea  set"), row("a", "02 7:00:01", keyword=" tea set"), row("a", "02 6:00:00", click=4), row("a", "02 7:00:02", click=9), row("a", "02 7:00:03", click=9), row("b", "02 7:00:00", keyword="tea set"), row("b", "02 7:00:00", click=4), row("c", "02 7:00:00", keyword="cup")]
    assert rows(behaviour.session_keyword_affinity(actions(spark, log))) == [("tea set", 1, 4, 2, 2), ("tea set", 2, 9, 2, 1)]
    assert len(rows(behaviour.session_keyword_affinity(actions(spark, log), k=1))) == 1
