"""Accounts that act too fast, and the log without them, over rows made up for the test."""

import datetime as dt
import tempfile
from collections import Counter

from clickflow.plans import jobs
from fixtures import actions


def test_finds_and_removes_crawlers(spark):
    start = dt.datetime(2019, 8, 1, 9, 58)

    def log(user, seconds):
        times = [start + dt.timedelta(seconds=s) for s in seconds]
        return [(f"s{i % 3}", user, f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}", i) for i, t in enumerate(times)]

    fast = log(1, [0, 30, 59, 60, 500, 501, 502, 503])  # two spans of a minute hold four rows
    steady = log(2, [0, 20, 40, 60, 80, 100])  # a row exactly a minute later lies outside
    bursts = log(3, [0, 0, 0, 0, 0])
    unreadable = [("x", 1, "2019-08-01 25:00:00", 1), ("x", 2, "2019-08-01 25:00:00", 1)]
    anyone = log(-1, [0] * 9)
    rows = fast + fast[:3] + steady + steady + bursts + unreadable + anyone
    path = tempfile.mkdtemp() + "/log"
    raw = actions(spark, rows)
    found = jobs.remove_crawlers(raw, path, limit=3, minutes=1)
    assert sorted(map(tuple, found.collect())) == [(1, 8, 4, start + dt.timedelta(seconds=500)), (3, 5, 5, start)]
    left = spark.read.schema(raw.schema).parquet(path).select(*raw.columns)
    assert Counter(map(tuple, left.collect())) == Counter(tuple(r) for r in raw.collect() if r.user_id not in (1, 3))
