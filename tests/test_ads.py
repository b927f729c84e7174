"""Ad clicks matched to visits, against a plain search over rows made up for the test."""

import datetime as dt
import random

from clickflow.operators import ads
from clickflow.schema import AD_CLICK_SCHEMA
from fixtures import actions

START = dt.datetime(2019, 8, 1)


def text(moment):
    return f"{moment:%Y-%m-%d} {moment.hour}:{moment:%M:%S}"


def made_up_rows():
    """User 1 makes over a third of the clicks; some visits start exactly with, or exactly an hour after, a click."""
    r = random.Random(5)
    moments = [START + dt.timedelta(minutes=20 * r.randrange(300)) for _ in range(120)]
    sessions = [(f"s{i:03d}", r.choice([1, 1, 2, 3]), at, r.choice([None, "", "7", "7,8"]), r.choice([None, None, "", "7"])) for i, at in enumerate(moments)]
    clicks = [(i, START + dt.timedelta(minutes=10 * r.randrange(620)), r.choice([1, 1, 2, 3, 4, -1]), 0, r.randrange(5)) for i in range(400)]
    return sessions, clicks


def brute_force(sessions, clicks, hours):
    found = {}
    for _, at, user, _, ad in clicks:
        if user == -1:
            continue
        row = found.setdefault(ad, [0, 0, set()])
        row[0] += 1
        following = min(((s[2], s[0], s) for s in sessions if s[1] == user and s[2] >= at), default=None)
        if following and following[0] - at <= dt.timedelta(hours=hours):
            row[1] += 1
            row[2].add(following[2])
    return sorted((ad, n, led, len(v), sum(bool(s[3]) for s in v), sum(bool(s[4]) for s in v)) for ad, (n, led, v) in found.items())


def test_equals_a_plain_search(spark):
    sessions, clicks = made_up_rows()
    log = [(s, user, text(at), 1, None, -1, orders, pays) for s, user, at, orders, pays in sessions]
    log += [(s, -1, text(at), 1) for s, _, at, *_ in sessions[:9]] + [("none", -1, text(START), 1), (None, 4, text(START), 1), ("bad", 4, "2019-08-32 1:00:00", 1)]
    rows = [(i, text(at), user, city, ad) for i, at, user, city, ad in clicks]
    table = spark.createDataFrame(rows + rows[::7] + [(900, None, 1, 0, 1), (901, "soon", 1, 0, 9)], AD_CLICK_SCHEMA)
    for hours in (1, 24):
        got = ads.ad_click_visits(table, actions(spark, log), hours)
        assert sorted(map(tuple, got.collect())) == brute_force(sessions, clicks, hours)
    assert ads.ad_click_visits(table.limit(0), actions(spark, log)).count() == 0
