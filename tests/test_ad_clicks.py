"""Ad click counts for any order of arrival, and for stops at any point."""

from __future__ import annotations

import random
import tempfile
import time
from collections import Counter

import pytest

from clickflow.schema import AD_CLICK_SCHEMA
from clickflow.sources import versions
from clickflow.streaming import ad_clicks
from clickflow.streaming.sources import read_action_stream


def made_up_clicks():
    """Made-up clicks: user 7 passes the limit of 3 on one day, user 8 only over two days, and -1 may click at will."""
    r, rows = random.Random(2), []
    for user, day, ad, n in [(7, 1, 5, 4), (7, 9, 6, 1), (8, 1, 5, 3), (8, 2, 5, 3), (-1, 1, 5, 9), (9, 2, 5, 2)]:
        rows += [(f"2019-08-0{day} {r.randrange(24)}:{r.randrange(60):02d}:00", user, r.choice([1, 2, None]), ad) for _ in range(n)]
    rows += [("2019-08-32 1:00:00", 9, 1, 5), (None, 9, 1, 5), ("", 9, 1, 5)]
    return [(i, *row) for i, row in enumerate(rows)]


def brute_force(rows, limit):
    clicks = {r[0]: r for r in rows if r[1] and "-32" not in r[1]}.values()
    per_day = Counter((user, at[:10], ad) for _, at, user, _, ad in clicks)
    blocked = {user for (user, _, _), n in per_day.items() if n > limit and user != -1}
    return Counter((at[:10], city, ad) for _, at, user, city, ad in clicks if user not in blocked), blocked


def deliver(spark, rows, inbox):
    spark.createDataFrame(rows, AD_CLICK_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def counts(spark, folder):
    return {(str(r.day), r.city_id, r.ad_id): r.clicks for r in ad_clicks.read_ad_clicks(spark, folder).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_any_stop(spark, monkeypatch, seed):
    """Rows come in three deliveries, some twice; the stream stops before and after publishing, and starts again."""
    rows, r, base = made_up_clicks(), random.Random(seed), tempfile.mkdtemp()
    arriving = rows + r.sample(rows, 9)
    r.shuffle(arriving)
    publish = versions.Versions.publish
    for k in range(3):
        deliver(spark, arriving[k::3], f"{base}/inbox")

        def stop(self, *given, after=k % 2):
            if after:
                publish(self, *given)
            raise KeyError("stopped")

        monkeypatch.setattr(versions.Versions, "publish", stop)
        with pytest.raises(Exception, match="stopped"):
            ad_clicks.stream_ad_clicks(read_action_stream(spark, f"{base}/inbox", 1, AD_CLICK_SCHEMA), f"{base}/ads", 3)
        monkeypatch.setattr(versions.Versions, "publish", publish)
        ad_clicks.stream_ad_clicks(read_action_stream(spark, f"{base}/inbox", 1, AD_CLICK_SCHEMA), f"{base}/ads", 3)
        so_far = [row for j in range(k + 1) for row in arriving[j::3]]
        expected, blocked = brute_force(so_far, 3)
        assert counts(spark, f"{base}/ads") == expected
        assert {row.user_id for row in ad_clicks.read_blocked_users(spark, f"{base}/ads").collect()} == blocked


def test_keeps_running_until_stopped(spark):
    rows, base = made_up_clicks(), tempfile.mkdtemp()
    deliver(spark, rows[::2], f"{base}/inbox")
    query = ad_clicks.stream_ad_clicks(read_action_stream(spark, f"{base}/inbox", schema=AD_CLICK_SCHEMA), f"{base}/ads", 3, every="0 seconds")
    deliver(spark, rows[1::2], f"{base}/inbox")
    until = time.time() + 90
    while counts(spark, f"{base}/ads") != brute_force(rows, 3)[0] and time.time() < until:
        time.sleep(0.5)
    assert query.isActive
    query.stop()
    assert counts(spark, f"{base}/ads") == brute_force(rows, 3)[0]
