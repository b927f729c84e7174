"""Visits of users for any order of arrival, and for stops at any point."""

import datetime as dt
import random
import tempfile

import pytest

from clickflow.schema import RAW_ACTION_SCHEMA
from clickflow.sources import versions
from clickflow.streaming import visits
from clickflow.streaming.sources import read_action_stream
from fixtures import raw_row

START = dt.datetime(2019, 8, 1, 20)


def made_up_actions(r):
    """Made-up actions: user 1 never pauses for three days, others pause for exactly or just over half an hour."""
    moments = [(1, START + dt.timedelta(minutes=25 * i)) for i in range(170)]
    for user in (2, 3, 4):
        at = START + dt.timedelta(seconds=r.randrange(9000))
        for _ in range(60):
            at += dt.timedelta(seconds=r.choice([0, 1, 600, 1800, 1801, 1801, 30000]))
            moments.append((user, at))
    rows = [raw_row(f"s{r.randrange(9)}", user, f"{at:%Y-%m-%d} {at.hour}:{at:%M:%S}", 1) for user, at in moments]
    return rows + rows[::9] + [raw_row("s", -1, "2019-08-01 7:00:00", 1), raw_row("s", 2, "2019-08-01 25:00:00", 1)]


def brute_force(rows):
    found, ends = [], {}
    typed = [(r[1], dt.datetime.strptime(r[4], "%Y-%m-%d %H:%M:%S"), r[2]) for r in rows if r[1] != -1 and " 25:" not in r[4]]
    for user, at, session in sorted(typed):
        if user not in ends or at - ends[user][2] > dt.timedelta(minutes=30):
            ends[user] = [user, at, at, 0, set()]
            found.append(ends[user])
        ends[user][2] = at
        ends[user][3] += 1
        ends[user][4].add(session)
    return sorted((*v[:4], len(v[4])) for v in found)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_any_stop(spark, monkeypatch, seed):
    """Rows come in three deliveries; the stream stops before or after publishing each, and starts again."""
    r, base = random.Random(seed), tempfile.mkdtemp()
    rows = made_up_actions(r)
    r.shuffle(rows)
    publish = versions.Versions.publish
    for k in range(3):
        spark.createDataFrame(rows[k::3], RAW_ACTION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/inbox")

        def stop(self, *given, after=k % 2):
            if after:
                publish(self, *given)
            raise KeyError("stopped")

        def run():
            visits.stream_user_visits(read_action_stream(spark, f"{base}/inbox", 1), f"{base}/visits")

        monkeypatch.setattr(versions.Versions, "publish", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
        monkeypatch.setattr(versions.Versions, "publish", publish)
        run()
        so_far = [row for j in range(k + 1) for row in rows[j::3]]
        assert sorted(map(tuple, visits.read_user_visits(spark, f"{base}/visits").collect())) == brute_force(so_far)
