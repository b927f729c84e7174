"""Lasting changes of demand, against exact fractions and on series with planted shifts."""

import datetime as dt
import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.operators import shifts
from clickflow.schema import CATEGORY_ORDERS_SCHEMA


def plain_splits(series, least, shortest, start=0):
    """The same rule with means and spreads written out."""
    best, place = Fraction(least), None
    for a in range(shortest, len(series) - shortest + 1):
        left, right = series[:a], series[a:]
        mean = [Fraction(sum(s), len(s)) for s in (left, right)]
        spread = sum((x - m) ** 2 for s, m in zip((left, right), mean) for x in s)
        apart = Fraction(a * len(right), len(series)) * (mean[1] - mean[0]) ** 2
        score = apart * (len(series) - 2) / spread if spread else float("inf") if apart else 0
        if score > best:
            best, place, means = score, a, mean
    if place is None:
        return []
    found = (start + place, float(means[0]), float(means[1]))
    return plain_splits(series[:place], least, shortest, start) + [found] + plain_splits(series[place:], least, shortest, start + place)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=24), st.sampled_from([1, 5, 25]))
def test_equals_the_rule_written_out(series, least):
    assert shifts.split_series(series, least, 3) == plain_splits(series, least, 3)


def test_planted_shifts(spark):
    """Category 1 doubles on day 100 and falls on day 200, 2 is steady with sale days, 3 opens on day 150."""
    r, first = random.Random(1), dt.date(2018, 1, 1)
    days = [first + dt.timedelta(days=i + (i > 50)) for i in range(300)]  # one day is missing for all
    rows = []
    for i, day in enumerate(days):
        rows.append((day, 1, (40 if i < 100 else 80 if i < 200 else 20) + r.randrange(9)))
        rows.append((day, 2, 500 if i % 90 == 10 else 30 + i % 7))
        rows += [(day, 3, 12), (day, 3, 12)] if i >= 150 else []
    found = shifts.category_demand_shifts(spark.createDataFrame(rows, CATEGORY_ORDERS_SCHEMA)).collect()
    assert sorted((f.category_id, f.day) for f in found) == [(1, days[100]), (1, days[200]), (3, days[150])]
    assert [(f.mean_before, f.mean_after) for f in found if f.category_id == 3] == [(0.0, 12.0)]
    assert shifts.category_demand_shifts(spark.createDataFrame([], CATEGORY_ORDERS_SCHEMA)).count() == 0
