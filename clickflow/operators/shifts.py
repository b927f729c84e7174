"""Days on which demand for a category changed for good."""

from __future__ import annotations

import datetime as dt
import math
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that each side of a shift needs at least: four weeks, so that weekdays weigh alike.
SHORTEST = 28


def split_series(series: list[int], min_score: float, shortest: int = SHORTEST) -> list[tuple[int, float, float]]:
    """Shifts of a series of whole numbers: place, mean before and mean after, in order of place.

    A split is scored by the squared difference of its sides' means against
    the spread within the sides.  The best split above ``min_score`` is a
    shift, and both sides are searched alike.  Sums are exact integers, so
    equal scores tie exactly and the earliest wins.
    """
    sums = [0, *accumulate(series)]
    squares = [0, *accumulate(x * x for x in series)]
    shifts, open_stretches = [], [(0, len(series))]
    while open_stretches:
        start, end = open_stretches.pop()
        days, total, square = end - start, sums[end] - sums[start], squares[end] - squares[start]
        best, place = min_score, None
        for at in range(start + shortest, end - shortest + 1):
            a, b, before = at - start, end - at, sums[at] - sums[start]
            after = total - before
            apart = (a * after - b * before) ** 2  # (a * b) ** 2 times the squared difference of means
            within = a * b * square - b * before**2 - a * after**2  # a * b times the spread within the sides
            score = apart * (days - 2) / (days * within) if within else math.inf if apart else 0.0
            if score > best:
                best, place = score, at
        if place is not None:
            before = sums[place] - sums[start]
            shifts.append((place, before / (place - start), (total - before) / (end - place)))
            open_stretches += [(start, place), (place, end)]
    return sorted(shifts)


def category_demand_shifts(orders: DataFrame, min_score: float = 25.0) -> DataFrame:
    """First day of each lasting rise or fall of a category's daily orders, with the means around it.

    ``orders`` has `day, category_id, order_count`; exact repeats count once.
    A day without a row for a category counts 0, and a day without any row is
    left out.  A task holds one category at a time, at most one number a day.
    """
    days: list[dt.date] = [r.day for r in orders.select("day").distinct().orderBy("day").collect()]  # bounded by the calendar
    place = {day: i for i, day in enumerate(days)}

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        series = [0] * len(days)
        for day, n in zip(rows["day"], rows["n"]):
            series[place[day]] = int(n)
        found = [(rows["category_id"].iloc[0], days[at], before, after) for at, before, after in split_series(series, min_score)]
        return pd.DataFrame(found, columns=["category_id", "day", "mean_before", "mean_after"])

    demand = orders.select("day", "category_id", "order_count").distinct()
    demand = demand.groupBy("category_id", "day").agg(F.coalesce(F.sum("order_count"), F.lit(0)).alias("n"))
    return demand.groupBy("category_id").applyInPandas(find, "category_id long, day date, mean_before double, mean_after double")
