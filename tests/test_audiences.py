"""Audience overlaps from stored daily summaries."""

import tempfile

from pyspark.sql import functions as F

from clickflow.operators import audiences
from fixtures import actions


def overlaps(spark, path, *bounds):
    return {(r.category_a, r.category_b): (r.common_users, r.all_users) for r in audiences.audience_overlap(spark, path, *bounds).collect()}


def test_date_ranges_and_replaced_days(spark):
    def clicks(*rows):
        return actions(spark, [dict(session="s", user=u, time=f"2019-08-0{day} 7:00:00", page=1, click=c) for day, c, u in rows])

    path = tempfile.mkdtemp()
    audiences.store_audiences(clicks((1, 5, 1), (1, 6, 1), (2, 5, 2), (2, 5, 2), (2, 6, 3), (3, 7, 1), (3, 6, -1), (3, -1, 2)), path)
    assert overlaps(spark, path) == {(5, 6): (1, 3), (5, 7): (1, 2), (6, 7): (1, 2)}
    assert overlaps(spark, path, "2019-08-01") == {(5, 6): (0, 2), (5, 7): (0, 2), (6, 7): (0, 2)}
    assert overlaps(spark, path, "2019-08-01", "2019-08-03") == {(5, 6): (0, 2)}
    assert overlaps(spark, path, "2019-09-01") == {}
    audiences.store_audiences(clicks((2, 6, 2), (3, -1, 2)), path)  # the third day has no clicks any more
    assert overlaps(spark, path) == {(5, 6): (1, 2)}


def test_error_bound_on_large_audiences(spark):
    """Category c is clicked by users from 20,000 * c on, 100,000 of them, on one of three days each."""
    users = spark.range(5).select(F.col("id").alias("c"), F.explode(F.sequence(F.lit(0), F.lit(99_999))).alias("i"))
    raw = users.select(
        F.concat(F.lit("2019-08-0"), 1 + F.col("i") % 3).alias("date"), (F.col("c") * 20_000 + F.col("i")).alias("user_id"), F.col("c").alias("click_category_id")
    )
    path = tempfile.mkdtemp()
    audiences.store_audiences(raw, path)
    found = overlaps(spark, path)
    assert len(found) == 10
    for (a, b), (common, either) in found.items():
        exact = 100_000 + 20_000 * (b - a)
        assert abs(either - exact) <= 0.05 * exact and abs(common - (200_000 - exact)) <= 0.05 * exact
