"""Baskets, regional demand, retention and sell-through over a few rows made up for the tests."""

import datetime as dt

import pytest

from clickflow.operators import demand
from clickflow.schema import CITY_SCHEMA, PRODUCT_CATEGORY_SCHEMA
from fixtures import actions


def row(session="a", time="2019-08-02 7:00:00", user=1, **rest):
    return {"session": session, "user": user, "time": time, "page": 1} | rest


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_baskets_ignore_order_repeats_and_malformed_ids(spark):
    log = [row(orders="7,8,7,"), row(orders="8,7"), row(orders="8, 9,+7,99999999999999999999"), row(orders=""), row(orders="7")]
    assert rows(demand.products_bought_together(actions(spark, log))) == [(7, 8, 2, 3, 3, pytest.approx(2 * 4 / 9))]


def test_regions_share_all_clicks(spark):
    log = [row(click=5, city=1), row(click=5, city=2), row(click=6, city=2), row(click=5, city=3), row(click=6, city=None), row(click=None, city=1), row(city=1)]
    cities = spark.createDataFrame([(1, "x", "north"), (2, "y", "south"), (3, "z", None)], CITY_SCHEMA)
    catalogue = spark.createDataFrame([(5, "cup", 1)], "product_id long, product_name string, product_status int")
    assert rows(demand.regional_product_demand(actions(spark, log), cities, catalogue)) == [
        ("north", 5, "cup", 1, 1, pytest.approx(5 / 3)),
        ("south", 5, "cup", 1, 1, pytest.approx(5 / 6)),
        ("south", 6, None, None, 1, pytest.approx(5 / 4)),
        (None, 5, "cup", 1, 1, pytest.approx(5 / 6)),
        (None, 6, None, None, 1, pytest.approx(5 / 4)),
    ]


def test_retention_counts_weeks_from_monday(spark):
    sunday, monday, later = "2019-08-04 23:59:59", "2019-08-05 0:00:00", "2019-08-19 7:00:00"
    log = [row("a", sunday), row("b", monday), row("c", monday, 2), row("d", later, 2), row("e", later, 2), row("f", sunday, 3)]
    first, second = dt.date(2019, 7, 29), dt.date(2019, 8, 5)
    assert rows(demand.user_retention_by_week(actions(spark, log))) == [(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (second, 0, 1, 1, 1.0), (second, 2, 1, 1, 1.0)]


def test_sell_through_counts_each_product_once(spark):
    log = [row(click=5), row(click=5), row(orders="5,6"), row(pays="7"), row(pays="99")]
    listed = spark.createDataFrame([(5, 1), (6, 1), (7, 1), (8, 2), (9, None)], PRODUCT_CATEGORY_SCHEMA)
    assert rows(demand.category_sell_through(actions(spark, log), listed)) == [(1, 3, 1, 2, 1), (2, 1, 0, 0, 0)]
