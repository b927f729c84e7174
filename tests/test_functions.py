"""Edge cases of the column functions: buckets, rounding, id lists, times, packed records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.functions.buckets import step_bucket, visit_bucket
from clickflow.functions.lists import id_list_is_valid, parse_id_list
from clickflow.functions.numeric import round_half_up_ratio
from clickflow.functions.packed import packed_pairs
from clickflow.functions.text import normalise_keyword
from clickflow.functions.times import parse_action_time, time_keys

VISIT_EDGES = {
    0: None, 1: "1s_3s", 3: "1s_3s", 4: "4s_6s", 6: "4s_6s", 7: "7s_9s", 9: "7s_9s", 10: "10s_30s", 30: "10s_30s",
    31: "30s_60s", 60: "30s_60s", 61: "1m_3m", 180: "1m_3m", 181: "3m_10m", 600: "3m_10m", 601: "10m_30m",
    1800: "10m_30m", 1801: "30m",
}
STEP_EDGES = {1: "1_3", 3: "1_3", 4: "4_6", 6: "4_6", 7: "7_9", 9: "7_9", 10: "10_30", 30: "10_30", 31: "30_60", 60: "30_60", 61: "60"}


def test_bucket_edges(spark):
    df = spark.createDataFrame([(k,) for k in VISIT_EDGES], "v bigint")
    assert {r.v: r.b for r in df.select("v", visit_bucket("v").alias("b")).collect()} == VISIT_EDGES
    df = spark.createDataFrame([(k,) for k in STEP_EDGES], "v bigint")
    assert {r.v: r.b for r in df.select("v", step_bucket("v").alias("b")).collect()} == STEP_EDGES


@pytest.mark.parametrize("n,total,expected", [(1, 8, 0.13), (29, 200, 0.15), (57, 200, 0.29), (1, 3, 0.33), (2, 3, 0.67), (0, 0, 0.0)])
def test_half_up_rounding(spark, n, total, expected):
    df = spark.createDataFrame([(n, total)], "n bigint, t bigint")
    assert df.select(round_half_up_ratio(F.col("n"), F.col("t")).alias("r")).first().r == expected


def test_id_lists(spark):
    df = spark.createDataFrame([(None,), ("",), ("7,7",), ("7,8,",), ("0,44,48",), ("7,x",)], "s string")
    rows = df.select("s", id_list_is_valid("s").alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True, True, True, True, False]
    good = df.where(id_list_is_valid("s")).select(parse_id_list("s").alias("ids")).collect()
    assert [r.ids for r in good] == [[], [], [7, 7], [7, 8], [0, 44, 48]]


def test_action_times(spark):
    texts = ["2019-08-03 7:05:09", "2019-08-03 07:05:09", "2019-08-03 23:59:59", "2019-09-31 3:00:00",
             "2019-08-03 25:00:00", "2019/08/17 9:12:03", "now", "", None, " 2019-08-03 7:05:09"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r.p for r in df.select(parse_action_time("t").alias("p")).collect()]
    assert [p is not None for p in parsed] == [True, True, True, False, False, False, False, False, False, False]
    keys = df.limit(1).select(parse_action_time("t").alias("ts")).select(*[c.alias(n) for n, c in time_keys("ts").items()]).first()
    assert keys.asDict() == {
        "date_hour": "2019-08-03_07",
        "day": "2019-08-03",
        "time": "2019-08-03 07:05:09",
        "date_key": "20190803",
        "minute_key": "201908030705",
    }


def test_packed_records(spark):
    records = ["1_2=0.5|1_2=0.9|2_3=", "3_4=0.2=x|4_5=1", "x_y=1|5_6=abc", None, ""]
    df = spark.createDataFrame([(r,) for r in records], "c string")
    out = [[(p.from_page, p.to_page, p.rate) for p in r.p] for r in df.select(packed_pairs("c").alias("p")).collect()]
    assert out == [[(1, 2, 0.5), (1, 2, 0.9)], [(4, 5, 1.0)], [], [], []]


def test_keyword_normalisation(spark):
    # Spelling variants made up for the test: case, spaces, composed and decomposed accents.
    words = ["Café Grinder", "  café   grinder ", "CAFÉ GRINDER", "   ", "蓝牙音箱"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.k for r in df.select(normalise_keyword("w").alias("k")).collect()]
    assert got == ["café grinder", "café grinder", "café grinder", None, "蓝牙音箱"]
