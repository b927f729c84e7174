"""Row-for-row comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SHOP_TABLES = [
    "user_visit_action",
    "late_visit_action",
    "user_info",
    "product_info",
    "analysis_task",
    "category_top_runs",
    "page_convert_runs",
    "city_info",
    "product_category",
    "ad_click_log",
    "category_daily_orders",
]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    return value


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    left = Counter(tuple(canon(r[i]) for i in keep) for r in s_rows)
    right = Counter(tuple(canon(r[i]) for i in keep) for r in d_rows)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
    return len(s_rows)
