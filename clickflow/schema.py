"""Declared schemas of the shop's tables, raw and typed.

Raw tables are read with these schemas instead of inferring them, so a file
whose columns drift fails at the boundary rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_ACTION_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", StringType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", StringType()),
        StructField("order_product_ids", StringType()),
        StructField("pay_category_ids", StringType()),
        StructField("pay_product_ids", StringType()),
        StructField("city_id", LongType()),
    ]
)

RAW_ACTION_COLUMNS = [f.name for f in RAW_ACTION_SCHEMA.fields]

ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

CLEAN_ACTION_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", TimestampType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", ArrayType(LongType())),
        StructField("order_product_ids", ArrayType(LongType())),
        StructField("pay_category_ids", ArrayType(LongType())),
        StructField("pay_product_ids", ArrayType(LongType())),
        StructField("city_id", LongType()),
    ]
)

CLEAN_ACTION_COLUMNS = [f.name for f in CLEAN_ACTION_SCHEMA.fields]

USER_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("username", StringType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("professional", StringType()),
        StructField("city", StringType()),
        StructField("sex", StringType()),
    ]
)

PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("extend_info", StringType()),
    ]
)

TASK_SCHEMA = StructType(
    [
        StructField("task_id", StringType()),
        StructField("task_name", StringType()),
        StructField("task_type", StringType()),
        StructField("task_param", StringType()),
        StructField("create_time", StringType()),
    ]
)

CATEGORY_RUN_SCHEMA = StructType(
    [
        StructField("task_id", StringType()),
        StructField("category_id", LongType()),
        StructField("click_count", LongType()),
        StructField("order_count", LongType()),
        StructField("pay_count", LongType()),
    ]
)

CONVERT_RUN_SCHEMA = StructType(
    [
        StructField("task_id", StringType()),
        StructField("convert", StringType()),
    ]
)

AD_CLICK_SCHEMA = StructType([StructField("click_id", LongType()), StructField("click_time", StringType()), *(StructField(c, LongType()) for c in ("user_id", "city_id", "ad_id"))])

CATEGORY_ORDERS_SCHEMA = StructType([StructField("day", DateType()), StructField("category_id", LongType()), StructField("order_count", LongType())])

CITY_SCHEMA = StructType([StructField("city_id", LongType()), StructField("city_name", StringType()), StructField("region", StringType())])

PRODUCT_CATEGORY_SCHEMA = StructType([StructField("product_id", LongType()), StructField("category_id", LongType())])

SESSION_SUMMARY_SCHEMA = StructType(
    [
        StructField("session_id", StringType()),
        StructField("user_id", LongType()),
        StructField("start_time", TimestampType()),
        StructField("visit_length", LongType()),
        StructField("step_length", LongType()),
        StructField("search_keywords", ArrayType(StringType())),
        StructField("click_category_ids", ArrayType(LongType())),
    ]
)

PRODUCT_TABLE_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("extend_valid", BooleanType()),
        StructField("product_status", IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "user_visit_action": RAW_ACTION_SCHEMA,
    "late_visit_action": RAW_ACTION_SCHEMA,
    "user_info": USER_SCHEMA,
    "product_info": PRODUCT_SCHEMA,
    "analysis_task": TASK_SCHEMA,
    "category_top_runs": CATEGORY_RUN_SCHEMA,
    "page_convert_runs": CONVERT_RUN_SCHEMA,
    "city_info": CITY_SCHEMA,
    "ad_click_log": AD_CLICK_SCHEMA,
    "category_daily_orders": CATEGORY_ORDERS_SCHEMA,
    "product_category": PRODUCT_CATEGORY_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_columns(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Fail fast when ``df`` lacks a declared column or has another type for it.

    Returns ``df`` projected to the declared columns in declared order.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(f"{field.name} is {present[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])
