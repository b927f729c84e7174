"""Typed reads of the shop's tables from a folder of Parquet files or the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickflow.schema import TABLE_SCHEMAS, check_columns
from clickflow.session import small_tasks


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``: `<folder>/<name>.parquet`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema and check the stored types.

    The declared schema is passed to the reader, so no file is sampled for
    inference, and the stored types are compared with it before any job runs.
    """
    small_tasks(spark)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return check_columns(df, schema, name)


def read_catalog_table(spark: SparkSession, name: str, kind: str) -> DataFrame:
    """Read a catalog table and check it against the schema of table ``kind``."""
    return check_columns(spark.table(name), TABLE_SCHEMAS[kind], name)


@dataclass(frozen=True)
class ShopTables:
    """Lazy handles to the shop's tables in one folder."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def actions(self) -> DataFrame:
        return self._read("user_visit_action")

    @property
    def late_actions(self) -> DataFrame:
        return self._read("late_visit_action")

    @property
    def users(self) -> DataFrame:
        return self._read("user_info")

    @property
    def products(self) -> DataFrame:
        return self._read("product_info")

    @property
    def tasks(self) -> DataFrame:
        return self._read("analysis_task")

    @property
    def category_runs(self) -> DataFrame:
        return self._read("category_top_runs")

    @property
    def convert_runs(self) -> DataFrame:
        return self._read("page_convert_runs")

    @property
    def cities(self) -> DataFrame:
        return self._read("city_info")

    @property
    def ad_clicks(self) -> DataFrame:
        return self._read("ad_click_log")

    @property
    def category_orders(self) -> DataFrame:
        return self._read("category_daily_orders")

    @property
    def product_categories(self) -> DataFrame:
        return self._read("product_category")
