"""Writers of whole tables and whole partitions whose reruns are safe.

Every writer goes through Spark's file commit protocol, so a job that stops
midway leaves no committed output, and replaying it writes the same files.
Partition writers replace only the partitions present in the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_catalog_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Drop catalog table ``name`` if present and write ``df`` as it, Parquet, optionally partitioned.

    The action log is written partitioned by ``date`` so that date-bounded
    reports read only the partitions inside their bounds.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Other partitions are left as they are.  The rows are written to a
    staging folder and moved into place when the job commits.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def empty_partition(spark: SparkSession, path: str, schema_ddl: str, column: str, value: str) -> None:
    """Leave partition ``column=value`` of the table at ``path`` with no rows.

    The folder is registered as a temporary external catalog table, and a
    static-partition INSERT OVERWRITE of an empty selection lets Spark clear
    that one partition; no other partition is touched.  Dropping the
    external table afterwards keeps its files.
    """
    tag = abs(hash((path, column, value)))
    table, view = f"_clickflow_target_{tag}", f"_clickflow_empty_{tag}"
    cols = [c.strip().split(" ")[0] for c in schema_ddl.split(",")]
    data_cols = [c for c in cols if c != column]
    ddl_without = ", ".join(c.strip() for c in schema_ddl.split(",") if c.strip().split(" ")[0] != column)
    part_ddl = next(c.strip() for c in schema_ddl.split(",") if c.strip().split(" ")[0] == column)
    spark.createDataFrame([], schema_ddl).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE TABLE {table} ({ddl_without}, {part_ddl}) USING parquet PARTITIONED BY ({column}) LOCATION '{path}'"
    )
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{value}') SELECT {', '.join(data_cols)} FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(view)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append a report to a JDBC table, as existing report consumers expect.

    Appends are not idempotent: give each run its own task id.
    """
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def read_jdbc_run(spark: SparkSession, url: str, table: str, task_id: str, properties: dict | None = None) -> DataFrame:
    """Read one run of a report stored over JDBC; the task filter is pushed to the database."""
    from pyspark.sql import functions as F

    return spark.read.jdbc(url, table, properties=properties or {}).where(F.col("task_id") == F.lit(task_id))
