"""Streaming reads of the logs, and how streams run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickflow.schema import RAW_ACTION_SCHEMA
from clickflow.session import small_tasks


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_action_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = RAW_ACTION_SCHEMA) -> DataFrame:
    """The raw action log, or a log with another ``schema``, as a stream of arriving files.

    ``path`` is a folder that receives new Parquet files, or one Parquet
    file.  Each micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    small_tasks(spark)
    source = path if _is_dir(spark, path) else path.rstrip("/") + "*"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def run_until_caught_up(writer, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a stream on everything available now, wait for it, and stop.

    With ``every``, such as `1 minute`, it looks for new rows that often and
    keeps running until the returned query is stopped.

    The checkpoint records offsets and state, so starting again with the
    same checkpoint resumes after the last committed batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
