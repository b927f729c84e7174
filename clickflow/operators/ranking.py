"""Ordering helpers: global top-k, full ranking and top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import materialise

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition
    keeps its own k best and only those reach the final merge.  The rank is
    then numbered over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(int(k))
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order``; ``order`` must break all ties.

    A window without ``partitionBy`` would move every row into one task.
    Instead the rows are range-partitioned and sorted, each row takes its
    position inside its partition, and a table with one row per partition
    (bounded by the partition count) supplies each partition's offset.  The
    sorted rows are checkpointed so both uses read one materialised copy.
    """
    sorted_rows = materialise(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = sorted_rows.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("bigint")).drop(
        "_pid", "_pos", "_offset"
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with ``rank`` 1..k.

    With a literal ``k`` Spark inserts a partial WindowGroupLimit before the
    shuffle, so a hot group ships at most ``k`` rows per map partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= int(k))


def sort_by_keys(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """A full sort on several keys, each ``"asc"`` or ``"desc"`` (for example age up, weight down).

    Spark range-partitions on the keys and sorts each partition, so the
    sort is distributed and its output is globally ordered across partitions.
    """
    order = [F.col(c).asc() if d.lower() == "asc" else F.col(c).desc() for c, d in keys]
    return df.orderBy(*order)
