"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "clickflow") -> SparkSession:
    """A local session with the settings the jobs assume.

    The session zone is UTC so that wall-clock action times are stored and
    shown unchanged; AQE coalesces small shuffles and splits skewed ones.
    On a cluster, build the session with the cluster's own master and keep
    the same ``spark.sql`` settings.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # The JVM does not JIT-compile methods over 8000 bytes of bytecode; at this
        # limit Spark runs such wide projections unfused instead of interpreted.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.driver.memory", os.environ.get("CLICKFLOW_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a scratch one only if unset.

    On a cluster ``spark.checkpoint.dir`` must name a folder that all
    executors share.  Only local runs and tests without it get a fresh folder
    under the system temporary directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="clickflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path for intermediate tables under the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}"


_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "500",
    # Tasks write up to so many load dates side by side; otherwise each would sort all its rows by date in memory first.
    "spark.sql.maxConcurrentOutputFileWriters": "400",
}
#: Up to so many keys, 8 bytes each, are sent to every task, so that the rows they select need no shuffle.
BROADCAST_KEYS = 1_000_000
#: The same for 64-bit digests where the alternative is to shuffle a whole log.
BROADCAST_DIGESTS = 8_000_000


def small_tasks(spark: SparkSession) -> None:
    """Let Spark cut tables into smaller tasks than usual.

    The shop's logs take a few bytes a row in their files and hundreds in
    memory, so a task of Spark's usual size sorts or groups gigabytes.
    Values that the session has set itself stay.
    """
    for name, value in _TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def materialise(df):
    """Checkpoint ``df`` eagerly into the session's checkpoint folder.

    Used where a result is read twice or where iterative plans would
    otherwise grow their lineage without bound.  The checkpoint is reliable
    (written to the shared folder), so it survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def selecting(keys, most: int = BROADCAST_KEYS):
    """``keys`` for a join that selects from a large table, broadcast if they are at most ``most``; counted first, as Spark would shuffle the table before it knew."""
    keys = materialise(keys)
    return F.broadcast(keys) if keys.count() <= most else keys
