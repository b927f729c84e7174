"""Lasting tables whose changes appear in one step.

A table is made of named parts: a run's rows, or a bucket of keys.  New rows
are written to a folder of their own first.  Then one small file that lists
the folder of every part is moved into place, and readers see the change.  A
write that stops midway leaves the earlier version whole, and only changed
parts are written.  Several tables can share a listing, so that they change
together.  One writer at a time may change a listing.

Folders of earlier versions stay, so that running reads finish; delete those
that the newest listing doesn't name when no reader needs them.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.session import BROADCAST_DIGESTS, materialise

#: Parts that a table of keyed rows is dealt to.
BUCKETS = 64


class Versions:
    """The newest version of the tables at ``path``, and how to publish the next one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.number, self.batch, self.parts = 0, None, {}
        listed = [f.getPath().getName() for f in self._list("versions")]
        if numbers := [int(name) for name in listed if name.isdigit()]:
            self.number = max(numbers)
            with_content = self._files.open(self._at(f"versions/{self.number:012d}"))
            try:
                held = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(with_content, "UTF-8"))
            finally:
                with_content.close()
            self.batch, self.parts = held["batch"], held["parts"]

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _list(self, folder: str) -> list:
        return list(self._files.listStatus(self._at(folder))) if self._files.exists(self._at(folder)) else []

    def read(self, table: str, schema: StructType, parts: list[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts; none where nothing was published."""
        held = self.parts.get(table, {})
        folders = [f"{self.path}/{held[p]}" for p in (held if parts is None else parts) if p in held]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def publish(self, tables: dict[str, tuple[DataFrame, list[str]]], batch: int | None = None) -> Versions:
        """Replace parts of tables and return the new version.

        ``tables`` maps a table to its new rows, whose column `part` names
        the part they belong to, and to the parts to replace; one of these
        that has no rows is empty afterwards.  ``batch`` is kept with the
        version, so that a stream can tell whether a batch was published.
        """
        parts, folder = {t: dict(p) for t, p in self.parts.items()}, f"data/{uuid.uuid4().hex}"
        for table, (rows, replaced) in tables.items():
            rows.withColumn("part", F.col("part").cast("string")).write.partitionBy("part").parquet(f"{self.path}/{folder}/{table}")
            held = {p: f for p, f in parts.get(table, {}).items() if p not in set(map(str, replaced))}
            names = [f.getPath().getName() for f in self._list(f"{folder}/{table}")]
            parts[table] = held | {unquote(n.removeprefix("part=")): f"{folder}/{table}/{n}" for n in names if n.startswith("part=")}
        draft = self._at(f"versions/draft-{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        try:
            out.write(bytearray(json.dumps({"batch": batch, "parts": parts}).encode()))
        finally:
            out.close()
        final = self._at(f"versions/{self.number + 1:012d}")
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another writer has published version {self.number + 1} of {self.path}")
        return Versions(self.spark, self.path)


def replace_run(rows: DataFrame, path: str, run: str) -> DataFrame:
    """Store a report's rows under the id of its run and return what the table holds for it.

    Rows of an earlier run with this id go, even where the new one has none;
    other runs stay.
    """
    new = Versions(rows.sparkSession, path).publish({"runs": (rows.withColumn("part", F.lit(run)), [run])})
    return new.read("runs", rows.schema, [run])


def _in_buckets(rows: DataFrame, bucket_of: Column) -> DataFrame:
    return rows.withColumn("part", F.pmod(bucket_of, F.lit(BUCKETS)).cast("string"))


def write_keyed(rows: DataFrame, path: str, bucket_of: Column) -> None:
    """Make ``rows`` the whole table of keyed rows at ``path``."""
    version = Versions(rows.sparkSession, path)
    version.publish({"rows": (_in_buckets(rows, bucket_of), list(version.parts.get("rows", {})))})


def _without_keys(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose keys ``new`` doesn't have.

    Most of them are known by 64-bit digests of the new keys, which are sent to
    every task, and stay where they are.  Only rows with one of these digests
    are shuffled to compare the keys themselves.
    """
    digest = F.xxhash64(*keys).alias("key_digest")
    digests = materialise(new.select(digest).distinct())
    if digests.count() > BROADCAST_DIGESTS:
        return stored.join(new.select(*keys), keys, "left_anti")
    named, digests = stored.select("*", digest), F.broadcast(digests)
    alike = named.join(digests, "key_digest", "left_semi").join(new.select(*keys), keys, "left_anti")
    return named.join(digests, "key_digest", "left_anti").unionByName(alike).select(*stored.columns)


def upsert(rows: DataFrame, path: str, keys: list[str], bucket_of: Column) -> None:
    """Replace the stored rows whose keys ``rows`` has, and insert new keys.

    The table is dealt to buckets by ``bucket_of``, an expression of the keys,
    and only buckets that ``rows`` falls into are written.  Upserting the
    same rows again changes nothing.
    """
    new = materialise(_in_buckets(rows, bucket_of))
    touched = [r.part for r in new.select("part").distinct().collect()]  # at most one row per bucket
    if touched:
        version = Versions(rows.sparkSession, path)
        kept = _without_keys(version.read("rows", rows.schema, touched), new, keys)
        version.publish({"rows": (_in_buckets(kept, bucket_of).unionByName(new), touched)})


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return Versions(spark, path).read("rows", schema)
