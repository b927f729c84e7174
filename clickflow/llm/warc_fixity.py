"""Fixity audit of web archives (WARC): find where two replicas differ without comparing all of them.

Each record is hashed; hashes of an offset range are hashed together, then
those of sixteen neighbouring ranges, up to one root per archive.  An audit
compares roots and descends only below nodes that differ, so two trees that
were stored when the replicas were written are compared in a few small joins.

Defined cases: a null record has the hash of an empty one, marked apart;
records without an archive or offset take part under null; exact repeats of
a record at one offset count once; archives known to one side only are
reported record by record.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import materialise

#: Offsets in a lowest range, and ranges under a node, as powers of two.
RANGE_BITS, NODE_BITS = 16, 4


def split_archive(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of each record of an uncompressed archive; what is no record is one more piece."""
    at = 0
    while at < len(content):
        head = content.find(b"\r\n\r\n", at)
        length = None
        if content.startswith(b"WARC/", at) and head >= 0:
            for line in content[at:head].split(b"\r\n")[1:]:
                name, _, value = line.partition(b":")
                if name.strip().lower() == b"content-length" and value.strip().isdigit():
                    length = int(value)
        if length is None:
            following = content.find(b"\r\n\r\nWARC/", at + 1)
            end = len(content) if following < 0 else following + 4
        else:
            end = min(len(content), head + 4 + length + 4)
        yield at, content[at:end]
        at = end


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """`archive, offset, record` of all archives in a folder; ``archive`` is the file's name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                records = list(split_archive(content.as_py()))
                for i in range(0, len(records), 500):
                    some = records[i : i + 500]
                    yield pa.record_batch([pa.array([name.as_py().rpartition("/")[2]] * len(some)), pa.array([r[0] for r in some]), pa.array([r[1] for r in some], pa.binary())], names=["archive", "offset", "record"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc").load(path)
    return files.select("path", "content").mapInArrow(run, "archive string, offset long, record binary")


@dataclass
class HashTree:
    """Record hashes, and the node hashes of each level from the offset ranges to the roots."""

    records: DataFrame
    levels: list[DataFrame]


def _node(bits: int) -> Column:
    return F.shiftright("offset", bits)


def _combine(children: DataFrame, node: Column) -> DataFrame:
    """Hash the children of each node in offset order; a node has a bounded number of them."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "hash")))
    text = F.concat_ws(",", F.transform(parts, lambda x: F.concat_ws(":", x["offset"].cast("string"), x["hash"])))
    return children.groupBy("archive", node.alias("offset")).agg(F.sha2(text, 256).alias("hash"))


def build_tree(records: DataFrame) -> HashTree:
    """Hash the rows `archive, offset, record`; the records themselves are read once and not moved."""
    record = F.col("record").cast("binary")
    hashed = F.concat(F.when(record.isNull(), "null ").otherwise(""), F.sha2(F.coalesce(record, F.lit(b"")), 256))
    leaves = materialise(records.select("archive", F.col("offset").cast("long").alias("offset"), F.octet_length(record).cast("long").alias("length"), hashed.alias("hash")).distinct())
    levels = [materialise(_combine(leaves, _node(RANGE_BITS)))]
    while levels[-1].agg(F.max("offset")).first()[0] or 0:
        levels.append(materialise(_combine(levels[-1], _node(NODE_BITS))))
    return HashTree(leaves, levels)


def _differences(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    a, b = one.alias("a"), other.alias("b")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    differs = ~F.col("a.hash").eqNullSafe(F.col("b.hash"))
    columns = [F.when(F.col("a.hash").isNotNull(), F.col(f"a.{k}")).otherwise(F.col(f"b.{k}")).alias(k) for k in keys]
    rest = [F.col("a.hash").alias("expected"), F.col("b.hash").alias("found")]
    return a.join(b, same, "full").where(differs).select(*columns, *rest)


def audit(expected: HashTree, found: HashTree) -> DataFrame:
    """Records that differ: `archive, offset, expected, found`, a hash being null where a side lacks the record."""
    height = max(len(expected.levels), len(found.levels))

    def level(tree: HashTree, k: int) -> DataFrame:
        while len(tree.levels) <= k:  # a lower tree gets more roots above its own
            tree.levels.append(materialise(_combine(tree.levels[-1], _node(NODE_BITS))))
        return tree.levels[k]

    def below(rows: DataFrame, bits: int, wrong: DataFrame) -> DataFrame:
        nodes = wrong.select(F.col("archive").alias("node_archive"), F.col("offset").alias("node"))
        return rows.join(nodes, F.col("archive").eqNullSafe(F.col("node_archive")) & _node(bits).eqNullSafe(F.col("node")), "left_semi")

    wrong = materialise(_differences(level(expected, height - 1), level(found, height - 1), ["archive", "offset"]))
    for k in range(height - 2, -1, -1):
        wrong = materialise(_differences(below(level(expected, k), NODE_BITS, wrong), below(level(found, k), NODE_BITS, wrong), ["archive", "offset"]))
    return _differences(below(expected.records, RANGE_BITS, wrong), below(found.records, RANGE_BITS, wrong), ["archive", "offset"])
