"""Write tokenised documents as compressed binary files in id order, and read them.

A file holds the magic bytes, four counts (documents, blocks, distinct token
ids, words), the documents' ids and lengths, each block's words and checksum,
the token ids used, most frequent first, and the words of the range coder.  Files are numbered so that their names sort as their
documents do; each holds a bounded number of ids, or one longer document.

Defined cases: a null or empty text holds only the end id; documents without
an id come first; repeated rows are all written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.id_coder import decode, encode
from clickflow.llm.shared_files import write_file
from clickflow.llm.tokens import PieceEncoder

MAGIC = b"TOKENS02"
FILE_IDS = 8 << 20
ROWS = 500
NO_ID = np.iinfo(np.int64).min


def pack_file(docs: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    words, used, sums, distinct = encode(ids)
    counts = np.array([len(docs), len(used), len(distinct), len(words)], "<i8")
    parts = [counts, np.array(docs, "<i8"), np.array(lengths, "<i8"), used.astype("<u4"), sums.astype("<u4"), distinct.astype("<u4"), words.astype("<u2")]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def unpack_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths and all ids of a file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    n_docs, n_blocks, n_distinct, n_words = np.frombuffer(content, "<i8", 4, 8)
    at, parts = 40, []
    for kind, n in (("<i8", n_docs), ("<i8", n_docs), ("<u4", n_blocks), ("<u4", n_blocks), ("<u4", n_distinct), ("<u2", n_words)):
        parts.append(np.frombuffer(content, kind, n, at))
        at += parts[-1].nbytes
    docs, lengths, used, sums, distinct, words = parts
    return docs, lengths, decode(words, used, sums, distinct, int(lengths.sum()))


def write_tokens(docs: DataFrame, encoder: PieceEncoder, end_id: int, folder: str, key: str = "doc_id", text: str = "text") -> list[tuple[str, int]]:
    """Write the files in ascending order of an integer key; returns each file's name and number of ids."""
    end = np.array([end_id], "<u4").tobytes()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), []
        keys, lengths, held, total = [], [], [], 0

        def close() -> None:
            ids = np.frombuffer(b"".join(held), "<u4")
            name = f"{task:06d}-{len(made):06d}.tokens"
            write_file(f"{folder}/{name}", pack_file(keys, lengths, ids))
            made.append((name, len(ids)))
            for x in (keys, lengths, held):
                x.clear()

        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                for k, coded in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1).to_pylist()), strict=True):
                    n = len(coded) // 4 + 1
                    total += n
                    if held and total > FILE_IDS:
                        close()
                        total = n
                    keys.append(NO_ID if k is None else k)
                    lengths.append(n)
                    held.append(coded + end)
        if held:
            close()
        yield pa.record_batch([pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.int64())], names=["file", "n"])

    ordered = docs.select(F.col(key).cast("long").alias("key"), text).repartitionByRange(parts, "key").sortWithinPartitions("key")
    return sorted(tuple(r) for r in ordered.mapInArrow(write, "file string, n long").collect())


def read_tokens(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """One row per document from the files: its id, position among all ids, and its ids as binary."""
    starts = dict(zip([f for f, _ in files], np.cumsum([0, *(n for _, n in files)]).tolist(), strict=False))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not files:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                docs, lengths, ids = unpack_file(content.as_py())
                ends = np.cumsum(lengths)
                begins, data = ends - lengths, ids.astype("<u4").tobytes()
                at = starts[path.as_py().rpartition("/")[2]]
                for i in range(0, len(docs), ROWS):
                    s = slice(i, i + ROWS)
                    rows = [data[4 * a : 4 * b] for a, b in zip(begins[s].tolist(), ends[s].tolist(), strict=True)]
                    yield pa.record_batch([pa.array(docs[s], mask=docs[s] == NO_ID), pa.array(begins[s] + at), pa.array(lengths[s]), pa.array(rows, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, schema)
