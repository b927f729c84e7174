"""Cut tokenised documents into power-of-two pieces, each a training sequence of its own.

A document of n ids is cut by the binary digits of n: as many pieces of the
greatest length as fit, then one piece for each digit of the rest, longest
first.  Pieces of equal length form a bucket from which batches are drawn,
so no sequence crosses documents and none is padded.

Defined cases: a null or empty text is one piece that holds only the end id;
repeated rows are packed repeatedly; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.batches import small_batches
from clickflow.llm.tokens import PieceEncoder
from clickflow.llm.word_table import WordTable

#: Documents encoded at a time; bounds the ids held in memory.
ROWS = 500


def piece_lengths(n: int, most: int) -> list[int]:
    """Powers of two, none above ``most``, in falling order and adding up to ``n``."""
    return [most] * (n // most) + [1 << k for k in range(most.bit_length() - 2, -1, -1) if n % most >> k & 1]


def pack(docs: DataFrame, encoder: PieceEncoder | WordTable, end_id: int, most: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document, its ids, and its sequence.

    ``ids`` holds little-endian unsigned 32-bit integers.  No row is
    shuffled, so a source or length that most pieces share costs nothing.
    """
    if most & (most - 1) or most < 1:
        raise ValueError("the greatest length must be a power of two")
    small_batches(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                row, start, length, total, ids = [], [], [], [], []
                for r, coded in enumerate(encoder.encode_column(batch.column(1))):
                    coded, at = coded + end, 0
                    for size in piece_lengths(len(coded) // 4, most):
                        row.append(r)
                        start.append(at)
                        length.append(size)
                        total.append(len(coded) // 4)
                        ids.append(coded[4 * at : 4 * (at + size)])
                        at += size
                yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int32())), *(pa.array(x, pa.int64()) for x in (start, length, total)), pa.array(ids, pa.binary())], names=[key, "start", "length", "doc_tokens", "ids"])

    pieces = docs.select(key, text).mapInArrow(cut, schema)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store the pieces with one folder per length, from which equal-length batches are read."""
    pieces.write.partitionBy("length").parquet(path)
