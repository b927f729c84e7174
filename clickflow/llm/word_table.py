"""Token ids of every distinct word of a corpus, encoded once on Spark and looked up by all workers.

For tokenizers that drop the white space between words and ignore the case of
A-Z.  A text's ids are then its words' ids in order.  Words are known by
64-bit hashes; each shard of them is stored as sorted arrays in the folder
that all executors share, which workers map into memory.

Defined cases: null and empty texts have no ids; a word that the table doesn't
hold is an error, so build it from the texts that it will encode.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.batches import small_batches
from clickflow.llm.shared_files import map_array, new_folder, write_array
from clickflow.llm.tokens import PieceEncoder
from clickflow.llm.words import hash_words, locate_words, ragged, text_slices, word_ends

#: Bytes of text whose words are made distinct together, and hashes remembered to pass a word on only once.
TOGETHER, SEEN = 1 << 22, 1 << 20


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int32)


@dataclass
class WordTable:
    """Where the arrays lie; usable in any task after pickling."""

    folder: str
    shards: int
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _array(self, kind: str, shard: int) -> np.ndarray:
        if (kind, shard) not in self._open:
            self._open[kind, shard] = map_array(f"{self.folder}/{kind}-{shard}.npy")
        return self._open[kind, shard]

    def _ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sorted distinct words, one word after the other, and how many each has."""
        shard = _shard(hashes, self.shards)
        found, counts = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
        for s in np.unique(shard):
            wanted, stored, begins = hashes[shard == s], self._array("words", s), self._array("begins", s)
            at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
            if (stored[at] != wanted).any():
                raise KeyError("a word is not in the table")
            counts.append(begins[at + 1] - begins[at])
            found.append(self._array("ids", s)[ragged(begins[at], counts[-1])])
        return np.concatenate(found), np.concatenate(counts)

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for _, _, data, borders in text_slices(texts, TOGETHER):
            hashes, at = hash_words(data, borders)
            distinct, place = np.unique(hashes, return_inverse=True)
            ids, counts = self._ids(distinct)
            begins, sizes = np.cumsum(counts) - counts, counts[place]
            coded = memoryview(ids[ragged(begins[place], sizes)].tobytes())
            ends = 4 * np.r_[0, np.cumsum(sizes)][at]
            out += [bytes(coded[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return out


def encode_words(docs: DataFrame, encoder: PieceEncoder, text: str = "text") -> WordTable:
    """Encode each distinct word of ``docs`` once; the session's shuffle partitions set the number of shards."""
    spark = docs.sparkSession
    small_batches(spark)
    table = WordTable(new_folder(spark, "word-table"), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in batches:
            for _, _, data, borders in text_slices(batch.column(0), TOGETHER):
                first, hashes = locate_words(data, borders)
                distinct, at = np.unique(hashes, return_index=True)
                new = ~np.isin(distinct, seen, assume_unique=True)
                distinct, first = distinct[new], first[at[new]]
                seen = np.concatenate([seen if len(seen) < SEEN else seen[:0], distinct])
                sizes = word_ends(data, borders, first) - first
                words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int64)), pa.py_buffer(data[ragged(first, sizes)]))
                yield pa.record_batch([pa.array(_shard(distinct, table.shards)), pa.array(distinct.view(np.int64)), words.cast(pa.string())], names=["shard", "hash", "word"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.record_batch([pa.array([], t) for t in (pa.int32(), pa.int64(), pa.string())], names=["shard", "hash", "word"])])
        hashes, shard = rows["hash"].to_numpy().view(np.uint64), rows["shard"].to_numpy()
        for s in np.unique(shard):
            own = np.flatnonzero(shard == s)
            distinct, at = np.unique(hashes[own], return_index=True)
            ids = []
            for i in range(0, len(at), 10_000):
                ids += encoder.encode_column(rows["word"].take(pa.array(own[at[i : i + 10_000]])))
            write_array(f"{table.folder}/words-{s}.npy", distinct)
            write_array(f"{table.folder}/begins-{s}.npy", np.cumsum([0, *(len(x) // 4 for x in ids)]))
            write_array(f"{table.folder}/ids-{s}.npy", np.frombuffer(b"".join(ids), "<u4"))
            yield pa.record_batch([pa.array([len(distinct)])], names=["n"])

    found = docs.select(text).mapInArrow(find, "shard int, hash long, word string")
    found.repartitionById(table.shards, F.col("shard")).mapInArrow(store, "n long").agg(F.sum("n")).collect()
    return table
