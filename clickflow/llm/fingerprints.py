"""MinHash fingerprints of documents, how alike two of them are, and the near copies they lead to.

A document's shingles are its windows of five words; those that begin before
the text hold start marks, so short texts have as many shingles as words.
Each of 128 universal hash functions, a*x + b with odd a over 32 bits, permutes
the shingles anew, and the fingerprint holds the smallest value under each.  Two
documents agree in a value with a probability equal to the Jaccard similarity
of their shingle sets.

Near copies meet in the bands of their fingerprints: 25 bands of 5 values let
through 99.99 % of the pairs at a similarity of 0.8.  Spark joins the bands,
and every pair that meets is verified on the whole sets.

Defined cases: a null or empty text has no shingles, a fingerprint of highest
values, and no near copies; equal texts have equal fingerprints; repeated
rows are near copies of each other; other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from clickflow.llm.batches import small_batches
from clickflow.llm.near_copies import LINKABLE, group_buckets, set_hashes, shingle_sets, sketch
from clickflow.llm.words import hash_words, mix, text_slices
from clickflow.session import materialise

VALUES, WORDS = 128, 5
BANDS, BAND_VALUES = 25, 5
#: Shingles hashed by all functions at a time.
TOGETHER = 4096
_A, _B = mix(np.arange(2 * VALUES, dtype=np.uint64)).astype(np.uint32).reshape(2, VALUES, 1)
_A |= np.uint32(1)


def signatures(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Lower 16 bits of the smallest value of each hash function over the shingles of each text; texts begin ``at``."""
    out = np.full((len(at) - 1, VALUES), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(words), TOGETHER):
        last = np.arange(i, min(i + TOGETHER, len(words)))
        text = np.searchsorted(at, last, "right") - 1
        shingle = np.zeros(len(last), np.uint64)
        for back in range(WORDS):
            inside = last - back >= at[text]
            shingle = mix(shingle + np.where(inside, words[np.maximum(last - back, 0)], np.uint64(0)) + np.uint64(back + 1))
        values = _A * shingle.astype(np.uint32)
        values += _B
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        rows = text[first]
        out[rows] = np.minimum(out[rows], np.minimum.reduceat(values, first, axis=1).T)
    return out.astype("<u2")


def _signatures(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, borders in text_slices(column):
        yield from signatures(*hash_words(data, borders))


def fingerprint_batches(batches: Iterator[pa.RecordBatch], texts: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """The batches with a fingerprint under each name in ``texts`` instead of the text column it maps to, for use within a task."""
    for batch in batches:
        coded = pa.chunked_array([batch.column(c) for c in texts.values()]).fill_null("").dictionary_encode().unify_dictionaries()
        known = pa.array([s.tobytes() for s in _signatures(coded.chunk(0).dictionary)], pa.binary())  # equal texts once
        kept = [c for c in batch.schema.names if c not in texts.values()]
        yield pa.record_batch([*(batch.column(c) for c in kept), *(known.take(c.indices) for c in coded.chunks)], names=[*kept, *texts])


def add_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a binary fingerprint under each name in ``texts`` instead of the text column it maps to."""
    small_batches(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in texts.values()]
    schema = StructType([*kept, *(StructField(name, BinaryType()) for name in texts)])
    return docs.mapInArrow(lambda batches: fingerprint_batches(batches, texts), schema)


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprint columns: the share of equal values, null where one is missing."""

    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        known = x.notna() & y.notna()
        values = [np.frombuffer(b"".join(c[known]), "<u2").reshape(-1, VALUES) for c in (x, y)]
        return pd.Series((values[0] == values[1]).mean(1), x.index[known]).reindex(x.index)

    return share(a, b)


def near_copies(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, `n_shingles`, and `component_id`, the smallest id it is linked to in any number of steps; ids are integers."""
    small_batches(docs.sparkSession)
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for values, items in zip(_signatures(batch.column(1)), shingle_sets(batch.column(1), WORDS), strict=True):
                bands = np.arange(BANDS, dtype=np.uint64)
                for value in values[: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES).T:
                    bands = mix(bands + value + np.uint64(1 << 32))
                found.append((len(items), *set_hashes(items), sketch(items), bands.view(np.int64)))
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))]
            yield pa.record_batch([batch.column(0), *columns], names=["id", "n", "h1", "h2", "sketch", "bands"])

    prints = materialise(plain.mapInArrow(run, "id long, n long, h1 long, h2 long, sketch binary, bands array<long>"))
    members = materialise(prints.where(LINKABLE).select(F.explode("bands").alias("bucket"), F.col("h1").alias("set")).distinct())
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return group_buckets(prints, members.join(shared, "bucket"), plain, WORDS, percent).withColumnRenamed("id", key)
