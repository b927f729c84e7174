"""Text quality classifier: a factorisation machine over words and structure.

A document's features are its hashed words, weighted by how often they occur,
figures of its structure (shares of capitals, digits, symbols, repeated words
and so on) and its length.  The machine adds a weight per feature and, for
each pair of features, the product of their short factor vectors; the sum
over all pairs costs linear time, as half the difference between the square
of the summed vectors and the sum of their squares.

`fit` learns from at most ``MOST_LABELLED`` labelled documents, taken evenly
by a hash of their ids; `score` rates every document.  Null and empty texts
have only structure features; columns other than the id and the text are not
read, so they cannot influence a score.  With labels of one kind only, or
none, every document gets that kind's share (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.batches import small_batches
from clickflow.llm.words import hash_words, text_slices

MOST_LABELLED = 10_000
WORDS = 1 << 15
FACTORS = 8
EPOCHS = 6
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n", b" ", bytes(range(128, 256)), b"(){}[]=_/\\~^@+-"]
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _k, _some in enumerate(_CLASSES):
    _CLASS_OF[list(_some), _k] = 1
STRUCTURE = len(_CLASSES) + 7


def _structure(data: np.ndarray, words: np.ndarray, distinct: int) -> np.ndarray:
    """Figures of about 0 to 1 that describe how a text is built."""
    size, n = max(len(data), 1), max(len(words), 1)
    shares = np.bincount(data, minlength=256) @ _CLASS_OF / size
    same = np.count_nonzero(words[1:] == words[:-1]) / n
    pairs = len(np.unique(words[1:] * np.uint64(3) + words[:-1])) / n
    rest = [1.0, np.log1p(size) / 12, np.log1p(len(words)) / 10, min(size / n / 20, 2), distinct / n, same, pairs]
    return np.concatenate([np.sqrt(shares), rest])


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text."""
    for first, last, data, borders in text_slices(column):
        hashes, at = hash_words(data, borders)
        for i in range(last - first):
            words = hashes[at[i] : at[i + 1]]
            slots, counts = np.unique(words >> np.uint64(49), return_counts=True)
            values = np.log1p(counts)
            values /= max(np.sqrt(values @ values), 1e-9)
            structure = _structure(data[borders[i] : borders[i + 1]], words, len(slots))
            yield np.concatenate([slots.astype(np.int32), np.arange(WORDS, WORDS + STRUCTURE, dtype=np.int32)]), np.concatenate([values, structure]).astype(np.float32)


@dataclass
class FactorMachine:
    """Bias, weight and factor vector of each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of texts whose features lie back to back, and each text's summed factor vector."""
        terms = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(terms, starts)
        pairs = (np.square(sums) - np.add.reduceat(np.square(terms), starts)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[slots] * values, starts) + pairs, sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, seed: int = 5) -> FactorMachine:
    """Fit by stochastic gradients with a step size of its own per feature."""
    size, random = WORDS + STRUCTURE, np.random.default_rng(seed)
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = FactorMachine(float(np.log(share / (1 - share))), np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32))
    if not 0 < good.sum() < len(good):
        return model
    model.factors += random.normal(0, 0.05, (size, FACTORS)).astype(np.float32)
    weight_sum, factor_sum = np.full(size, 1e-3, np.float32), np.full((size, FACTORS), 1e-3, np.float32)
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for part in np.array_split(order, max(1, len(rows) // 64)):
            slots, values = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
            lengths = np.array([len(rows[i][0]) for i in part])
            margins, sums = model.margins(slots, values, np.cumsum(lengths) - lengths)
            slope = np.repeat((_sigmoid(margins) - good[part]) * balance[part] / len(part), lengths).astype(np.float32) * values
            factor_slope = slope[:, None] * (np.repeat(sums, lengths, 0) - model.factors[slots] * values[:, None])
            by_slot = np.argsort(slots, kind="stable")
            used, first = np.unique(slots[by_slot], return_index=True)
            g, h = np.add.reduceat(slope[by_slot], first), np.add.reduceat(factor_slope[by_slot], first)
            weight_sum[used] += g * g
            factor_sum[used] += h * h
            model.weights[used] -= 0.2 * g / np.sqrt(weight_sum[used]) + 1e-5 * model.weights[used]
            model.factors[used] -= 0.05 * h / np.sqrt(factor_sum[used]) + 1e-5 * model.factors[used]
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most: int = MOST_LABELLED) -> FactorMachine:
    """Learn from the labelled documents; ``labels`` has the key and `quality`, 1 for good."""
    small_batches(docs.sparkSession)
    labels = labels.where(F.col(key).isNotNull() & F.col("quality").isNotNull()).select(key, (F.col("quality") == 1).alias("good"))
    share = min(1.0, 0.95 * most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20))).limit(most)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(s.tobytes(), v.astype(np.float16).tobytes()) for s, v in features(b.column(1))]
            yield pa.record_batch([b.column(0), pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.binary())], names=["good", "slots", "features"])

    # At most ``most`` short rows are broadcast, and as many feature lists come back.
    known = docs.select(key, text).join(F.broadcast(chosen), key).select("good", text)
    rows = known.mapInArrow(read, "good boolean, slots binary, features binary").toArrow()
    lists = [(np.frombuffer(s.as_py(), np.int32), np.frombuffer(v.as_py(), np.float16).astype(np.float32)) for s, v in zip(rows["slots"], rows["features"], strict=True)]
    return train(lists, rows["good"].to_numpy().astype(bool))


def score_column(model: FactorMachine):
    """A column function from text to the chance that it is good."""

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        out = []
        for slots, values in features(texts):
            out.append(model.margins(slots, values, np.zeros(1, np.int64))[0][0])
        return pa.array(_sigmoid(np.array(out, np.float64)))

    return rate


def score(docs: DataFrame, model: FactorMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id with its score."""
    return docs.select(key, score_column(model)(F.col(text)).alias("score"))
