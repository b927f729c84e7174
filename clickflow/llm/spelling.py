"""Spelling variants: words one edit apart, and the frequent form each rare one stands for.

Pivotal grams find the pairs.  Bigrams are ordered from rare to frequent, and
a word's prefix is its three rarest, with every repeat of these.  Dynamic
programming picks two disjoint bigrams of least total frequency from the
prefix: the pivots.  One edit breaks at most one of them.  So if two words
are one edit apart, the other pivot of the word whose prefix ends earlier in
the order stands in the prefix of the other word.

Where a pivot survives, the edit lies on one side of it.  The other side is
equal in both words, which fixes the pivot's position from that end, and of
the edited side either the first or the last half is equal.  These equal
parts are hashed into the index keys along with the position, so that a
common bigram doesn't bring all its words together.  Every pair that meets is
verified by its edit distance.

Defined cases: null and empty texts have no words; words of fewer than four
code points have no two disjoint bigrams and no variants; ties between forms
go to the first in code-point order; rows that repeat a word are added up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import mix
from clickflow.session import materialise

LETTERS = "a-zÀ-ÿ"
#: Characters counted at a time, and distinct words held before they are passed on.
SLICE, HELD_WORDS = 1 << 20, 200_000
GRAMS = 1 << 16
#: Equal code points that tell words apart well enough.
ENOUGH = 6
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_BACK = pow(_BASE, -1, 1 << 64)


def count_words(texts: DataFrame, least: int = 7, text: str = "text") -> DataFrame:
    """`word, n`: maximal runs of Latin letters with at least ``least`` code points; A-Z count as a-z."""
    word, gap = re.compile(f"[{LETTERS}]{{{int(least)},}}"), re.compile(f"[^{LETTERS}]")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                whole, at = (value.as_py() or "").encode().lower().decode(), 0  # bytes lower A-Z alone
                while at < len(whole):
                    cut = gap.search(whole, at + SLICE)
                    end = cut.start() if cut else len(whole)
                    held.update(word.findall(whole, at, end))
                    at = end
                    if len(held) > HELD_WORDS:
                        yield flush()
        yield flush()

    return texts.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _code_points(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the words of each length, with their code points as a matrix."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths[lengths >= 4]):
        rows = np.flatnonzero(lengths == length)
        step = max(1, SLICE // int(length))
        for i in range(0, len(rows), step):
            some = rows[i : i + step]
            data = "".join([texts[r] for r in some]).encode("utf-32-le", "surrogatepass")
            yield some, np.frombuffer(data, "<u4").reshape(len(some), length).astype(np.uint64)


def _grams(points: np.ndarray) -> np.ndarray:
    return (mix(points[:, :-1] << np.uint64(32) | points[:, 1:]) % np.uint64(GRAMS)).astype(np.int64)


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many words hold each bigram, as a table of fixed size that bigrams are hashed into."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAMS, np.int64)
        for batch in batches:
            for _, points in _code_points(batch.column(0)):
                total += np.bincount(_grams(points).ravel(), minlength=GRAMS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["gram", "n"])

    out = np.zeros(GRAMS, np.int64)
    for row in words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.gram] = row.n
    return out


def choose_pivots(order: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each row of bigrams: which are in the prefix, the last order number in it, and the two pivots' positions."""
    last = np.partition(order, 2, axis=1)[:, 2]
    prefix = order <= last[:, None]
    price = np.where(prefix, cost, np.inf)
    rows = np.arange(len(order))
    one, one_at = np.full(len(order), np.inf), np.zeros(len(order), np.int64)
    two, two_at = np.full(len(order), np.inf), np.zeros((len(order), 2), np.int64)
    for i in range(2, order.shape[1]):  # `one`: the cheapest bigram that ends before position i
        better = price[:, i - 2] < one
        one, one_at = np.where(better, price[:, i - 2], one), np.where(better, i - 2, one_at)
        better = one + price[:, i] < two
        two = np.where(better, one + price[:, i], two)
        two_at[rows[better]] = np.stack([one_at, np.full(len(order), i)], 1)[better]
    return prefix, last, two_at


def index_keys(points: np.ndarray, row: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of bigrams ``at`` positions of word ``row``: (index into them, key).

    An equal side of ``ENOUGH`` code points is a key by itself.  Otherwise half
    of the edited side joins it; how long that is depends on the ``short``er
    of the two words, and either may be the shorter one.
    """
    size = points.shape[1]
    with np.errstate(over="ignore"):
        up = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
        down = np.cumprod(np.r_[np.uint64(1), np.full(size, _BACK, np.uint64)])
        sums = np.zeros((len(points), size + 1), np.uint64)
        np.cumsum(mix(points) * up[:size], axis=1, out=sums[:, 1:])

    def part(rows: np.ndarray, first: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return mix((sums[rows, end] - sums[rows, first]) * down[first])

    for after in (True, False):  # the edit lies after the bigram, or before it
        same = at + 2 if after else size - at
        name = mix((same.astype(np.uint64) << np.uint64(1)) + np.uint64(after))
        whole = mix(name + (part(row, 0 * at, at + 2) if after else part(row, at, 0 * at + size)))
        enough = same >= ENOUGH
        yield np.flatnonzero(enough), whole[enough]
        for short in (size, size - 1):
            each = np.flatnonzero(~enough & (short >= same))
            r, a, half = row[each], at[each], (short - same[each]) // 2
            near = part(r, 0 * a, a + 2 + half) if after else part(r, a - half, 0 * a + size)
            far = part(r, size - half, 0 * a + size) if after else part(r, 0 * a, half)
            yield each, mix(near + name[each] + np.uint64(2 * short))
            yield each[half > 0], mix(whole[each] + far + np.uint64(2 * short + 1))[half > 0]


def _index(words: DataFrame, counts: np.ndarray, pivots: bool) -> DataFrame:
    """`key, word, n, last`: one row per index key of a word's pivots, or of its prefix."""
    order = np.empty(GRAMS, np.int64)
    order[np.lexsort((np.arange(GRAMS), counts))] = np.arange(GRAMS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in _code_points(batch.column(0)):
                grams = _grams(points)
                prefix, last, two = choose_pivots(order[grams], counts[grams].astype(float))
                row, at = (np.repeat(np.arange(len(two)), 2), two.ravel()) if pivots else np.nonzero(prefix)
                for each, keys in index_keys(points, row, at):
                    taken = row[each]
                    words = batch.select([0, 1]).take(pa.array(rows[taken]))
                    yield pa.record_batch([pa.array(keys.view(np.int64)), *words.columns, pa.array(last[taken])], names=["key", "word", "n", "last"])

    return words.select("word", "n").mapInArrow(run, "key long, word string, n long, last long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (`word, n`) one inserted, deleted or replaced code point apart, each once: `a, a_n, b, b_n`."""
    counts = gram_counts(words)
    own = _index(words, counts, pivots=True).toDF("key", "a", "a_n", "a_last")
    other = _index(words, counts, pivots=False).toDF("key", "b", "b_n", "b_last")
    met = own.join(other, "key").where("a_last <= b_last and a != b and levenshtein(a, b, 1) = 1")
    first = F.col("a") < F.col("b")
    ends = [F.when(first, F.col(x)).otherwise(F.col(y)).alias(x) for x, y in (("a", "b"), ("a_n", "b_n"), ("b", "a"), ("b_n", "a_n"))]
    return met.select(*ends).distinct()


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Per word (`word, n`): `form`, its most frequent near word if that is at least ``times`` as frequent, and `root`, where forms lead.

    Each step to a form multiplies the frequency by ``times``, so the steps
    to a root are few and doubling them reaches it in a handful of joins.
    """
    words = materialise(words.groupBy("word").agg(F.sum("n").alias("n")))
    pairs = near_words(words)
    ends = [F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    best = pairs.select(F.inline(F.array(*ends))).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("frequent", -F.col("best.order") >= times * F.col("n"))
    found = materialise(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("frequent"), F.col("best.near")).alias("form"), F.when(F.col("frequent"), -F.col("best.order")).alias("form_n"))
    )
    steps = materialise(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = materialise(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
