"""Mix documents of several sources to target numbers of words.

Sources sorted by code point (null last) get weights from a repeating list
and share a multiple of all words.  A source's target stops at a multiple of
what it has; the excess goes to the others by weight until none is above.
A document is then emitted floor(rate) times, with rate the target over the
source's words, plus once more with probability equal to the fraction.  The
draw is a hash of the id and a seed, so reruns agree.

Defined cases: a null text has no words; a source without words has target
0 and is not emitted; repeated rows of one id share one draw; other columns
are carried through unread, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    words = F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.array_remove(words, "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """One row per source: its words, target and rate, from rows of (source, size).

    Sources are filled in the order in which they reach their ceiling, so
    one pass of running sums finds the level at which the targets add up.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("position") % len(weights) + 1)
    ranked = ranked.select("source", "source_size", weight.cast("double").alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("ceiling"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    left = total - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = ranked.select("*", total.alias("total"), (F.col("ceiling") * weight_left <= left * F.col("weight")).alias("full"))
    level = (F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("ceiling"))).over(everything), F.lit(0.0))) / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("ceiling")).otherwise(level * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return filled.select("source", "source_size", target.alias("target")).withColumn("rate", rate)


def plan_copies(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 17, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each document as column `doc`, with its size, its source's size and target, and the copies to emit.

    Only one row per source is joined back, so a source with most of the
    documents stays spread over all tasks.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), word_count(text).alias("size"))
    targets = source_targets(docs.select(F.col(source).alias("source"), word_count(text).alias("size")), weights, share, most)
    targets = targets.withColumnRenamed("source", "target_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(f"doc.`{key}`"), F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the documents' own columns, each row as often as planned."""
    planned = plan_copies(docs, **settings).where("copies > 0")
    return planned.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
