"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each document gets fixed base rules (too short, mostly repeated) and four
measured shares: symbols, capitals, repeated lines and repeated phrases.  For
each share the strictest cutoff is taken for which labelled good documents
prove, by an exact binomial test, that the share of good documents above it
is below the allowed risk.  This holds for every stratum (language) on its
own: risk is divided over the rules, the error probability over rules and
strata, and cutoffs are tried from lax to strict up to the first that fails,
so no further correction is needed for their number.  A stratum with too few
labelled documents to prove a cutoff gets none and keeps what the base rules
keep.

Everything is built from Spark's own functions; the text is read once to
measure it and only a few numbers per document go on.

Defined cases: a null or empty text has no words and fails the base rules; a
null stratum is a stratum; labels without a document, or null, do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shares above which a rule may reject, from lax to strict.
CUTOFFS = (0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)
RULES = ("symbols", "capitals", "dup_lines", "repeats")
MIN_WORDS = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _characters(text: Column, some: str) -> Column:
    return F.length(text) - F.length(F.translate(text, some, ""))


def _once(value: Column) -> Column:
    """The same value, but a step that holds it is neither repeated inside later expressions nor moved into filters.

    Spark does not merge steps whose result could depend on the row's place.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document as column `doc`, with its counts and rule shares.

    Phrases are three-word windows; their hashes are sorted within the row,
    so equal ones stand together and no row is exploded or shuffled.
    """
    body = F.coalesce(F.col("doc").getField(text), F.lit(""))
    has_word = lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0
    split = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        _once(F.array_remove(F.split(body, SPACE), "")).alias("words"),
        F.filter(F.split(body, "\n"), has_word).alias("lines"),
        F.length(F.translate(body, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        _characters(body, SYMBOLS).cast("long").alias("n_symbols"),
        _characters(body, CAPITALS).alias("n_capitals"),
    )
    window = lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    windows = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window))
    counts = split.select(
        "doc",
        "word_chars",
        "n_symbols",
        "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _once(F.sort_array(windows)).alias("windows"),
    )
    same = lambda x, k: x["hash"] == F.get("windows", k)["hash"]
    repeated = F.filter("windows", lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    counted = counts.withColumn("n_repeat_words", _once(F.coalesce(covered, F.lit(0)).cast("long")))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return counted.select(
        "doc",
        *MEASURES,
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.array(share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")).alias("shares"),
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Exact probability of k or fewer successes in n trials; 1 where k is above the mean.

    Terms are added as logarithms, so large samples do not underflow.
    """
    odds = F.lit(p / (1 - p))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i * odds)
        return F.struct(term.alias("term"), (F.greatest(a["sum"], term) + F.log1p(F.exp(-F.abs(a["sum"] - term)))).alias("sum"))

    first = n * F.log(F.lit(1 - p))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    tail = F.exp(F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), add, lambda a: a["sum"]))
    return F.when(k > n * F.lit(p), F.lit(1.0)).otherwise(tail)


def choose_cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum, null where none is proven, from rows of (stratum, good, shares).

    With probability 1 - ``error``, every stratum loses at most ``risk`` of
    its good documents to all rules together.
    """
    strict = F.array(*map(F.lit, CUTOFFS))
    rule = labelled.where("good").select("stratum", F.posexplode("shares").alias("rule", "value"))
    above = [F.count(F.when(F.col("value") > c, 1)) for c in CUTOFFS]
    counts = rule.groupBy("stratum", "rule").agg(F.count("*").alias("n"), F.array(*above).alias("lost"))
    strata = F.size(F.collect_set(F.struct("stratum")).over(Window.partitionBy()))
    tried = counts.withColumn("strata", strata).select("stratum", "rule", "strata", "n", F.posexplode("lost").alias("step", "lost"))
    tail = binomial_tail(F.col("lost"), F.col("n"), risk / len(RULES))
    failed = tried.withColumn("failed", tail > F.lit(error / len(RULES)) / F.col("strata"))
    steps = failed.groupBy("stratum", "rule").agg(F.coalesce(F.min(F.when(F.col("failed"), F.col("step"))), F.lit(len(CUTOFFS))).alias("proven"))
    cutoff = F.when(F.col("proven") > 0, F.get(strict, F.col("proven") - 1))
    chosen = F.sort_array(F.collect_list(F.struct("rule", cutoff.alias("cutoff"))))  # one entry per rule
    return steps.groupBy("stratum").agg(F.transform(chosen, lambda x: x["cutoff"]).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add `kept`: the base rules hold and no share is above its stratum's cutoff."""
    cutoffs = cutoffs.select(F.col("stratum").alias("judged_stratum"), "cutoffs")
    joined = measured.join(cutoffs, F.col("doc").getField(stratum).eqNullSafe(F.col("judged_stratum")), "left")
    above = F.exists(F.arrays_zip("shares", "cutoffs"), lambda x: F.coalesce(x["shares"] > x["cutoffs"], F.lit(False)))
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(above, F.lit(False))).drop("judged_stratum", "cutoffs")


def calibrate(measured: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id", **levels: float) -> DataFrame:
    """Cutoffs from the labelled documents that the base rules keep; ``labels`` has the key and `quality`."""
    docs = measured.where("not base_failed").select(F.col("doc").getField(key).alias("key"), F.col("doc").getField(stratum).alias("stratum"), "shares")
    labels = labels.select(F.col(key).alias("key"), (F.col("quality") == 1).alias("good"))
    return choose_cutoffs(docs.join(labels, "key"), **levels)
