"""Text counts against plain Python, the binomial test against exact sums, and the guarantee."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.llm import quality_rules

TEXTS = ["a b c a b c a b c d", "x\ny\nx\n \n \nx", None, "", "one", "# * | <b> &", "a a a a a", "p q r s p q r t\n" * 3, " \t lead and trail \r\n"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts(spark):
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, words string")
    got = {r.doc_id: r for r in quality_rules.measure(docs).select("doc.doc_id", *quality_rules.MEASURES, "base_failed").collect()}
    for i, t in enumerate(TEXTS):
        assert tuple(got[i])[1:6] == plain(t), t
        assert got[i].base_failed


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.1), (1, 100, 0.05), (7, 300, 0.05), (0, 100_000, 0.05)]
    for k, n, p in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9, abs=1e-300)


def test_cutoffs_need_proof(spark):
    rows = [("en", True, [0.0, 0.04, 0.0, 0.0])] * 3000 + [(None, True, [0.0] * 4)] * 20 + [("en", False, [0.9] * 4)] * 50
    got = {r.stratum: r.cutoffs for r in quality_rules.choose_cutoffs(spark.createDataFrame(rows, "stratum string, good boolean, shares array<double>")).collect()}
    assert got == {"en": [0.01, 0.05, 0.01, 0.01], None: [None] * 4}
