"""Spelling variants against all pairs of words compared in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from clickflow.llm import spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b)


def brute_force(counts, times=10):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * n else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def found(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(rows).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_all_pairs(spark, seed):
    """Made-up words over few letters, repeats and accents included, with chains of misspellings."""
    r, counts = random.Random(seed), {"a" * 9: 1, "a" * 10: 500, "a" * 11: 3, "abababab": 2, "babababab": 40}
    while len(counts) < 700:
        word = "".join(r.choice("abcdeéÿ") for _ in range(r.choice([9, 10, 12, 30])))
        n = r.choice([1, 5, 3000])
        for _ in range(r.randrange(6) if len(word) > 3 else 0):
            counts[word] = n
            at = r.randrange(len(word))
            word = word[:at] + r.choice(["", "a", "xb", word[at] * 2]) + word[at + 1 :]
            n = max(1, n // r.choice([1, 10, 11]))
    counts = {w: n for w, n in counts.items() if len(w) >= 4}
    assert found(spark, counts) == brute_force(counts)


def test_counts_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 50)
    text = "Señores SEÑORES señores, tiny Abcdefg1abcdefg abcdefgh\n" * 30
    docs = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("abcdefg", 4), ("x" * 200, 5)], "text string, word int")
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == dict(Counter(re.findall("[a-zß-ÿÀ-Þ]{7,}", text.translate({c: c + 32 for c in range(65, 91)}))) + Counter(["abcdefg", "x" * 200]))


def test_odd_words(spark):
    assert found(spark, {}) == {}
    assert found(spark, {"abc": 1, "abcd": 50}) == {"abc": (None, "abc", 1, 0, None), "abcd": (None, "abcd", 50, 0, None)}
    twice = spark.createDataFrame([("abcdefg", 1), ("abcdefg", 2), ("abcdefgh", 30)], "word string, n long")
    assert {(r.word, r.n, r.form) for r in spelling.variants(twice).collect()} == {("abcdefg", 3, "abcdefgh"), ("abcdefgh", 30, None)}


def test_pivots_are_the_cheapest_disjoint_pair():
    r = np.random.default_rng(3)
    order = np.array([r.permutation(9) for _ in range(200)])
    prefix, last, two = spelling.choose_pivots(order, order.astype(float) ** 2)
    for o, p, end, (i, j) in zip(order, prefix, last, two, strict=True):
        assert p.sum() == 3 and end == 2
        at = np.flatnonzero(p)
        assert o[i] ** 2 + o[j] ** 2 == min(o[x] ** 2 + o[y] ** 2 for x in at for y in at if y - x > 1)
