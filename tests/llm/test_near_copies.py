"""Groups of near copies against all pairs compared in plain Python."""

import random
import re

import numpy as np
import pytest

from clickflow.llm import near_copies


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_texts(seed, n):
    """Random texts, with copies that replace a few words, and chains of such copies."""
    r, out = random.Random(seed), []
    while len(out) < n:
        words = [r.choice("abcdefghij") + str(r.randrange(300)) for _ in range(r.choice([2, 3, 5, 9, 30, 80, 200]))]
        out.append(" ".join(words))
        for _ in range(r.choice([0, 0, 1, 3, 12])):
            if r.random() < 0.5:
                words = list(words)
            for _ in range(r.choice([0, 1, 1, 2, 4])):
                words[r.randrange(len(words))] = "new" + str(r.randrange(10**6))
            out.append(" ".join(words).title() if r.random() < 0.3 else " ".join(words))
    r.shuffle(out)
    return [*enumerate(out), (10**6, None), (10**6 + 1, ""), (10**6 + 2, " \n"), (10**6 + 3, "One"), (10**6 + 4, "one")]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rows = made_up_texts(size, 500)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.groups(docs, size, percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_chains_whose_links_only_the_second_round_finds(spark):
    """Made-up chains c-b-a with ids c < a < b: the smallest partner of b is c, so a is in no pair of the first round."""
    rows = []
    for k in range(60):
        words = [f"w{k}x{i}" for i in range(13)]
        rows += [(3 * k + i, " ".join(words[:n])) for i, n in enumerate((11, 13, 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.groups(docs, 3, 90).collect()}
    assert got == brute_force(rows, 3, 90)


def test_deletion_segments_lose_nothing(monkeypatch):
    """With many documents the cost favours deletions; every linked pair must still share an entry."""
    r = random.Random(1)
    import numpy as np

    for _ in range(300):
        n = r.choice([5, 12, 40, 150])
        a = {r.randrange(1 << 64) for _ in range(n)}
        b = set(a)
        while True:
            smaller = set(b)
            smaller.discard(next(iter(b))) if r.random() < 0.5 else smaller.add(r.randrange(1 << 64))
            if 100 * len(a & smaller) < 80 * len(a | smaller):
                break
            b = smaller
        x, y = (near_copies.signatures(np.array(sorted(s), np.uint64), 80, 10**9) for s in (a, b))
        assert len(np.intersect1d(x, y))
    assert near_copies.allocate(100, 151, 80, 10**9)[1] > 0


def test_keep_one_and_empty_table(spark):
    schema = "doc_id long, text string, id int, a string"
    docs = spark.createDataFrame([(3, "a b c d e f", 1, "x"), (1, "A b c d e f", 2, None), (1, "A b c d e f", 2, None), (2, None, 3, "y"), (None, "a b c d e f", 4, "z")], schema)
    assert sorted((r.id for r in near_copies.keep_one(docs).collect())) == [2, 3]
    twice = docs.where("doc_id = 3 or doc_id is null")
    assert [r.id for r in near_copies.keep_one(twice.unionAll(twice)).collect()] == [1]
    assert near_copies.keep_one(docs).columns == docs.columns
    assert near_copies.keep_one(spark.createDataFrame([], schema)).count() == 0


def test_full_sets_are_not_stored(spark, monkeypatch):
    stored, keep = [], near_copies.materialise
    monkeypatch.setattr(near_copies, "materialise", lambda df: stored.append(df.columns) or keep(df))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "u v w x y z")], "id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert [tuple(r) for r in near_copies._verified(pairs, docs, 3, 80).collect()] == [(1, 2)]
    assert all("items" not in columns for columns in stored)


def test_fine_sketches_never_exceed_the_true_distance():
    r = np.random.default_rng(5)
    for n, m, common in ((1, 1, 1), (3, 4, 3), (500, 620, 500), (900, 1100, 880), (4000, 4100, 100)):
        items = np.unique(r.integers(0, 1 << 63, n + m - common, dtype=np.uint64))
        a, b = items[:n], items[n - common :]
        linked = 100 * common >= 80 * (n + m - common)
        assert near_copies.sketches_allow(near_copies.fine_sketch(a), near_copies.fine_sketch(b), 80) == linked
