"""MinHash fingerprints and near copies against sets compared in plain Python."""

import random

import numpy as np
import pyarrow as pa
import pytest
from test_near_copies import brute_force, made_up_texts

from clickflow.llm import fingerprints
from clickflow.llm.words import hash_words


def one_signature(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return fingerprints.signatures(*hash_words(data, [0, len(data)]))[0]


def padded(text):
    words = [None] * 4 + text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_likeness_is_near_the_jaccard_similarity():
    r, errors = random.Random(1), []
    for _ in range(200):
        words = [str(r.randrange(10**6)) for _ in range(r.choice([3, 20, 300, 5000]))]
        other = words[: r.randrange(len(words) + 1)] + [str(r.randrange(10**6)) for _ in range(r.randrange(len(words)))]
        a, b = " ".join(words), " ".join(other)
        true = len(padded(a) & padded(b)) / len(padded(a) | padded(b))
        errors.append((one_signature(a) == one_signature(b)).mean() - true)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.045 and np.abs(errors).max() < 0.2


def test_signatures_of_many_texts_equal_single_ones(monkeypatch):
    texts = [t or "" for _, t in made_up_texts(4, 60)]
    alone = [one_signature(t) for t in texts]
    monkeypatch.setattr(fingerprints, "TOGETHER", 7)
    assert all((a == b).all() for a, b in zip(alone, fingerprints._signatures(pa.array(texts)), strict=True))


def test_near_copies_equal_all_pairs(spark):
    rows = made_up_texts(7, 500)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in fingerprints.near_copies(docs).collect()}
    assert got == brute_force(rows, 5, 80)


@pytest.mark.parametrize("rows", [[], [(1, None, "", 2), (None, "One two", "one TWO", None), (1, "a b", "c d e f g h", 0)]])
def test_odd_rows(spark, rows):
    """Empty tables, nulls, repeated ids, and columns whose names the operator uses itself."""
    docs = spark.createDataFrame(rows, "id int, text string, other string, bands int")
    marked = fingerprints.add_fingerprints(docs, {"x": "text", "y": "other"})
    assert marked.columns == ["id", "bands", "x", "y"]
    found = marked.select("id", "bands", fingerprints.likeness("x", "y").alias("near")).collect()
    assert [tuple(r) for r in found] == [(i, b, 0.0 if b == 0 else 1.0) for i, _, _, b in rows]
    assert fingerprints.near_copies(docs, key="id").count() == len(rows)


def test_one_very_long_text(spark):
    text = " ".join(map(str, range(400_000)))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, text[: len(text) // 2])], "doc_id long, text string")
    assert sorted(tuple(r) for r in fingerprints.near_copies(docs).select("doc_id", "component_id").collect()) == [(1, 1), (2, 1), (3, 3)]
