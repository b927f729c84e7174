"""The language model against counts and probabilities worked out in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from clickflow.llm import ngram_model
from clickflow.llm.shared_files import local_path

TEXTS = ["The cat sat. The cat ran.", "a cat\tsat on the mat", None, "", "the the the dog", "a cat\tsat on the mat", "on a mat the dog sat\n\nquite  still", "é ü é x y z one two three four"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


def plain_model(texts):
    triples = Counter()
    for t in texts:
        w = ["<s>", "<s>", *words(t)]
        triples.update(zip(w, w[1:], w[2:], strict=False))
    pairs = Counter((v, w) for _, v, w in triples)

    def discounts(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        if not all(n):
            return [0, 0.5, 0.5, 0.5]
        y = n[0] / (n[0] + 2 * n[1])
        d = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return [0, *(min(max(x, 0.05), k - 0.05) for k, x in enumerate(d, 1))]

    before = Counter(w for _, w in pairs)
    after = defaultdict(list)
    for (v, _), c in pairs.items():
        after[v].append(c)
    after_two = defaultdict(list)
    for (u, v, _), c in triples.items():
        after_two[u, v].append(c)
    d3, d2, d1 = discounts(triples.values()), discounts(pairs.values()), discounts(before.values())
    uniform = sum(d1[min(n, 3)] for n in before.values()) / len(pairs) / (len(before) + 1)

    def p2(v, w):
        low = (before[w] - d1[min(before[w], 3)]) / len(pairs) + uniform
        if v not in after:
            return low
        total, c = sum(after[v]), pairs[v, w]
        return (c - d2[min(c, 3)]) / total + sum(d2[min(x, 3)] for x in after[v]) / total * low

    def p(u, v, w):
        if (u, v) not in after_two:
            return p2(v, w)
        seen, c = after_two[u, v], triples[u, v, w]
        return (c - d3[min(c, 3)] + sum(d3[min(x, 3)] for x in seen) * p2(v, w)) / sum(seen)

    return p, set(before)


def test_scores_equal_plain_model(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, "unseen words the cat", "zzz"])], "doc_id long, text string, score string")
    model = ngram_model.train(docs.where("doc_id < 8"))
    p, known = plain_model(TEXTS)
    for context in (("on", "the"), ("<s>", "<s>"), ("<s>", "the"), ("the", "cat"), ("unseen", "the"), ("never", "seen")):
        assert sum(p(*context, w) for w in [*known, "unknown"]) == pytest.approx(1)
    tokens = [w for t in TEXTS for w in words(t)]
    count = Counter(tokens)
    assert (model.tokens, model.n_words) == (len(tokens), len(count))
    rows = {r.doc_id: r for r in ngram_model.score(docs, model).collect()}
    assert len(rows) == 10
    for r in docs.collect():
        w = words(r.text)
        got = rows[r.doc_id]
        assert (got.n_tokens, got.n_known) == (len(w), sum(x in known for x in w))
        assert got.score == pytest.approx(sum(math.log10(p(*x)) for x in zip(["<s>", "<s>", *w], ["<s>", *w], w, strict=False)))
        assert got.base_score == pytest.approx(sum(math.log10((count[x] + 1) / (len(tokens) + len(count) + 1)) for x in w))


def test_counts_beyond_a_byte_and_many_followers(spark):
    """Made-up texts: one pair of words is followed by twenty different ones, one of these 300 times."""
    texts = [*TEXTS, *["the cat sat"] * 300, *[f"the cat w{i} on the mat" for i in range(20)]]
    model = ngram_model.train(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    p, _ = plain_model(texts)
    asked = ["the cat sat", "the cat w7 on the mat", "the cat zzz", "a cat sat on"]
    rows = {r.doc_id: r.score for r in ngram_model.score(spark.createDataFrame(enumerate(asked), "doc_id long, text string"), model).collect()}
    for i, text in enumerate(asked):
        w = words(text)
        assert rows[i] == pytest.approx(sum(math.log10(p(*x)) for x in zip(["<s>", "<s>", *w], ["<s>", *w], w, strict=False)))


def test_stored_model_takes_few_bytes(spark):
    """Made-up texts of random words, so that nearly all triples of words differ."""
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randrange(3000)}" for _ in range(40)) for _ in range(4000)]
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    stored = sum(f.stat().st_size for f in Path(local_path(model.folder)).iterdir())
    assert stored < 18 * model.tokens


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_model.score(none, ngram_model.train(none)).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ngram_model.score(one, ngram_model.train(none)).first().score == 0


def test_model_beats_unigrams_on_unseen_texts(spark, folders):
    from clickflow.llm.queries import language_model_scores

    scores = language_model_scores(spark, folders["medium"]).where("held_out").groupBy().sum("score", "base_score").first()
    assert scores[0] > scores[1]
