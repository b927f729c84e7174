"""Recall and scores of the graph search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import vector_graph


def exact(rows, k):
    """Best ids of each query among usable vectors, worked out from all products."""
    good = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q in good:
        if q % 20 == 0:
            order = sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
            out[q] = [(i, -s) for s, i in order[:k]]
    return out


def test_recall_and_scores(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + r.normal(size=16) * 0.7).astype(np.float32).tolist()) for i in range(6000)]
    rows += [(i, rows[40][1]) for i in range(6000, 6100)]  # one vector many times
    rows += [(7000, None), (7020, [0.0] * 16), (7040, [float("nan")] * 16), (7060, [None] + [1.0] * 15), (7080, [float("inf")] * 16), (7100, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")
    want = exact(rows[:6100], 20)
    got = {}
    for x in vector_graph.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    assert set(got) == set(want)
    assert all(len(v) == 20 for v in got.values())
    assert got[40] == [(i, pytest.approx(s)) for i, s in want[40]]
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)


def test_few_rows_and_two_dimensions(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0]), (20, [1.0, 2.0, 3.0])]
    got = vector_graph.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -1.0)]
    assert vector_graph.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
