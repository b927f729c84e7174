"""Sketch error bounds, identity groups and chain shares against brute force, model quality."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickflow.operators import approx, categories, identity, keywords, learning, markov, pages, sessions
from clickflow.operators.components import connected_components
from clickflow.sources.tables import ShopTables
from fixtures import actions


def test_distinct_user_estimates_within_bounds(spark, folders):
    raw = ShopTables(spark, folders["medium"]).actions
    est = {r.category_id: r.users_est for r in approx.approx_distinct_users_per_category(raw).collect()}
    events = categories.category_events(raw, extra=["user_id"])
    exact = {
        r.category_id: r.n
        for r in events.groupBy("category_id").agg(F.countDistinct(F.when(F.col("user_id") != -1, F.col("user_id"))).alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) == (n == 0)
        assert abs(est[k] - n) <= 0.05 * n

    daily = approx.approx_daily_active_users(raw).collect()
    exact_daily = {
        r.d: (r.u, r.s)
        for r in raw.groupBy(F.to_date("date").alias("d"))
        .agg(F.countDistinct(F.when(F.col("user_id") != -1, F.col("user_id"))).alias("u"), F.countDistinct("session_id").alias("s"))
        .collect()
    }
    for r in daily:
        u, s = exact_daily[r.date]
        assert abs(r.users_est - u) <= 0.02 * u and abs(r.sessions_est - s) <= 0.02 * s


def test_quantiles_within_rank_error(spark, folders):
    raw = ShopTables(spark, folders["medium"]).actions
    summary = sessions.session_summary(raw)
    values = defaultdict(list)
    for r in summary.select(F.to_date("start_time").alias("d"), "visit_length", "step_length").collect():
        values[r.d].append((r.visit_length, r.step_length))
    for r in sessions.length_quantiles(summary).collect():
        day = np.array(values[r.day])
        n = len(day)
        for col, v in ((0, r.visit_length), (1, r.step_length)):
            share = (day[:, col] <= v).sum() / n
            assert share >= r.quantile - 0.01 - 1.0 / n
            assert (day[:, col] < v).sum() / n <= r.quantile + 0.01 + 1.0 / n


def test_top_keywords_bounds(spark, folders):
    raw = ShopTables(spark, folders["medium"]).actions
    exact = {r.keyword: r.searches for r in keywords.keyword_search_counts(raw).collect()}
    total = sum(exact.values())
    found = {r.keyword: r.searches_est for r in keywords.approx_top_keywords(raw).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in found
        if n < 0.005 * total:
            assert k not in found
    for k, est in found.items():
        assert abs(est - exact[k]) <= 0.001 * total


def test_identity_groups_match_brute_force(spark):
    # Sessions shared by users, made up for the test: 1-2 via a, 2-3 via b, 4 alone, 5-6 via d.
    rows = [("a", 1, "2019-08-02 7:00:00", 1), ("a", 2, "2019-08-02 7:00:01", 1), ("b", 2, "2019-08-02 8:00:00", 1),
            ("b", 3, "2019-08-02 8:00:01", 1), ("c", 4, "2019-08-02 9:00:00", 1), ("c", -1, "2019-08-02 9:00:01", 1),
            ("d", 6, "2019-08-02 9:00:00", 1), ("d", 5, "2019-08-02 9:00:01", 1), ("e", 3, "2019-08-02 9:00:00", 1)]
    got = {r.user_id: (r.group_id, r.size) for r in identity.identity_groups(actions(spark, rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2)}


def test_chain_shares_match_dense_solve(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    counts = pages.page_transition_counts(raw).collect()
    ids = sorted({r.from_page for r in counts} | {r.to_page for r in counts})
    index = {p: i for i, p in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for r in counts:
        m[index[r.from_page], index[r.to_page]] += r.transitions
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out == 0, 1, out)[:, None], 1.0 / n)
    g = 0.15 / n + 0.85 * p
    w, v = np.linalg.eig(g.T)
    pi = np.real(v[:, np.argmin(np.abs(w - 1))])
    pi = pi / pi.sum()
    got = {r.page_id: r.share for r in markov.page_flow_stationary(raw).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for page, i in index.items():
        assert abs(got[page] - pi[i]) <= 1e-6 * pi[i]


def test_chain_with_dead_end_matches_power_iteration(spark):
    moves = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 1, 2), (4, 1, 1), (1, 5, 2)]  # nothing leads on from page 5
    m = np.zeros((5, 5))
    for a, b, n in moves:
        m[a - 1, b - 1] = n
    m[4] = 1
    m /= m.sum(axis=1, keepdims=True)
    share = np.full(5, 0.2)
    for _ in range(300):
        share = 0.03 + 0.85 * share @ m
    got = dict(markov.stationary_shares(spark.createDataFrame(moves, "from_page bigint, to_page bigint, transitions bigint")).collect())
    assert np.allclose([got[p] for p in range(1, 6)], share, rtol=1e-6)


def test_long_chain_of_users_is_one_group(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 800), (800, 900), (700, 700)], "a long, b long"))
    got = dict(connected_components(edges).collect())
    assert got == {i: 0 for i in range(301)} | {800: 800, 900: 800}


def test_purchase_propensity_quality(spark, folders):
    raw = ShopTables(spark, folders["medium"]).actions
    scores = learning.purchase_propensity(raw)
    labels = learning.session_features(raw).select("session_id", "label")
    scored = scores.join(labels, "session_id")
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.70


def test_a_short_log_scores_all_sessions_alike(spark):
    log = actions(spark, [("a", 1, "2019-08-02 7:00:00", 1), ("b", 1, "2019-08-09 7:00:00", 1)])
    assert sorted(map(tuple, learning.purchase_propensity(log).collect())) == [("a", 0.5), ("b", 0.5)]


def test_recommendations_are_unseen(spark, folders):
    raw = ShopTables(spark, folders["small"]).actions
    recs = learning.category_recommendations(raw, k=10)
    seen = learning.category_feedback(raw).select("user_id", "category_id")
    assert recs.join(seen, ["user_id", "category_id"]).count() == 0
    per_user = recs.groupBy("user_id").count().collect()
    assert per_user and all(r["count"] <= 10 for r in per_user)
