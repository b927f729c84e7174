"""Frequent page paths against all paths of every session counted in plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from fixtures import actions

from clickflow.operators.paths import frequent_page_paths
from clickflow.sources.tables import ShopTables


def brute_force(rows, min_percent):
    """``rows``: session, time in order, page."""
    pages = defaultdict(list)
    for session, time, page in sorted(rows):
        pages[session].append(page)
    found = Counter()
    for p in pages.values():
        found.update({tuple(p[i:j]) for i in range(len(p)) for j in range(i + 2, len(p) + 1)})
    return {("_".join(map(str, p)), len(p), n) for p, n in found.items() if 100 * n >= min_percent * len(pages)}


def compare(spark, sessions, min_percent):
    rows = [(s, f"2019-08-05 {t // 3600}:{t // 60 % 60:02d}:{t % 60:02d}", page) for s, pages in sessions.items() for t, page in enumerate(pages)]
    expected = brute_force([(s, t, p) for s, pages in sessions.items() for t, p in enumerate(pages)], min_percent)
    random.Random(0).shuffle(rows)
    found = [tuple(r) for r in frequent_page_paths(actions(spark, [(s, 1, t, p) for s, t, p in rows]), min_percent).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_reloads_and_one_very_long_session(spark):
    """Made-up visits along a shared path of 23 pages, with reloads and detours, and one session of 500 actions."""
    r = random.Random(3)
    shared = [r.randrange(9) for _ in range(23)]
    sessions = {f"s{k:02d}": [p for p in shared[r.randrange(9) :] for _ in range(r.choice([1] * 9 + [2]))] for k in range(40)}
    compare(spark, sessions | {"long": [r.randrange(3) for _ in range(500)], "one": [4]}, 5)


def test_exactly_reaching_the_share_is_enough(spark):
    compare(spark, {"a": [1, 2, 3], "b": [1, 2], "c": [3], "d": [2, 3]}, 50)
    assert frequent_page_paths(actions(spark, []), 1).collect() == []


@pytest.mark.parametrize("size", ["small", "odd"])
def test_given_log(spark, folders, size):
    raw = ShopTables(spark, folders[size]).actions
    from clickflow.operators.ingest import counted_actions

    rows = [(r.session_id, (r.action_time, r.page_id), r.page_id) for r in counted_actions(raw).collect()]
    assert {tuple(r) for r in frequent_page_paths(raw).collect()} == brute_force(rows, 1)
