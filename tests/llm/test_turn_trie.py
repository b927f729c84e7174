"""Trie nodes and their totals against a trie built in plain Python."""

import random

import pytest

from clickflow.llm import turn_trie


def brute_force(conversations):
    """{(smallest member, depth): (parent, members, children, leaves, saved)} and the ends of each node."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out, ends = {}, {}
    for prefix, members in nodes.items():
        under = [p for p in nodes if p[: len(prefix)] == prefix]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in nodes) for p in under)
        children = sum(len(p) == len(prefix) + 1 for p in under)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in under if p)
        key = (min(members), len(prefix))
        out[key] = (min(nodes[prefix[:-1]]) if prefix else None, len(members), children, leaves, saved)
        for c in members:
            if len(conversations[c]) == len(prefix):
                ends[c] = key
    return out, ends


def found(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    turns = turn_trie.numbered_turns(table)
    nodes, ends = turn_trie.build_trie(turns, table.select("conv_id").where("conv_id is not null").distinct())
    return {(r[0], r[1]): tuple(r[2:]) for r in nodes.collect()}, {r.end_id: (r.conv_id, r.depth) for r in ends.collect()}


def made_up_conversations(seed, n):
    """Made-up chats that branch off earlier ones; some are copies, one is long."""
    r, out = random.Random(seed), {}
    for c in r.sample(range(10**6), n):
        start = out[r.choice(list(out))] if out and r.random() < 0.8 else []
        more = [(r.choice(["user", "assistant"]), r.choice(["", "a", "é", "bb"])) for _ in range(r.choice([0, 1, 2, 5]) if out else 40)]
        out[c] = start[: r.randrange(len(start) + 1)] + more or [("user", "a")]
    return out


@pytest.mark.parametrize(("seed", "stretch", "heavy"), [(1, 4096, 10_000), (2, 3, 20)])
def test_trie_equals_brute_force(spark, monkeypatch, seed, stretch, heavy):
    """The second case splits every longer run and looks most nodes up by a join."""
    monkeypatch.setattr(turn_trie, "STRETCH", stretch)
    monkeypatch.setattr(turn_trie, "HEAVY", heavy)
    chats = made_up_conversations(seed, 150)
    rows = [(c, i, role, text, 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    assert found(spark, rows) == brute_force(chats)


def test_odd_rows(spark):
    assert found(spark, []) == ({}, {})
    rows = [(1, 2, "user", "b", 0), (1, None, None, None, 0), (1, 2, "user", "b", 0), (None, 1, "user", "x", 0), (5, 7, "", "", 0)]
    assert found(spark, rows) == brute_force({1: [("", ""), ("user", "b"), ("user", "b")], 5: [("", "")]})


def test_turnless_conversation(spark):
    turns = spark.createDataFrame([(4, 1, "user", "a")], "conv_id long, place long, role string, text string")
    nodes, ends = turn_trie.build_trie(turns, spark.createDataFrame([(3,), (4,)], "conv_id long"))
    assert sorted(tuple(r) for r in nodes.collect()) == [(3, 0, None, 2, 1, 1, 0), (4, 1, 3, 1, 0, 1, 0)]
    assert sorted(tuple(r) for r in ends.collect()) == [(3, 0, 3), (4, 1, 4)]
