"""Graph passes against plain-Python versions, and the comment classifier's held-out quality."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgermarts import jobs
from ledgermarts.operators import graph
from ledgermarts.operators.masks import mask_table


def _pairs(spark, odd_dir):
    rows = (
        jobs.T.operations(spark, odd_dir)
        .filter(F.col("AccountDB").isNotNull() & F.col("AccountCR").isNotNull())
        .select("AccountDB", "AccountCR")
        .collect()
    )
    return [(r[0], r[1]) for r in rows]


def test_components_match_union_find(spark, odd_dir):
    pairs = _pairs(spark, odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {node: min(group) for group in members.values() for node in group}
    got = {r.AccountID: r.component for r in jobs.payment_network_components(spark, odd_dir).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # A made-up path 1-2-...-1000 plus a separate pair: labels must reach across the whole path.
    edges = [(i, i + 1) for i in range(1, 1000)] + [(2000, 2001), (7, 7)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    found = graph.connected_components(df)
    got = {r.AccountID: r.component for r in found.collect()}
    assert got == {**{i: 1 for i in range(1, 1001)}, 2000: 2000, 2001: 2000}
    # The plan doesn't remember the rounds before.
    assert len(found._jdf.queryExecution().toString()) < 5000


def test_direct_neighbours_take_one_round(spark):
    df = spark.createDataFrame([(1, 5), (6, 1), (1, 1), (9, 9)], "src bigint, dst bigint")
    got = {r.AccountID: r.component for r in graph.connected_components(df, max_rounds=1).collect()}
    assert got == {1: 1, 5: 1, 6: 1, 9: 9}


def test_pagerank_matches_power_iteration(spark, odd_dir):
    weights = defaultdict(float)
    for a, b in _pairs(spark, odd_dir):
        if a != b:
            weights[(a, b)] += 1.0
    nodes = sorted({x for e in weights for x in e})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[index[a]] += w
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for (a, b), w in weights.items():
            nxt[index[b]] += score[index[a]] * w / out[index[a]]
        dangling = score[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (nxt + dangling / n)
        done = np.abs(nxt - score).sum() < 1e-14
        score = nxt
        if done:
            break
    got = {r.AccountID: r.score for r in jobs.account_flow_rank(spark, odd_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - score[index[k]]) for k in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_rounds_hold_only_accounts_that_pass_money_on(spark, monkeypatch):
    stored, store = [], graph._Rounds.next
    monkeypatch.setattr(graph._Rounds, "next", lambda self, df: stored.append(store(self, df)) or stored[-1])
    links = [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0)] + [(1 + i % 3, 10 + i, 1.0) for i in range(40)]
    got = {r.AccountID: r.score for r in graph.pagerank(spark.createDataFrame(links, "src long, dst long, weight double")).collect()}
    assert stored[-1].count() == 3
    want = dict.fromkeys(got, 1 / 43)
    for _ in range(200):
        out = {p: sum(w for s, _, w in links if s == p) for p in (1, 2, 3)}
        base = 0.15 / 43 + 0.85 * sum(v for k, v in want.items() if k not in out) / 43
        want = {k: base + 0.85 * sum(want[s] * w / out[s] for s, d, w in links if d == k) for k in want}
    assert len(got) == 43 and all(abs(got[k] - want[k]) < 1e-10 for k in want)
