from __future__ import annotations

import random

import pytest

from ledgermarts.llm.components import connected_components
from ledgermarts.llm.near_dedup import near_duplicates
from ledgermarts.llm.storage import RunTables

SCHEMA = "doc_id long, text string, band string, component string"


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        for blank in "\t\n\x0b\x0c\r":
            words = words.replace(blank, " ")
        words = [w for w in words.split(" ") if w]
        k = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def made_up_corpus():
    """Random words; groups of copies with a few words changed, chains of drifting copies, odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows, doc_id = [], 100
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([1, 2, 5, 30, 80]))]
        for _ in range(rng.choice([1, 3, 25])):
            text = list(base)
            for _ in range(rng.randint(0, max(0, len(text) // 12))):
                text[rng.randrange(len(text))] = rng.choice(words)
            if group % 3 == 0:
                base = text
            rows.append((doc_id, rng.choice([" ", "\n", "\t "]).join(text), "x", None))
            doc_id += rng.randint(1, 5)
    rows += [(1, None, None, None), (2, "", None, None), (3, " \n\t", None, None), (4, "One", None, None), (5, "one", None, None)]
    rows += [(6, "É a", None, None), (7, "é a", None, None), (8, "a b c", None, None), (9, "long " * 30_000, None, None)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width", [2, 5])
def test_matches_brute_force(spark, width):
    rows = made_up_corpus()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, width, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_and_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "same text here", None, None), (3, "same text here", None, None), (3, "same text here", None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (3, 3, True), (3, 3, True)]


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 300)]
    odd = [(5, 5), (None, 4), (4, None), (12, 11), (11, 12)]
    pairs = spark.createDataFrame(chain + star + odd, "x long, y long")
    got = {r.node: r.component for r in connected_components(pairs, RunTables(spark, "test")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 300)]} | {11: 11, 12: 11}
    assert got == expected
