from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ledgermarts.llm.vector_codes import compress_vectors, exact_products, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label string, code string, vector int"


def plain_codes(rows, entries, rounds):
    """The same codes in plain Python integers."""
    ints = {i: [math.floor(1024 * x) for x in vector] for i, vector, _ in rows}
    width = len(next(iter(ints.values()))) // 4
    cut = {i: [v[p * width : (p + 1) * width] for p in range(4)] for i, v in ints.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(4)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (apart(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for parts in cut.values():
                groups.setdefault(nearest(parts[p], book), []).append(parts[p])
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry for e, entry in enumerate(book)]
    found = {i: [nearest(parts[p], books[p]) for p in range(4)] for i, parts in cut.items()}
    errors = {i: sum(apart(cut[i][p], books[p][e]) for p, e in enumerate(es)) for i, es in found.items()}
    by_label = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{e:02x}" for e in found[i]), errors[i], by_label[label], digest) for i, _, label in rows}


@pytest.mark.parametrize("entries", [256, 7])
def test_equals_plain_integers(spark, entries):
    rng = random.Random(3)
    single = lambda x: float(np.float32(x))
    rows = [(i, [single(rng.gauss(0, 0.2)) for _ in range(8)], rng.choice(["a", "b", None])) for i in rng.sample(range(-50, 2000), 300)]
    rows += [(3000 + i, rows[i][1], None) for i in range(20)]
    bad = [(-99, None, "a"), (-98, [0.1] * 7 + [None], "a"), (-97, [float("nan")] * 8, "a"), (-96, [float("inf")] + [0.0] * 7, None), (-95, [], "a")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + bad], SCHEMA).repartition(5)
    got = {r.vec_id: tuple(r)[1:] for r in compress_vectors(table, entries=entries).collect()}
    assert got == plain_codes(rows, entries, 4)


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(1)
    left, right = rng.integers(-(2**29), 2**29, (40, 9)), rng.integers(-(2**29), 2**29, (30, 9))
    assert (exact_products(left, right) == left @ right.T).all()
    nearest, apart = nearest_entries(left, np.concatenate([right, right]))
    plain = ((left[:, None].astype(object) - right[None].astype(object)) ** 2).sum(axis=2)
    assert nearest.tolist() == plain.argmin(axis=1).tolist()
    assert apart.tolist() == plain.min(axis=1).tolist()


def test_empty_tables_repeated_ids_and_huge_components(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [3e38] * 5, None), (1, [-3e38] * 5, None), (None, [0.5] * 5, "z"), (2, [1.0] * 4, "z"), (1, [3e38] * 5, None)]
    got = compress_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), rounds=1).collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 1, 1]
    assert all(len(r.code) == 8 and r.error == 0 for r in got)
