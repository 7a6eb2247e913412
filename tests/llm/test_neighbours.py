from __future__ import annotations

import numpy as np

from ledgermarts.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, k):
    good = {i: np.asarray(v, np.float32).astype(float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in good if i % 20 == 0):
        scored = sorted((-float((v * good[q]).sum()), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 48)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[1000:1400] = vectors[1000]
    rows = [(i, v.astype(np.float32).tolist(), "x") for i, v in enumerate(vectors)]
    expected = brute_force(rows, 20)
    got = answers(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0"))
    assert got.keys() == expected.keys() and all(len(v) == 20 for v in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 20 for q in expected]
    assert np.mean(hits) >= 0.93
    assert [i for i, _ in got[1000]] == list(range(1001, 1021))
    for q in expected:
        true = dict(expected[q])
        assert all(abs(s - true.get(i, s)) < 1e-9 for i, s in got[q])


def test_few_and_odd_vectors(spark):
    odd = [(1, None, None), (2, [], None), (3, [0.0, 0.0], None), (4, [1.0, None], None), (5, [float("nan"), 1.0], None), (None, [1.0, 1.0], None)]
    rows = odd + [(0, [1.0, 0.0], None), (7, [0.5, 0.5], None), (8, [-1.0, 0.0], None), (9, [0.5, 0.1], None), (20, [1.0], None), (40, [float("inf")], None)]
    got = answers(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0"))
    assert {q: [i for i, _ in v] for q, v in got.items()} == {0: [7, 9, 8]}
    assert nearest_neighbours(spark.createDataFrame(odd, SCHEMA), "vec_id % 20 = 0").count() == 0
