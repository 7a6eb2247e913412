from __future__ import annotations

import random

import numpy as np

from ledgermarts.llm import likelihood as lm


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.3, sum(int(np.prod(s)) for s in lm._SHAPES))
    context, target = [rng.integers(0, lm.CLASSES, 40) for _ in range(4)], rng.integers(0, lm.CLASSES, 40)
    loss = lambda w: -lm._forward(w, context)[1][np.arange(40), target].mean()
    slope = lm._gradient(weights, context, target)
    for place in [*np.argsort(-np.abs(slope))[:20], -1, -70, -1200]:
        step = np.zeros_like(weights)
        step[place] = 1e-5
        assert abs((loss(weights + step) - loss(weights - step)) / 2e-5 - slope[place]) < 1e-6


def test_slices_do_not_change_scores(spark, monkeypatch):
    text, known = "abcabdabe" * 40, np.array([97, 98, 99])
    whole = [c[p + k].tolist() for c, p, _ in lm._gathered([text], known) for k in range(-2, 3)]
    monkeypatch.setattr(lm, "_SLICE", 50)
    parts = list(lm._gathered([text], known))
    assert len(parts) > 3 and [sum((c[p + k].tolist() for c, p, _ in parts), []) for k in range(-2, 3)] == whole


def test_held_out_text_scores_above_shuffled_text(spark):
    rng = random.Random(8)
    words = ["the", "river", "town", "quiet", "bread", "walked", "home", "spring", "people"]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(400)]
    model = lm.fit_characters(spark.createDataFrame([(t, 0) for t in texts[:300]], "text string, n long"))
    rows = [(i, t) for i, t in enumerate(texts[300:])] + [(1000 + i, "".join(rng.sample(t, len(t)))) for i, t in enumerate(texts[300:])]
    rows += [(5000, None), (5001, ""), (None, "the river"), (5002, "the town " * 100_000)]
    got = {r.doc_id: r for r in lm.score_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert len(got) == len(rows)
    assert all(got[i].per_token > got[1000 + i].per_token + 1 for i in range(100))
    assert got[3].n_tokens == len(texts[303]) and got[5002].n_tokens == 900_000
    assert (got[5000].n_tokens, got[5001].log_likelihood, got[5001].per_token) == (0, 0, None)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_likelihood(empty, lm.fit_characters(empty)).count() == 0


def test_random_rare_characters_score_below_frequent_ones(spark):
    rng = random.Random(5)
    frequent = ["".join(rng.choices("aeilnorst ", k=300)) for _ in range(300)]  # made up: random letters
    rare = ["".join(chr(rng.randrange(0x4E00, 0x9E00)) for _ in range(300)) for _ in range(60)]  # made up: random characters
    docs = spark.createDataFrame(list(enumerate(frequent + rare)), "doc_id long, text string")
    got = {r.doc_id: r.per_token for r in lm.score_likelihood(docs, lm.fit_characters(docs)).collect()}
    assert min(got[i] for i in range(300)) > max(got[i] for i in range(300, 360))
