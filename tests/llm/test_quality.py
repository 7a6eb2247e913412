from __future__ import annotations

import random

from ledgermarts.llm.quality import QualityModel, fit_quality, keep_good, score_quality


def made_up_text(rng, good):
    words = ["the river", "a quiet town", "was built", "near old roads", "and people", "walked home", "in spring", "with bread"]
    if good:
        return " ".join(rng.choice(words) for _ in range(rng.randint(20, 80)))
    return " ".join(rng.choice(["WIN!!", "$$$", "click >>", "#@%", "FREE!!", "zzz"]) + rng.choice("abcxyz") for _ in range(rng.randint(20, 80)))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, i % 4 > 0), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(7000, 1), (3, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    got = {r.doc_id: r for r in score_quality(docs, model).collect()}
    right = [got[i].predicted == int(i % 4 > 0) for i in range(400, 600)]
    assert sum(right) / len(right) > 0.97
    odd = spark.createDataFrame([(None, None, None), (1, "", None), (1, "", None), (2, "the river " * 50_000, None)], docs.schema)
    scored = score_quality(odd, model).collect()
    assert len(scored) == 4 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in scored)


def test_without_labels_nothing_is_judged(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert model is None
    assert [(r.score, r.predicted) for r in score_quality(docs, model).collect()] == [(0.5, 1)]


def test_the_end_of_a_long_text_counts(spark):
    rng = random.Random(2)
    good, bad, other = (rng.randbytes(n).hex() for n in (50_000, 50_000, 1_250_000))
    model = QualityModel(bad.encode(), good.encode(), (0.0, 1.0, 0.0))
    docs = spark.createDataFrame([(1, good + other), (2, other + good), (3, other + bad)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert abs(got[1] - got[2]) < 0.005 and got[2] > 0.54 and got[3] < 0.46


def test_every_script_reaches_a_full_dictionary(spark):
    rng = random.Random(3)
    texts = [("река и тихий город " if i % 4 == 1 else "the river and a quiet town ") * 20 + str(rng.random()) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    model = fit_quality(docs, labels, dictionary_bytes=8192)
    assert len(model.good) <= 8192
    assert model.good.count("город".encode()) > 20 and model.good.count(b"quiet") > 20


def test_keeping_good_documents_leaves_rows_as_they_are(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, made_up_text(rng, i % 4 > 0), "x") for i in range(400)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns
    wanted = {r.doc_id for r in score_quality(docs, model).collect() if r.predicted}
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect() if r.doc_id in wanted} and 250 < len(wanted) < 350
    assert keep_good(docs.limit(0), model).collect() == score_quality(docs.limit(0), model).collect() == []
    assert fit_quality(docs.limit(0), labels) is None and keep_good(docs, None).count() == 400
