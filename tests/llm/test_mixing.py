from __future__ import annotations

from collections import Counter

from ledgermarts.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, copy string, key string, place int"


def rows():
    sizes = {"big": 6000, "mid": 1500, "small": 150, None: 300}
    out, doc_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            out.append((doc_id, "t" * 19, source, "c", None, 1))
            doc_id += 1
    return out


def test_shares_follow_the_weights(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    weights = {"big": 3, "mid": 3, "small": 3, None: 1}
    got = mix_sources(docs, weights, seed=4)
    assert got.columns == docs.columns
    taken = got.collect()
    share = {k: n / len(taken) for k, n in Counter(r.source for r in taken).items()}
    assert abs(len(taken) - 7950) < 400
    assert all(abs(share[k] - w / 10) < 0.03 for k, w in weights.items())
    copies = Counter(r.doc_id for r in taken if r.source == "mid")
    mean = 0.3 * 7950 / 1500
    none = 1 - len(copies) / 1500
    assert abs(none - 2.718281828**-mean) < 0.05
    ids = [r.doc_id for r in taken]
    assert ids != sorted(ids) and len({r.source for r in taken[:200]}) > 2
    again = mix_sources(docs, weights, seed=4).collect()
    assert Counter(r.doc_id for r in again) == Counter(ids)


def test_large_rates_and_odd_rows(spark):
    odd = [(1, None, "rare", None, None, None), (None, "", None, None, None, None)]
    odd += [(i, "x" * 999, "bulk", None, None, None) for i in range(10, 20)]
    got = mix_sources(spark.createDataFrame(odd, SCHEMA), {"rare": 1, "bulk": 1}, other=0, copy_column="number").collect()
    rare = sorted(r.number for r in got if r.source == "rare")
    assert 4600 < len(rare) < 5400 and rare == list(range(1, len(rare) + 1))
    assert {r.source for r in got} == {"rare", "bulk"}
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
