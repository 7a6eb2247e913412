from __future__ import annotations

import random
from collections import defaultdict

from ledgermarts.llm.packing import pack, sequence_costs


def test_every_token_lies_in_one_place(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.paretovariate(0.8) * 20), "x") for i in range(4000)]
    rows += [(2**60 + 1, 70_000, "x"), (5, 90, "x"), (5, 90, "x"), (None, 12, "x"), (9001, 0, "x"), (9002, None, "x"), (9003, -4, "x")]
    costs = sequence_costs((256, 1024, 4096))
    got = pack(spark.createDataFrame(rows, "doc_id long, tokens long, bin_id string"), "tokens", costs).collect()
    placed, bins = defaultdict(int), defaultdict(list)
    for r in got:
        placed[r.doc_id] += r.length
        if r.bin_id is None:
            assert r.length == 0 and r.capacity is None and r.offset is None
        else:
            bins[r.bin_id, r.capacity].append((r.offset, r.length))
    expected = defaultdict(int)
    for doc_id, tokens, _ in rows:
        expected[doc_id] += max(0, tokens or 0)
    assert placed == expected
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), parts in bins.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity and capacity == min(c for c in costs if c >= end)
    total = sum(expected.values())
    assert total / sum(c for _, c in bins) > 0.97
    assert len({c for _, c in bins}) > 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, tokens long"), "tokens").count() == 0
