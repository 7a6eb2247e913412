from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgermarts.llm.covering import CODES, anchors
from ledgermarts.llm.simhash_dedup import links, similar_values, simhash_duplicates

SCHEMA = "doc_id long, text string, value string, component string"


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lower = lower.replace(blank, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values, bits):
    """Smallest key reachable over links between values that differ in few bits; ``values`` maps keys to values."""
    root = {k: k for k in values}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(values)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (values[a] ^ values[b]).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in keys}


def flipped(value, bits, rng):
    for bit in rng.sample(range(64), bits):
        value ^= 1 << bit
    return value


def as_signed(value):
    return value - 2**64 if value >> 63 else value


@pytest.mark.parametrize("codes", [CODES[:1], CODES[:2], CODES])
def test_values_with_four_different_bits_share_an_anchor(codes):
    rng = random.Random(8)
    left = [rng.getrandbits(64) for _ in range(300)]
    right = [flipped(v, rng.randint(0, 4), rng) for v in left]
    around = [{(int(p), int(a)) for p, a in zip(*anchors(np.array(side, np.uint64), codes, 2))} for side in (left, right)]
    assert {p for p, _ in around[0] & around[1]} == set(range(300))


@pytest.mark.parametrize("codes,block", [(CODES[:2], 20_000), (CODES, 20_000), (CODES[:1], 16)])
def test_links_connect_what_is_similar(spark, codes, block):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(200)} | {0, 2**64 - 1}
    for _ in range(6):  # drifting chains and crowded neighbourhoods
        value = rng.getrandbits(64)
        for _ in range(40):
            values.add(flipped(value, rng.randint(1, 4), rng))
            value = rng.choice([value, flipped(value, 4, rng)])
    table = spark.createDataFrame([(as_signed(v),) for v in values], "value long")
    got = similar_values(table, 4, codes, block).collect()
    linked = [(r.a % 2**64, r.b % 2**64) for r in got]
    assert all((a ^ b).bit_count() <= 4 for a, b in linked)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in linked:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    assert {v: find(v) for v in values} == plain_components({v: v for v in values}, 4)


def test_a_crowded_anchor_gives_few_links():
    values = np.array([a | b << 8 for a in range(64) for b in range(16)], np.int64)
    assert len(links(np.zeros(len(values), np.int64), values, 4)) == len(values) - 1


def test_documents_equal_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(200)] + ["É", "Ж", "A", "a"]
    rows, doc_id = [(2, None), (3, ""), (5, " \n"), (7, "one"), (8, "ONE"), (9, "word " * 40_000)], 20
    for _ in range(15):
        base = [rng.choice(words) for _ in range(rng.choice([2, 4, 40, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            text = list(base)
            text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((doc_id, rng.choice([" ", "\t", " \n"]).join(text)))
            doc_id += rng.randint(1, 9)
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(table).collect()}
    values = {i: plain_fingerprint(text) for i, text in rows}
    components = plain_components(values, 4)
    assert got == {i: (f"{v:016x}", components[i]) for i, v in values.items()}


def test_empty_table_null_and_repeated_ids(spark):
    assert simhash_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "lonely text", None, None), (None, "", None, None), (4, None, None, None), (4, None, None, None)]
    got = simhash_duplicates(spark.createDataFrame(rows, SCHEMA)).groupBy(F.col("component_id")).count().collect()
    assert {r.component_id: r["count"] for r in got} == {None: 1, 4: 3}
