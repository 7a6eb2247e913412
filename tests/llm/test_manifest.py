from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgermarts.llm.manifest import dataset_manifest, fold_proof

SCHEMA = "id long, part string, text string, hash string, rank string"
FIELDS = ["id", "part", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def plain_tree(nodes):
    """Root of a list of digests, and for each the digests beside its way up."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            sibling = place ^ 1
            paths[i] += [nodes[sibling]] if sibling < len(nodes) else []
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree(groups[g]) for g in names}
    root, tops = plain_tree([trees[g][0] for g in names])
    return sorted((x, trees[g][0], root, sha(*path, *top)) for g, top in zip(names, tops) for x, path in zip(groups[g], trees[g][1]))


def found(rows, spark, levels):
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = dataset_manifest(table, "part", "id", FIELDS, ["id", "rank"], levels)
    beside = F.sha2(F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    return got.select("leaf", "subroot", "root", beside.alias("beside"), fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()


@pytest.mark.parametrize("levels", [2, 8])
def test_equals_a_plain_tree(spark, levels):
    rng = random.Random(4)
    sizes = {"en": 300, "de": 64, "é": 17, "z": 1, "": 2, None: 5, "ru": 33}
    rows = [(i, part, rng.choice(["a", "", None, "длинный " * 50]), "h", None) for part, n in sizes.items() for i in rng.sample(range(-500, 9000), n)]
    rows += [(None, "en", "x", None, None), (None, "en", "y", None, None), rows[0], rows[0]]
    got = found(rows, spark, levels)
    assert sorted((r.leaf, r.subroot, r.root, r.beside) for r in got) == plain_manifest(rows)
    assert all(r.folded == r.root for r in got)


def test_one_record_and_an_empty_table(spark):
    (only,) = found([(1, None, None, None, None)], spark, 8)
    assert only.leaf == only.subroot == only.root == only.folded == leaf((1, None, None))
    assert found([], spark, 8) == []


def test_a_changed_record_doesnt_lead_to_the_root(spark):
    table = spark.createDataFrame([(i, "en", f"text {i}", None, None) for i in range(20)], SCHEMA)
    got = dataset_manifest(table, "part", "id", FIELDS, ["id"])
    assert got.filter(fold_proof(F.sha2(F.lit("other"), 256), F.col("proof")) == F.col("root")).count() == 0
