"""Similar names are the pairs that a comparison of each with each finds."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from ledgermarts.operators.names import same_person_candidates, similar_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(name, edits, rng):
    for _ in range(edits):
        at = rng.randint(0, len(name))
        name = rng.choice([name[:at] + "ж" + name[at:], name[:at] + name[at + 1 :], name[:at] + "x" + name[at + 1 :]])
    return name


def made_up_names():
    """Invented names with common parts, short ones, and long ones around the length where the method changes."""
    rng = random.Random(7)
    parts = ["ив", "ан", "ова", "пет", "р", "сид", "ор", "мар", "ия"]
    names = {"", "a", "ab", "abc", "😀б"}
    for length in (3, 8, 24, 38, 40, 41, 42, 43, 90):
        for _ in range(6):
            base = "".join(rng.choice(parts) for _ in range(60))[:length]
            names |= {base} | {edited(base, rng.randint(1, 3), rng) for _ in range(5)}
    return sorted(names)


def test_similar_names_equal_brute_force(spark):
    names = made_up_names()
    want = {}
    for a, b in combinations(names, 2):
        if abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2:
            want[frozenset((a, b))] = distance(a, b)
    table = spark.createDataFrame([(n,) for n in [*names, *names[:3], None]], "name string")
    got = [(frozenset((r.left, r.right)), r.edits) for r in similar_names(table).collect()]
    assert len(got) == len(want) and dict(got) == want


def test_clients_compare_without_case_and_white_space(spark):
    # Made-up register rows.
    rows = [(1, " Анна  Петрова "), (2, "анна петрова"), (3, "Анна\tПетров"), (-4, "Иван Кузнец"), (5, None), (6, " \n"), (7, ""), (2, "анна петрова")]
    register = spark.createDataFrame(rows, "ClientId bigint, ClientName string")
    assert sorted(map(tuple, same_person_candidates(register).collect())) == [(1, 2, 0), (1, 3, 1), (2, 3, 1)]
    assert same_person_candidates(register.limit(0)).collect() == []


def test_the_keys_of_names_are_not_broadcast(spark):
    names = spark.range(50).select(F.concat(F.lit("name "), F.col("id").cast("string")).alias("name"))
    assert "BroadcastHashJoin" not in similar_names(names)._jdf.queryExecution().toString()


def test_clients_are_not_broadcast(spark):
    register = spark.range(50).select(F.col("id").alias("ClientId"), F.concat(F.lit("name "), F.col("id").cast("string")).alias("ClientName"))
    assert "BroadcastHashJoin" not in same_person_candidates(register)._jdf.queryExecution().toString()
