from __future__ import annotations

from ledgermarts.operators.latest import latest_per_group


def test_ties_repeats_and_nulls_stay(spark):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("a", 4, None), (None, 5, None), (None, 6, None), ("b", 7, None), ("b", 8, 0)]
    table = spark.createDataFrame(rows, "part string, n int, day int")
    got = latest_per_group(table, ["part"], "day")
    assert got.columns == table.columns
    assert sorted(r.n for r in got.collect()) == [1, 1, 2, 5, 6, 8]
    assert sorted(r.n for r in latest_per_group(got, ["part"], "day").collect()) == [1, 1, 2, 5, 6, 8]
    assert sorted(r.n for r in latest_per_group(table, [], "day").collect()) == [1, 1, 2]
    assert latest_per_group(table.limit(0), ["part"], "day").count() == 0
