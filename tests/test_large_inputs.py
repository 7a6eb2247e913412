"""Large splits are dealt over more tasks before sums are built."""

from __future__ import annotations

from ledgermarts import schemas
from ledgermarts.operators.masks import mask_table
from ledgermarts.operators.measures import enriched_legs
from ledgermarts.sources import tables


def test_no_task_gets_more_rows_than_it_can_sum(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    postings = spark.range(0, 950, 1, 2)
    spread = tables.spread_large_input(postings, postings)
    assert spread.rdd.getNumPartitions() == 10
    assert max(len(rows) for rows in spread.rdd.glom().collect()) <= 100
    assert spread.distinct().count() == 950
    assert tables.spread_large_input(postings.limit(150), postings.limit(150)).count() == 150
