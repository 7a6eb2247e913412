"""Jobs that were stopped on the way, files that land in pieces, and stray quotes."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermarts import schemas
from ledgermarts.operators.graph import connected_components, pagerank
from ledgermarts.plans.feeds import FEEDS, append_operation_files
from ledgermarts.sources.delimited import line_faults, parse_lines
from ledgermarts.streaming import jobs as streaming
from ledgermarts.streaming.merge import merge_into_days


def test_arrivals_count_every_file_in_any_order(spark, tmp_path):
    rng, start = random.Random(3), dt.datetime(2024, 3, 1)
    rows = [(1, 2, start.date(), Decimal("1.00"), "USD", None, start + dt.timedelta(hours=rng.randrange(700))) for _ in range(900)]
    rows.sort(key=lambda r: r[-1])
    parts = [rows[i : i + 60] for i in range(0, 900, 60)]
    rng.shuffle(parts)
    landing = str(tmp_path / "landing")
    for part in parts:
        spark.createDataFrame(part, schemas.OPERATIONS_RECEIVED).coalesce(1).write.mode("append").parquet(landing)
    streaming.start_hourly_arrivals(spark, landing, str(tmp_path / "out"), files_per_batch=2).awaitTermination()
    table = spark.read.parquet(str(tmp_path / "out" / "hourly_arrivals"))
    assert table.agg(F.sum("postings")).first()[0] == 900


def test_replayed_batch_publishes_its_completed_stage(spark, tmp_path):
    schema, day = streaming.PAYMENT_AMT, dt.date(2024, 1, 5)
    target, staging = str(tmp_path / "payment_amt"), str(tmp_path / "staging")
    whole = [(1, day, Decimal("5.00")), (2, day, Decimal("7.00"))]
    # The state after a stop: the stage is complete, the day's folder is already gone.
    spark.createDataFrame(whole, schema).write.parquet(f"{staging}/payment_amt-4")
    (tmp_path / "payment_amt").mkdir()
    batch = spark.createDataFrame(whole[1:], schema)
    for batch_id in (4, 5):
        merge_into_days(spark, batch, target, staging, batch_id, ["AccountID", "DateOp"], "DateOp", schema)
        assert spark.read.schema(schema).parquet(target).count() == 2
    assert not (tmp_path / "staging" / "payment_amt-5").exists()


def test_half_written_base_is_written_again(spark, tmp_path):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    ops = spark.createDataFrame([(1, 2, d, Decimal("1.00"), "USD", "x") for d in days], schemas.OPERATIONS)
    staged = tmp_path / "staged"
    ops.limit(1).write.partitionBy("DateOp").parquet(str(staged / "base"))
    (staged / "base" / "_SUCCESS").unlink()
    lines = [("operations_1.csv", 1, "a;b;c;d;e;f"), ("operations_1.csv", 2, "5;6;2024-07-01;2.00;EU;new"), ("operations_2.csv", 1, "only a header")]
    feed = spark.createDataFrame(lines, "feed_file string, line_no int, line string")
    for _ in range(2):
        assert append_operation_files(spark, ops, feed, str(staged)).count() == 4
    assert {r.feed_file for r in spark.read.parquet(str(staged / "ledger")).collect()} == {"operations_1.csv", "operations_2.csv"}


def test_stray_quote_keeps_the_fields_before_it(spark):
    lines = ['1;2;2024-07-01;5.00;USD;pay 3" pipe', '1;2;2024-07-01;5"00;USD;x', '"1;2;2024-07-01;5.00;USD;x', '1;2;2024-07-01;5.00;USD;"a;""b"""', "1;;;;;", "1;2;2024-07-01;5.00;USD;" + "long, " * 20_000]
    feed = spark.createDataFrame([("operations_1", i + 2, line) for i, line in enumerate(lines)], "feed_file string, line_no int, line string")
    spec = FEEDS["operations"]
    got = {r.line_no - 2: tuple(r)[2:] for r in parse_lines(feed, spec.prefix, spec.schema, spec.date_format, spec.sep).collect()}
    day, five = dt.date(2024, 7, 1), Decimal("5.00")
    assert got[0] == (1, 2, day, five, "USD", 'pay 3" pipe')
    assert got[1] == (1, 2, day, None, None, None)
    assert got[2] == (None,) * 6
    assert got[3] == (1, 2, day, five, "USD", 'a;"b"')
    assert got[4] == (1,) + (None,) * 5
    assert got[5][:5] == got[0][:5] and len(got[5][5]) == 120_000
    faults = {r.line_no - 2: r.reason for r in line_faults(feed, spec.prefix, spec.schema, spec.date_format, spec.sep).collect()}
    assert faults == {0: None, 1: "field_count", 2: "field_count", 3: None, 4: None, 5: None}


def test_graph_jobs_say_when_rounds_run_out_and_free_their_tables(spark):
    edges = spark.createDataFrame([(i, i + 1, 1.0) for i in range(12)], "src long, dst long, weight double")
    spark.catalog.clearCache()
    with pytest.raises(RuntimeError):
        connected_components(edges, max_rounds=1)
    with pytest.raises(RuntimeError):
        pagerank(edges, max_rounds=1)
    spark.catalog.clearCache()
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert connected_components(edges).select("component").distinct().count() == 1
    assert pagerank(edges, tol=1e-2).count() == 13
    assert len(set(spark.sparkContext._jsc.getPersistentRDDs()) - before) <= 2  # the two results
