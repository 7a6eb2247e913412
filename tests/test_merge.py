"""Merging updates into a table stored by day."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from ledgermarts import schemas
from ledgermarts.streaming.jobs import PAYMENT_AMT, start_hourly_arrivals, start_payment_amt
from ledgermarts.streaming.merge import add_to_days, merge_into_days


def test_a_merge_writes_each_day_into_one_file(spark, tmp_path):
    # Made-up sums of 40 accounts on 5 days, spread over 8 tasks that each hold rows of every day.
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 5).cast("int"))
    sums = spark.range(200).select((F.col("id") / 5).cast("bigint").alias("AccountID"), day.alias("DateOp"), F.lit(1).cast("decimal(16,2)").alias("PmtAmt"))
    target = tmp_path / "payment_amt"
    for batch, amount in enumerate((1, 2)):
        rows = sums.withColumn("PmtAmt", F.lit(amount).cast("decimal(16,2)")).repartition(8)
        merge_into_days(spark, rows, str(target), str(tmp_path / "staging"), batch, ["AccountID", "DateOp"], "DateOp", PAYMENT_AMT)
        assert [len(list(Path(folder).glob("*.parquet"))) for folder in target.glob("DateOp=*")] == [1] * 5
    stored = spark.read.schema(PAYMENT_AMT).parquet(str(target))
    assert stored.agg(F.count("*"), F.sum("PmtAmt")).first()[:] == (200, 400)


def test_a_batch_that_runs_again_adds_its_sums_once(spark, tmp_path):
    def total(sums):
        return sums.groupBy("AccountID", "DateOp").agg(F.sum("raw").cast("decimal(16,2)").alias("PmtAmt"))

    first, late = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    batches = [[(1, first, 10), (None, first, 5)], [(1, first, 1), (2, late, 7)], [(1, first, 1), (2, late, 7)]]
    for batch_id, rows in zip((0, 1, 1), batches):
        added = spark.createDataFrame(rows, "AccountID long, DateOp date, raw long")
        add_to_days(spark, added, str(tmp_path / "sums"), str(tmp_path / "payment_amt"), batch_id, "DateOp", total)
    got = spark.read.schema(PAYMENT_AMT).parquet(str(tmp_path / "payment_amt")).select(*PAYMENT_AMT.names).collect()
    assert {tuple(r) for r in got} == {(1, first, 11), (None, first, 5), (2, late, 7)} and len(got) == 3


def test_running_sums_are_kept_in_storage(spark, tmp_path):
    day = dt.datetime(2024, 1, 1, 12)
    row = (1, 2, day.date(), Decimal("5.00"), "USD", "made up", day)
    spark.createDataFrame([row], schemas.OPERATIONS_RECEIVED).write.parquet(str(tmp_path / "landing"))
    rates = spark.createDataFrame([("USD", Decimal("2"), day.date())], "Currency string, Rate decimal(16,2), RateDate date").select(*schemas.RATES.names)
    queries = [start_payment_amt(spark, str(tmp_path / "landing"), rates, str(tmp_path)), start_hourly_arrivals(spark, str(tmp_path / "landing"), str(tmp_path))]
    for query in queries:
        query.awaitTermination()
        assert query.exception() is None and query.lastProgress["stateOperators"] == []
    assert [tuple(r) for r in spark.read.schema(PAYMENT_AMT).parquet(str(tmp_path / "payment_amt")).select(*PAYMENT_AMT.names).collect()] == [(1, day.date(), Decimal("10.00"))]
