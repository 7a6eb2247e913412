"""Bursts of payments, in batch and from a stream with late files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgermarts import jobs, schemas
from ledgermarts import reference_sql as R
from ledgermarts.plans.bursts import payment_bursts
from ledgermarts.streaming import jobs as S
from tests import compare


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_bursts_equal_reference_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = payment_bursts(jobs.T.operations(spark, tables), jobs.T.rates(spark, tables))
    compare.assert_same(got, compare.duck(tables), R.PAYMENT_BURSTS)


def made_up_postings(spark, minutes):
    start = dt.datetime(2024, 3, 1, 23, 0, tzinfo=dt.timezone.utc)
    rows = [(1, n % 2, dt.date(2024, 3, 1), None, "RUB", None, start + dt.timedelta(minutes=m)) for n, m in enumerate(minutes)]
    return spark.createDataFrame(rows, schemas.OPERATIONS_RECEIVED)


def test_gaps_at_the_limit_and_over_midnight(spark, small_dir):
    rates = jobs.T.rates(spark, small_dir)
    # Exactly 30 minutes still belong; a second more doesn't. Midnight falls into the first burst.
    found = payment_bursts(made_up_postings(spark, [0, 30, 60, 90, 90, 120 + 1 / 60, 140, 150, 150 + 1440 * 2]), rates).collect()
    assert sorted((r.postings, r.payees, r.total_amt) for r in found) == [(3, 2, None), (5, 2, None)]
    assert payment_bursts(made_up_postings(spark, [0]).limit(0), rates).count() == 0


def test_stream_with_a_late_file_equals_batch(spark, odd_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    ops, rates = jobs.T.operations(spark, odd_dir), jobs.T.rates(spark, odd_dir)
    second = F.minute("ReceivedAt") % 2 == 0
    for part in (ops.filter(second), ops.filter(~second)):  # the second file falls between the postings of the first
        part.coalesce(1).write.mode("append").parquet(landing)
        query = S.start_posting_log(spark, landing, out)
        query.awaitTermination()
        assert query.exception() is None
    S.start_posting_log(spark, landing, out).awaitTermination()
    assert compare.spark_rows(S.read_bursts(spark, out, rates)) == compare.spark_rows(payment_bursts(ops, rates))
