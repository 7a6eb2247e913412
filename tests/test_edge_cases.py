"""Small hand-built cases for the payments mart's edge rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermarts.operators.masks import mask_table

DAY = dt.date(2024, 3, 1)
OPS = "AccountDB bigint, AccountCR bigint, DateOp date, Amount decimal(15,2), Currency string, Comment string"


@pytest.fixture(scope="module")
def registers(spark):
    # Accounts, clients and every posting in this module are made up for the test.
    accounts = spark.createDataFrame(
        [(1, Decimal("40702810000000000001"), 10, DAY), (2, Decimal("40817810000000000002"), 20, DAY)],
        "AccountID bigint, AccountNum decimal(20,0), ClientId bigint, DateOpen date",
    )
    clients = spark.createDataFrame(
        [(10, "A", "Ю", None, DAY), (20, "B", "Ф", None, DAY)],
        "ClientId bigint, ClientName string, Type string, Form string, RegisterDate date",
    )
    return accounts, clients


def _masks(spark, list1="%trk%", list2="%food%,%fo%"):
    return mask_table(spark.createDataFrame([(1, list1), (2, list2)], "list_num int, list_text string"))


def _rates(spark, rows):
    return spark.createDataFrame(rows, "Currency string, Rate decimal(15,2), RateDate date")


def test_all_ties_mode_counts_each_tied_quote(spark):
    from ledgermarts.operators.measures import converted_amounts
    from ledgermarts.operators.rates import asof_rate_join

    rates = _rates(spark, [("USD", Decimal("2.00"), DAY), ("USD", Decimal("3.00"), DAY)])
    ops = spark.createDataFrame([(1, 2, DAY, Decimal("10.00"), "USD", "x")], OPS)
    assert asof_rate_join(ops, rates).count() == 1
    every = asof_rate_join(ops, rates, ties="all")
    assert every.count() == 2
    assert [r.AmtInNatRate for r in converted_amounts(every).collect()] == [Decimal("60.0000")]


def test_stray_quote_date_keeps_the_calendar_small(spark, monkeypatch):
    from ledgermarts.operators import rates as R

    monkeypatch.setattr(R, "CALENDAR_BROADCAST_ROWS", 50)
    rates = _rates(
        spark,
        [("USD", Decimal("2.00"), dt.date(2024, 1, 1)), ("EU", Decimal("3.00"), dt.date(2024, 2, 1)),
         ("EU", Decimal("4.00"), dt.date(2999, 1, 1))],
    )
    ops = spark.createDataFrame(
        [(1, 2, dt.date(2024, 2, 10), Decimal("1.00"), "USD", "x"), (1, 2, dt.date(2024, 2, 12), Decimal("1.00"), "EU", "x"),
         (1, 2, dt.date(2023, 12, 31), Decimal("1.00"), "EU", "x")],
        OPS,
    )
    got = sorted((r.Currency, r.DateOp, r.Rate, r.RateDate) for r in R.asof_rate_join(ops, rates).collect())
    assert got == [
        ("EU", dt.date(2024, 2, 12), Decimal("3.00"), dt.date(2024, 2, 1)),
        ("USD", dt.date(2024, 2, 10), Decimal("2.00"), dt.date(2024, 1, 1)),
    ]
    assert R.rate_summary(rates)[1] > 300_000
    assert R.clamped_calendar_rows(rates, dt.date(2023, 12, 31), dt.date(2024, 2, 12)) == 43 + 12
    assert R.rate_summary(rates.limit(0)) == (None, 0)


def test_clamped_calendar_serves_postings_after_the_last_quote(spark, monkeypatch):
    from ledgermarts.operators import rates as R

    monkeypatch.setattr(R, "CALENDAR_BROADCAST_ROWS", 5)
    rates = _rates(spark, [("USD", Decimal("2.00"), dt.date(2020, 1, 1)), ("USD", Decimal("3.00"), dt.date(2021, 1, 1))])
    ops = spark.createDataFrame([(1, 2, dt.date(2024, 5, 5), Decimal("1.00"), "USD", "x")], OPS)
    got = [(r.Rate, r.RateDate) for r in R.asof_rate_join(ops, rates).collect()]
    assert got == [(Decimal("3.00"), dt.date(2021, 1, 1))]


def test_ranges_of_a_long_quote_history_give_the_same_rates(spark, odd_dir, monkeypatch):
    from ledgermarts import jobs
    from ledgermarts.operators import rates as R
    from tests import compare

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    calendar = jobs.asof_rate_join(spark, odd_dir)
    monkeypatch.setattr(R, "CALENDAR_BROADCAST_ROWS", 10)
    ranges = jobs.asof_rate_join(spark, odd_dir)
    assert "quotes" in plan(ranges) and "quotes" not in plan(calendar)
    assert compare.spark_rows(ranges) == compare.spark_rows(calendar)
    # A currency's postings go to many tasks, not to one a range.
    monkeypatch.setattr(R, "RANGE_DAYS", 10_000)
    long_ranges = R.quote_ranges(jobs.T.rates(spark, odd_dir), dt.date(2024, 7, 1))
    assert long_ranges.groupBy("Currency").count().agg(F.max("count")).first()[0] <= 2
    assert compare.spark_rows(jobs.asof_rate_join(spark, odd_dir)) == compare.spark_rows(calendar)
