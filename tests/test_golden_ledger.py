"""A hand-made ledger of 13 postings whose three marts are known row by row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgermarts.operators.masks import mask_table

D = dt.date
BS = "\\"


def dec(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def ledger(spark):
    # Clients, accounts, rates and postings below are made up for the test.
    clients = spark.createDataFrame(
        [
            (1, "Alpha", "Ю", "LLC", D(2019, 1, 10)),
            (2, "Beta", "Ф", None, D(2019, 2, 20)),
            (3, "Gamma", "Ю", "JSC", D(2019, 3, 30)),
            (4, "Delta", "Ю", "LLC", D(2019, 4, 5)),
        ],
        "ClientId bigint, ClientName string, Type string, Form string, RegisterDate date",
    )
    accounts = spark.createDataFrame(
        [
            (10, Decimal("40702810000000000010"), 1, D(2019, 6, 1)),
            (11, Decimal("40802810000000000011"), 1, D(2019, 6, 2)),
            (20, Decimal("40817810000000000020"), 2, D(2019, 6, 3)),
            (30, Decimal("40702810000000000030"), 3, D(2019, 6, 4)),
            (40, Decimal("40802810000000000040"), 9, D(2019, 6, 5)),
        ],
        "AccountID bigint, AccountNum decimal(20,0), ClientId bigint, DateOpen date",
    )
    rates = spark.createDataFrame(
        [
            ("RUB", Decimal("1.00"), D(2021, 3, 1)),
            ("USD", Decimal("70.25"), D(2021, 3, 1)),
            ("USD", Decimal("75.50"), D(2021, 3, 3)),
            ("USD", Decimal("99.00"), D(2021, 3, 9)),
        ],
        "Currency string, Rate decimal(15,2), RateDate date",
    )
    rows = [
        (10, 30, D(2021, 3, 1), "100.00", "RUB", "оплата за тягач"),
        (11, 10, D(2021, 3, 1), "2.00", "USD", "зерно"),
        (10, 20, D(2021, 3, 2), "0.01", "USD", None),
        (10, 20, D(2021, 3, 2), "0.01", "USD", "аванс"),
        (30, 10, D(2021, 3, 3), "1.00", "USD", "свинина"),
        (10, 11, D(2021, 3, 3), "10.00", "RUB", "Тягач"),
        (20, 11, D(2021, 3, 1), "5.00", "RUB", "с" + BS + "х продукция"),
        (10, 30, D(2021, 2, 28), "999.00", "RUB", "аванс"),
        (10, 30, D(2021, 3, 1), "999.00", "CHF", "аванс"),
        (11, None, D(2021, 3, 2), "7.00", "RUB", "аванс"),
        (99, 30, D(2021, 3, 3), "3.00", "RUB", "аванс"),
        (40, 11, D(2021, 3, 2), "4.00", "RUB", "ford"),
        (30, 30, D(2021, 3, 3), "6.00", "RUB", "аванс"),
    ]
    ops = spark.createDataFrame(
        [(a, b, d, Decimal(x), c, m) for a, b, d, x, c, m in rows],
        "AccountDB bigint, AccountCR bigint, DateOp date, Amount decimal(15,2), Currency string, Comment string",
    )
    lists = spark.createDataFrame(
        [(1, "%тягач%, %вин%,%vin%"), (2, "%зерно%,%свин%, %с" + BS + BS + "х%прод%")],
        "list_num int, list_text string",
    )
    return ops, rates, accounts, clients, mask_table(lists)


def test_mart_scans_postings_once(spark, odd_dir):
    from ledgermarts import jobs

    plan = jobs.corporate_payments(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "operations.parquet" in line]
    assert len(scans) == 1
    assert "PushedFilters: [IsNotNull(Currency)]" in scans[0]
    assert "ReceivedAt" not in scans[0]
