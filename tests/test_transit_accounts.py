"""Money that passes through accounts equals a day-by-day account of it."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgermarts import jobs
from ledgermarts.plans import flows

CENT = Decimal("0.01")


def day_by_day(rows, hold_days):
    came, left = (defaultdict(lambda: defaultdict(Decimal)) for _ in range(2))
    for payer, payee, day, value in rows:
        if value is not None and (payer is None or payer != payee):
            left[payer][day] += value
            came[payee][day] += value
    found = {}
    for account in set(came) - {None}:
        waiting, total, passed = [], Decimal(0), Decimal(0)
        for day in sorted(set(came[account]) | set(left[account])):
            income, spent = max(came[account][day], Decimal(0)), max(left[account][day], Decimal(0))
            total += income
            waiting.append([day, income])
            while spent > 0 and waiting:
                used = min(spent, waiting[0][1])
                passed += used if (day - waiting[0][0]).days <= hold_days else 0
                spent -= used
                waiting[0][1] -= used
                if waiting[0][1] == 0:
                    waiting.pop(0)
        if total > 0:
            found[account] = (total.quantize(CENT, ROUND_HALF_UP), passed.quantize(CENT, ROUND_HALF_UP))
    return found


@pytest.mark.parametrize("hold_days", [0, 2, 30])
def test_made_up_accounts(spark, hold_days):
    rng = random.Random(hold_days)
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(25)]
    accounts = [1, 2, 3, 4, None]
    rows = [(rng.choice(accounts), rng.choice(accounts), rng.choice(days), rng.choice([None, Decimal(rng.randint(-300, 3000)) / 1000])) for _ in range(400)]
    table = spark.createDataFrame(rows, "AccountDB bigint, AccountCR bigint, DateOp date, value decimal(31,4)")
    rows = [tuple(r) for r in table.collect()]
    got = {r.AccountID: (r.in_amt, r.passed_amt) for r in flows.transit_accounts(table, hold_days).collect()}
    assert got == day_by_day(rows, hold_days)


def test_odd_tables(spark, odd_dir):
    converted = jobs._converted(spark, odd_dir).select("AccountDB", "AccountCR", "DateOp", "value")
    got = {r.AccountID: (r.in_amt, r.passed_amt) for r in jobs.transit_accounts(spark, odd_dir).collect()}
    assert got and got == day_by_day([tuple(r) for r in converted.collect()], 2)
