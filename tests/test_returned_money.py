"""Money that returns to its payer equals a search through all chains of transfers."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgermarts import jobs
from ledgermarts.plans import returns

CENT = Decimal("0.01")
SCHEMA = "AccountDB bigint, AccountCR bigint, DateOp date, value decimal(31,4)"


def all_chains(rows, max_days, max_transfers):
    sums = defaultdict(Decimal)
    for payer, payee, day, value in rows:
        if None not in (payer, payee, day, value) and payer != payee:
            sums[payer, payee, day] += value
    paid = defaultdict(list)
    for (payer, payee, day), amount in sums.items():
        if amount > 0:
            paid[payer].append((payee, day, amount))
    found = {}

    def follow(start, account, day, carried, length):
        for payee, later, amount in paid[account]:
            if day <= later and (later - start[2]).days <= max_days:
                least = min(carried, amount)
                if payee == start[0]:
                    most, first = found.get(start, (least, later))
                    found[start] = max(most, least), min(first, later)
                if length + 1 < max_transfers:
                    follow(start, payee, later, least, length + 1)

    for payer in list(paid):
        for payee, day, amount in paid[payer]:
            follow((payer, payee, day), payee, day, amount, 1)
    cents = lambda x: x.quantize(CENT, ROUND_HALF_UP)
    return {k: (cents(sums[k]), cents(most), first) for k, (most, first) in found.items()}


def collected(df):
    rows = df.collect()
    found = {(r.AccountDB, r.AccountCR, r.DateOp): (r.sent_amt, r.returned_amt, r.first_return) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("max_days, max_transfers", [(7, 4), (0, 4), (3, 3), (10, 2)])
def test_made_up_network(spark, max_days, max_transfers):
    rng = random.Random(max_days)
    days = [dt.date(1969, 12, 20) + dt.timedelta(n) for n in range(40)]
    account = lambda: rng.choice([None, 1, 1, 1, *range(2, 25)])
    rows = [(account(), account(), rng.choice([None, *days]), rng.choice([None, Decimal(rng.randint(-2000, 90000)) / 10000])) for _ in range(450)]
    rows += rows[:20]
    got = collected(returns.returned_money(spark.createDataFrame(rows, SCHEMA), max_days, max_transfers))
    assert got == all_chains(rows, max_days, max_transfers)
    assert got or max_days == 0


def test_a_hot_account_does_not_multiply_paths(spark):
    """A thousand payers and a thousand payees of one account, one of which pays back."""
    day = dt.date(2024, 5, 1)
    rows = [(n, 0, day, Decimal(5)) for n in range(1, 1001)] + [(0, n, day, Decimal(7)) for n in range(2001, 3001)]
    rows += [(n, n + 5000, day, Decimal(1)) for n in range(2001, 3001)] + [(n + 5000, n, day, Decimal(1)) for n in range(1, 1001)]
    rows += [(2001, 1, day, Decimal(3))]
    table = spark.createDataFrame(rows, SCHEMA)
    ranked = returns._ranked(returns.daily_transfers(table), 7)
    assert all(returns._paths(ranked, away, 7).count() < 20_000 for away in (True, False))
    got = collected(returns.returned_money(table))
    assert got == {edge: (sent, Decimal(3), day) for edge, sent in [((1, 0, day), 5), ((0, 2001, day), 7), ((2001, 1, day), 3)]}


def test_no_transfers_and_bad_length(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert returns.returned_money(empty).count() == 0
    with pytest.raises(ValueError):
        returns.returned_money(empty, max_transfers=5)


def test_odd_tables(spark, odd_dir):
    converted = jobs._converted(spark, odd_dir).select("AccountDB", "AccountCR", "DateOp", "value")
    assert collected(jobs.returned_money(spark, odd_dir)) == all_chains([tuple(r) for r in converted.collect()], 7, 4)


def test_postings_are_summed_once_for_all_paths(spark):
    # Made-up money that goes to another account and comes back the next day.
    rows = [(1, 2, dt.date(2024, 1, 1), Decimal(5)), (2, 1, dt.date(2024, 1, 2), Decimal(3))]
    found = returns.returned_money(spark.createDataFrame(rows, SCHEMA))
    assert found.inputFiles() and all("/ranked/" in path for path in found.inputFiles())
    assert collected(found) == {(1, 2, rows[0][2]): (5, 3, rows[1][2])}
