"""Money that returns to its payer within days, directly or through other accounts.

A chain of up to four transfers that ends where it began is a ring of accounts.
Every ring is found from its busiest account, the hub: paths of one or two
transfers lead away from the hub over less busy accounts, others lead back, and
the two meet at their far end. A hot account is thus never a way station whose
payers would each be paired with all its payees.

All paths start from one table of ranked transfers. It is stored, so that their
many joins don't each sum and rank the postings again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermarts.functions.money import round_cents
from ledgermarts.session import new_run_dir

#: Most transfers of a chain: two paths of two transfers each.
LONGEST = 4


def daily_transfers(converted: DataFrame) -> DataFrame:
    """``payer, payee, day, amount``: all money that one account paid another on one day, if above 0."""
    known = converted.filter("AccountDB <> AccountCR AND DateOp IS NOT NULL")
    return (
        known.groupBy(F.col("AccountDB").alias("payer"), F.col("AccountCR").alias("payee"), F.col("DateOp").alias("day"))
        .agg(F.sum("value").alias("amount"))
        .filter("amount > 0")
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ranked(transfers: DataFrame, max_days: int) -> DataFrame:
    """``period, payer, payee, payer_rank, payee_rank, transfer``: transfers that may lie on a ring.

    Periods overlap, so that every chain lies whole in at least one of them.
    Accounts rank by their number of transfers in the period. Those that only
    pay or only receive can't be part of a ring.
    """
    period = F.floor(F.unix_date("day") / (max_days + 1))
    dated = transfers.select("payer", "payee", F.struct("payer", "payee", "day", "amount").alias("transfer"), F.explode(F.array(period - 1, period)).alias("period"))
    counts = [dated.groupBy("period", F.col(side).alias("account")).agg(F.count("*").alias(side)) for side in ("payer", "payee")]
    ranks = counts[0].join(counts[1], ["period", "account"]).select("period", "account", F.struct(F.col("payer") + F.col("payee"), "account").alias("rank"))
    for side in ("payer", "payee"):
        dated = dated.join(ranks.toDF("period", side, f"{side}_rank"), ["period", side])
    return dated


def _paths(ranked: DataFrame, away: bool, max_days: int) -> DataFrame:
    """``period, hub, far, first, second, steps``: paths away from or back to a hub that outranks their other accounts.

    A path of one transfer has it as ``first`` and as ``second``.
    """
    near, other = ("payer", "payee") if away else ("payee", "payer")
    at_hub = ranked.filter(F.col(f"{near}_rank") > F.col(f"{other}_rank"))
    at_hub = at_hub.select("period", F.col(near).alias("hub"), F.col(f"{near}_rank").alias("hub_rank"), F.col(other).alias("middle"), F.col("transfer").alias("close"))
    beyond = ranked.select("period", F.col(near).alias("middle"), F.col(other).alias("far"), F.col(f"{other}_rank").alias("far_rank"), F.col("transfer").alias("distant"))
    apart = F.abs(F.datediff("close.day", "distant.day"))
    two = at_hub.join(beyond, ["period", "middle"]).filter((F.col("far_rank") < F.col("hub_rank")) & (apart <= max_days))
    first, second = ("close", "distant") if away else ("distant", "close")
    return at_hub.select("period", "hub", F.col("middle").alias("far"), F.col("close").alias("first"), F.col("close").alias("second"), F.lit(1).alias("steps")).union(
        two.select("period", "hub", "far", first, second, F.lit(2))
    )


def _started(own: DataFrame, others: DataFrame, max_days: int, max_transfers: int) -> DataFrame:
    """``start, returned, ends``: transfers of ``own`` paths that start a chain closed by one of the ``others``.

    Of the other paths only the days and the most that one of them carries
    matter, so parallel paths are reduced to one row before they are joined.
    """
    carried = F.least("first.amount", "second.amount")
    closing = others.groupBy("period", "hub", "far", F.col("first.day").alias("begin"), F.col("second.day").alias("end"), F.col("steps").alias("more")).agg(F.max(carried).alias("carried"))
    rings = own.join(closing, ["period", "hub", "far"]).filter(F.col("steps") + F.col("more") <= max_transfers)

    def chain(start: str, days: list[str]) -> Column:
        in_order = F.datediff(days[-1], days[0]) <= max_days
        for a, b in zip(days, days[1:]):
            in_order &= F.col(a) <= F.col(b)
        return F.when(in_order, F.struct(F.col(start).alias("start"), F.least(carried, "carried").alias("returned"), F.col(days[-1]).alias("ends")))

    whole = chain("first", ["first.day", "second.day", "begin", "end"])
    turned = chain("second", ["second.day", "begin", "end", "first.day"])
    return rings.select(F.explode(F.array_compact(F.array(whole, turned))).alias("chain")).select("chain.*")


def returned_money(converted: DataFrame, max_days: int = 7, max_transfers: int = LONGEST) -> DataFrame:
    """One row per transfer that starts a chain back to its payer: ``AccountDB, AccountCR, DateOp, sent_amt, returned_amt, first_return``.

    A transfer is all money between two different accounts on one day. In a
    chain each next transfer is paid by the last one's payee, on the same or a
    later day, and the last one reaches the first payer at most ``max_days``
    days after the first. A chain returns what its smallest transfer carries;
    ``returned_amt`` is the most that any chain returns, ``first_return`` the
    earliest day on which one ends. Chains that visit an account twice contain a
    shorter one that returns as much no later, so only rings are searched.
    """
    if not 2 <= max_transfers <= LONGEST:
        raise ValueError(f"max_transfers must be from 2 to {LONGEST}, not {max_transfers}")
    root = new_run_dir(converted.sparkSession, "returned-money")
    transfers = _stored(daily_transfers(converted), f"{root}/transfers")
    ranked = _stored(_ranked(transfers, max_days), f"{root}/ranked")
    away, back = (_paths(ranked, away, max_days) for away in (True, False))
    starts = _started(away, back, max_days, max_transfers).union(_started(back, away, max_days, max_transfers))
    found = starts.groupBy("start").agg(F.max("returned").alias("returned"), F.min("ends").alias("first_return"))
    return found.select(
        F.col("start.payer").alias("AccountDB"),
        F.col("start.payee").alias("AccountCR"),
        F.col("start.day").alias("DateOp"),
        round_cents(F.col("start.amount")).alias("sent_amt"),
        round_cents(F.col("returned")).alias("returned_amt"),
        "first_return",
    )
