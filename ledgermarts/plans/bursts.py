"""Bursts of payments: runs of postings that an account sends in quick succession.

A busy account's postings must not be put in order by one task. So its instants are first put in order
day by day, which gives runs, and only the runs are put together over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermarts.operators.measures import converted_postings

DAY = 86_400_000_000


def _run_start(start: str, last_end: Column, gap: int, order) -> Column:
    """Where the run of a row begins: the latest row so far that comes more than ``gap`` after the one before."""
    begins = last_end.isNull() | (F.col(start) - last_end > gap)
    return F.max(F.when(begins, F.col(start))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def burst_starts(postings: DataFrame, gap_minutes: int) -> DataFrame:
    """``AccountDB, at, burst, postings``: for each instant (in microseconds) at which an account sends, when its burst began."""
    gap = gap_minutes * 60_000_000
    instants = postings.filter("AccountDB IS NOT NULL").groupBy("AccountDB", F.unix_micros("ReceivedAt").alias("at")).agg(F.count("*").alias("postings"))
    instants = instants.withColumn("day", F.floor(F.col("at") / DAY))
    in_day = Window.partitionBy("AccountDB", "day").orderBy("at")
    instants = instants.withColumn("before", F.lag("at").over(in_day))
    instants = instants.withColumn("run", _run_start("at", F.col("before"), gap, in_day)).drop("before")
    runs = instants.groupBy("AccountDB", "day", "run").agg(F.max("at").alias("end"))
    in_order = Window.partitionBy("AccountDB").orderBy("run")
    runs = runs.withColumn("before", F.lag("end").over(in_order))
    runs = runs.withColumn("burst", _run_start("run", F.col("before"), gap, in_order)).drop("before", "end")
    return instants.join(runs, ["AccountDB", "day", "run"]).select("AccountDB", "at", "burst", "postings")


def payment_bursts(postings: DataFrame, rates: DataFrame, gap_minutes: int = 30, min_postings: int = 3) -> DataFrame:
    """One row per burst of at least ``min_postings`` postings, each received at most ``gap_minutes`` after the one before.

    Counts postings and different payees, and sums the converted amounts of
    those postings that have a quote; NULL if none has. Postings without a payer belong to no burst.
    """
    starts = burst_starts(postings, gap_minutes)
    bursts = starts.groupBy("AccountDB", "burst").agg(F.max("at").alias("end"), F.sum("postings").alias("postings")).filter(F.col("postings") >= min_postings)
    members = postings.withColumn("at", F.unix_micros("ReceivedAt")).join(starts.select("AccountDB", "at", "burst"), ["AccountDB", "at"])
    payees = members.groupBy("AccountDB", "burst").agg(F.count_distinct("AccountCR").alias("payees"))
    money = converted_postings(members.select("AccountDB", "burst", "DateOp", "Amount", "Currency"), rates)
    money = money.groupBy("AccountDB", "burst").agg(F.round(F.sum("value"), 2).cast("decimal(38,2)").alias("total_amt"))
    found = bursts.join(payees, ["AccountDB", "burst"]).join(money, ["AccountDB", "burst"], "left")
    times = [F.timestamp_micros(c).alias(name) for c, name in (("burst", "burst_start"), ("end", "burst_end"))]
    return found.select("AccountDB", *times, "postings", "payees", "total_amt")
