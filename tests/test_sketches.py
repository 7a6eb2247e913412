"""Sketch queries stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermarts import jobs


def test_distinct_payees_within_error(spark, odd_dir):
    ops = jobs.T.operations(spark, odd_dir).filter(
        "AccountDB IS NOT NULL AND AccountCR IS NOT NULL AND DateOp IS NOT NULL"
    )
    exact = ops.groupBy("AccountDB", F.trunc("DateOp", "month").alias("month")).agg(
        F.countDistinct("AccountCR").alias("exact")
    )
    est = jobs.approx_distinct_payees(spark, odd_dir)
    joined = est.join(exact, ["AccountDB", "month"], "full")
    assert joined.filter(F.col("exact").isNull() | F.col("payees_est").isNull()).count() == 0
    err = F.abs(F.col("payees_est") - F.col("exact")) / F.col("exact")
    stats = joined.agg(F.avg((err <= 0.05).cast("double")).alias("close"), F.max(err).alias("worst")).first()
    assert stats["close"] >= 0.99
    assert stats["worst"] <= 0.15
    assert joined.filter(F.col("payees_est") < 1).count() == 0


def test_quantiles_within_rank_error(spark, odd_dir):
    ops = jobs.T.operations(spark, odd_dir).filter(F.col("Amount").isNotNull())
    est = jobs.approx_amount_quantiles(spark, odd_dir)
    w = Window.partitionBy("Currency").orderBy("Amount")
    ranked = ops.select(
        "Currency",
        "Amount",
        F.rank().over(w).alias("lo"),
        F.count(F.lit(1)).over(w).alias("hi"),
        F.count(F.lit(1)).over(Window.partitionBy("Currency")).alias("n"),
    ).distinct()
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        checked = est.alias("e").join(
            ranked.alias("r"),
            F.col("e.Currency").eqNullSafe(F.col("r.Currency")) & (F.col(f"e.{col}") == F.col("r.Amount")),
        )
        # Ranks are whole numbers, so small groups get at least one rank of slack.
        slack = F.greatest(0.01 * F.col("r.n"), F.lit(1.0))
        near = checked.filter(
            (F.col("r.lo") - slack <= q * F.col("r.n")) & (q * F.col("r.n") <= F.col("r.hi") + slack)
        )
        assert near.count() == est.count()
