"""Cheap summaries at scale: distinct-count and quantile sketches, frequent comments.

Sketch aggregates merge partial states map-side, so a hot payer or currency
sends one small sketch per task through the shuffle instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of the distinct-payee sketch (DataSketches HLL, 2**14 buckets: about 0.8 % error).
# Small groups stay in the sketch's exact list mode, so many small account-months cost
# little memory and estimate small counts exactly.
DISTINCT_PAYEES_LG_K = 14
# Accuracy of the quantile sketch: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_payees(postings: DataFrame, lg_k: int = DISTINCT_PAYEES_LG_K) -> DataFrame:
    """Estimated distinct payees per payer account and calendar month."""
    return (
        postings.filter(
            F.col("AccountDB").isNotNull() & F.col("AccountCR").isNotNull() & F.col("DateOp").isNotNull()
        )
        .groupBy("AccountDB", F.trunc("DateOp", "month").alias("month"))
        .agg(F.hll_sketch_agg("AccountCR", lg_k).alias("sketch"))
        .select(
            "AccountDB",
            "month",
            F.greatest(F.round(F.hll_sketch_estimate("sketch")), F.lit(1)).cast("bigint").alias("payees_est"),
        )
    )


def approx_amount_quantiles(postings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per currency."""
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], accuracy)
    return (
        postings.filter(F.col("Amount").isNotNull())
        .groupBy("Currency")
        .agg(q.alias("q"))
        .select(
            "Currency",
            F.col("q")[0].cast("decimal(15,2)").alias("p50"),
            F.col("q")[1].cast("decimal(15,2)").alias("p90"),
            F.col("q")[2].cast("decimal(15,2)").alias("p99"),
        )
    )


def frequent_comments(postings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-NULL comments, ties broken by comment text."""
    counts = (
        postings.filter(F.col("Comment").isNotNull())
        .groupBy("Comment")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    order = [F.col("postings").desc(), F.col("Comment").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "Comment", "postings")
