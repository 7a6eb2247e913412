"""Mixing sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson variable says whose mean is its
source's target repetition rate. The variable is the inverted distribution
function at a hash of the document, so a rerun repeats the same documents, and
no task needs to know what others drew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermarts.llm.storage import RunTables

#: Means above this are split into equal parts whose draws add up, as exp(-mean) would vanish.
LARGEST_MEAN = 256


def _uniform(*columns) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(2**53))


def _distribution(mean: str) -> Column:
    """Array of P(X <= 0), P(X <= 1), ... up to where the rest is below double precision."""
    return F.expr(
        f"""aggregate(
              sequence(1, cast({mean} + 12 * sqrt({mean}) + 30 as int)),
              struct(exp(-{mean}) as p, array(exp(-{mean})) as below),
              (a, k) -> struct(a.p * {mean} / k as p, array_append(a.below, element_at(a.below, -1) + a.p * {mean} / k) as below)
            ).below"""
    )


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None, other: float, total: float) -> DataFrame:
    """``source, rate``: how often each source's documents must occur on average."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    weight = F.lit(float(other))
    for source, value in (weights or {}).items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    whole = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.try_divide(F.col("weight") * F.col("all_size") * total, F.col("all_weight") * F.col("size"))
    return sizes.join(F.broadcast(whole)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, other: float = 1.0, total: float = 1.0, seed: int = 0, copy_column: str | None = None
) -> DataFrame:
    """Documents repeated so that each source's share of the text follows its weight, in random global order.

    ``weights`` gives relative weights by source, null included; ``other`` is
    the weight of every source it doesn't name, so by default all sources get
    equal shares. The result has about ``total`` times the input's text. Its
    columns are those of ``docs``, whatever they are called, and, if asked for,
    ``copy_column`` with the number of the copy from 1.

    Null and empty texts count as one byte. Rows equal in id and text are drawn
    alike. A source of weight 0 disappears; an empty table stays empty.
    """
    rates = repetition_rates(docs, weights, other, total)
    rates = (
        rates.withColumn("parts", F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int"))
        .withColumn("mean", F.col("rate") / F.col("parts"))
        .select(F.col("source").alias("rate_source"), "parts", _distribution("mean").alias("below"))
    )
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("row_source"), key.alias("key"))
    rates = RunTables(docs.sparkSession, "mixing").put(rates, "rates")  # its known size lets few sources be broadcast
    rows = rows.join(rates, F.col("row_source").eqNullSafe(F.col("rate_source")))
    drawn = F.aggregate(
        F.sequence(F.lit(1), "parts"),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("below", lambda p: p < _uniform("key", part))),
    )
    copies = rows.withColumn("copies", drawn).filter("copies > 0").select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64("key", "copy", F.lit(seed + 1))
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*", *([F.col("copy").alias(copy_column)] if copy_column else []))
