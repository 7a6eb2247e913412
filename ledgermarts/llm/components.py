"""Connected components by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermarts.llm.storage import RunTables


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges run from large to small."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(pairs: DataFrame, tables: RunTables) -> DataFrame:
    """Columns ``node, component``: every node named in ``pairs`` with the smallest node it reaches.

    ``pairs`` has two integer columns; nulls and self-links are ignored, so
    their nodes appear only if another pair names them. Each round costs joins
    and aggregations over the links that are left, whose number never grows
    beyond the input's; rounds grow with the logarithm of the longest chain.
    A hot node's links are aggregated before the shuffle and its join
    partitions can be split, so no node's links are gathered in one task.
    """
    a, b = pairs.columns
    edges = (
        pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    edges = tables.put(edges, "links")
    state = _state(edges)
    while state[0]:
        after = tables.put(_small_star(_large_star(edges).distinct()).distinct(), "links")
        tables.drop(edges)
        edges, before, state = after, state, _state(after)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
