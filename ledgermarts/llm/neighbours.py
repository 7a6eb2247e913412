"""Nearest neighbours by largest inner product, found through cross-polytope hashing.

A random pseudo-rotation (sign flips and fast Hadamard transforms) turns a unit
vector, whose nearest signed axis is its bucket. Several tables with different
rotations hold every vector; a query looks into the buckets of its nearest axes
in each table and ranks what it finds there by the exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from pyspark.sql.window import Window

from ledgermarts.llm.storage import RunTables

TABLES, PROBES = 8, 40
#: Vectors, and queries, of one bucket that a task compares at once.
BLOCK = 4096


def _rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the width must be a power of two."""
    n, width = vectors.shape
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        vectors = vectors * flip
        step = 1
        while step < width:
            pairs = vectors.reshape(n, -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            step *= 2
    return vectors


def buckets(vectors: list, longest: float | None, probes: int) -> list[list[int]]:
    """The ``probes`` nearest signed axes in every table, as numbers unique over tables.

    Stored vectors pass the largest norm as ``longest`` and get one more
    component that brings them all to this norm; queries pass None and get a
    zero there. The nearest by angle is then the largest inner product.
    """
    sizes = np.array([len(v) for v in vectors])
    found: list = [None] * len(vectors)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        width = 1 << int(size).bit_length()
        padded = np.zeros((len(at), width))
        padded[:, :size] = np.stack([vectors[i] for i in at])
        if longest:
            padded[:, size] = np.sqrt(np.maximum(0, longest**2 - (padded**2).sum(axis=1)))
        codes = []
        for table in range(TABLES):
            turned = _rotated(padded, table)
            both = np.concatenate([turned, -turned], axis=1)
            nearest = np.argpartition(-both, min(probes, 2 * width) - 1, axis=1)[:, :probes]
            codes.append(nearest + table * 2 * width)
        for i, row in zip(at, np.concatenate(codes, axis=1)):
            found[i] = row.tolist()
    return found


def _bucket_udf(longest: float | None, probes: int):
    @F.pandas_udf(ArrayType(IntegerType()))
    def codes(vectors: pd.Series) -> pd.Series:
        return pd.Series(buckets(vectors.tolist(), longest, probes), dtype=object)

    return codes


def nearest_in_block(queries: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of the stored vectors, itself left out, ties to the smaller id."""
    stored = stored.sort_values("vec_id", ignore_index=True)
    ids, vectors = stored["vec_id"].to_numpy(), np.stack(stored["vector"].to_list())
    asked, wanted = queries["query_id"].to_numpy(), np.stack(queries["vector"].to_list())
    found = []
    for at in range(0, len(asked), 256):
        near = np.round(wanted[at : at + 256] @ vectors.T, 12)  # rounded, so that equal vectors tie
        near[asked[at : at + 256, None] == ids[None, :]] = -np.inf
        best = np.argsort(-near, axis=1, kind="stable")[:, :k]
        row, place = np.nonzero(np.take_along_axis(near, best, axis=1) > -np.inf)
        found.append(np.stack([row + at, best[row, place]]))
    q, v = np.concatenate(found, axis=1)
    return pd.DataFrame({"query_id": asked[q], "vec_id": ids[v], "score": (wanted[q] * vectors[v]).sum(axis=1)})


def _search(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """Best candidates by bucket; both inputs have a ``bucket`` column. Large buckets are compared block by block."""

    def blocks(name: str) -> Column:
        return F.ceil(F.count("*") / BLOCK).cast("int").alias(name)

    def own(column: str, n: str) -> Column:
        return F.pmod(F.xxhash64(column), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    split = stored.groupBy("size", "bucket").agg(blocks("stored_blocks")).join(queries.groupBy("size", "bucket").agg(blocks("query_blocks")), ["size", "bucket"])
    split = F.broadcast(split)  # at most one row per table and axis
    keys = ["size", "bucket", "stored_block", "query_block"]
    left = queries.join(split, ["size", "bucket"]).withColumn("query_block", own("query_id", "query_blocks")).withColumn("stored_block", every("stored_blocks"))
    right = stored.join(split, ["size", "bucket"]).withColumn("stored_block", own("vec_id", "stored_blocks")).withColumn("query_block", every("query_blocks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(rows[asks].rename(columns={"id": "query_id"}), rows[~asks].rename(columns={"id": "vec_id"}), k)

    both = left.select(*keys, F.col("query_id").alias("id"), "vector", F.lit(True).alias("asks")).union(
        right.select(*keys, F.col("vec_id").alias("id"), "vector", F.lit(False).alias("asks"))
    )
    return both.groupBy(*keys).applyInPandas(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors to each row that meets ``is_query``.

    ``score`` is the inner product in double precision; equal scores rank by id.
    Vectors that are null, empty or zero, or hold a null, NaN or infinite
    component, take no part; neither do rows without an id. Only vectors of the
    same length are compared. A query that meets fewer than ``k`` vectors in its
    buckets is compared with all vectors instead. Repeated rows count once.
    """
    tables = RunTables(vectors.sparkSession, "neighbours")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    clean = (
        vectors.select(F.expr(is_query).alias("asks"), F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & usable)
        .dropDuplicates(["vec_id"])
        .withColumn("size", F.size("vector"))
    )
    clean = tables.put(clean, "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = clean.agg(F.max(norm)).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = clean.filter("asks").select("size", F.col("vec_id").alias("query_id"), "vector")
    stored = clean.select("size", "vec_id", "vector", F.explode(_bucket_udf(longest, 1)("vector")).alias("bucket"))
    probing = queries.withColumn("bucket", F.explode(_bucket_udf(None, PROBES)("vector")))
    found = tables.put(_search(probing, stored, k).distinct(), "found")

    met = found.groupBy("query_id").count().filter(F.col("count") >= k).select("query_id")
    short = queries.join(met, "query_id", "left_anti").withColumn("bucket", F.lit(0))
    rest = _search(short, clean.withColumn("bucket", F.lit(0)), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.union(rest).distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
