"""Iterative graph passes over the payment network, as DataFrame joins and aggregates.

Each round is a join of the edge table with a per-node table plus an
aggregate, so work per round grows with the edges and no node's neighbours
are ever gathered in one place (a hot account's edges are summed by partial
aggregation and split by adaptive skew handling). Every round's node table is
written to shared storage and read back: plans stay equally small in all rounds,
and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermarts.session import new_run_dir, remove_own


class _Rounds:
    """The node tables of one run; storing a round removes the one before the last."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self.stored: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store a table that all rounds read."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def next(self, df: DataFrame) -> DataFrame:
        """Store the node table of the next round; the last one stays readable for comparison."""
        back = self.keep(df, f"round-{len(self.stored):04d}")
        self.stored.append(f"{self.root}/round-{len(self.stored):04d}")
        if len(self.stored) > 2:
            remove_own(self.spark, self.stored[-3])
        return back


def _by_source(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Edges partitioned by ``src`` once and kept, so that rounds move node values only."""
    return edges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist()


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` has columns src and dst; direction is ignored. Each round takes
    the smallest label among a node and its neighbours, then jumps each
    label to its own label (pointer jumping), which roughly halves the
    remaining distance per round.
    """
    spark = edges.sparkSession
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    rounds = _Rounds(spark, "components")
    both = _by_source(spark, rounds.keep(both, "edges"))
    # A node's smallest neighbour is known without a join, which saves the first round.
    least = F.when(F.col("src").isNotNull(), F.least("src", F.min("dst")))
    labels = rounds.next(both.groupBy("src").agg(least.alias("label")).withColumnRenamed("src", "node"))
    total = _label_sum(labels)
    for _ in range(max_rounds):
        nbr = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("nbr_label"))
        )
        lowered = labels.join(nbr, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nbr_label"), F.col("label"))).alias("label")
        )
        parent = lowered.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = lowered.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        # Labels only fall, so their sum is the same only when nothing changed.
        labels = rounds.next(jumped)
        before, total = total, _label_sum(labels)
        if before == total:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds; allow more")
    both.unpersist()
    return labels.select(F.col("node").alias("AccountID"), F.col("label").alias("component"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 500
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph, dangling mass spread evenly.

    ``edges`` has columns src, dst and weight. A node's score is
    (1 - d) / N + d * (sum of score(p) * w(p, node) / out(p) + dangling / N),
    where dangling is the total score of nodes without outgoing edges. Rounds
    stop when the scores move by less than ``tol`` in total.

    Nodes without outgoing edges influence others by their total alone, which is what
    the other scores leave of 1. So rounds move scores only along edges between
    nodes that pass something on; the rest are scored once, at the end.
    """
    spark = edges.sparkSession
    rounds = _Rounds(spark, "flow-rank")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    senders = rounds.keep(out_w.select(F.col("src").alias("node")), "senders")
    passes_on = senders.select(F.col("node").alias("dst"), F.lit(True).alias("passes_on"))
    norm = edges.join(out_w, "src").join(passes_on, "dst", "left").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("share"), F.coalesce("passes_on", F.lit(False)).alias("passes_on")
    )
    norm = rounds.keep(norm, "edges")
    last = norm.filter(~F.col("passes_on"))
    n = senders.count() + last.select("dst").distinct().count()
    if n == 0:
        return senders.select(F.col("node").alias("AccountID"), F.lit(0.0).alias("score"))
    between = _by_source(spark, norm.filter("passes_on").drop("passes_on"))

    def received(links: DataFrame, ranks: DataFrame) -> DataFrame:
        moved = links.join(ranks.select(F.col("node").alias("src"), "score"), "src")
        return moved.groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("share")).alias("contrib"))

    def score(total: float):
        base = (1.0 - damping) / n + damping * (1.0 - total) / n
        return F.lit(base) + F.lit(damping) * F.coalesce(F.col("contrib"), F.lit(0.0))

    ranks = rounds.next(senders.select("node", F.lit(1.0 / n).alias("score")))
    total = senders.count() / n
    for _ in range(max_rounds):
        new = ranks.join(received(between, ranks), "node", "left").select("node", score(total).alias("score"), ranks["score"].alias("previous"))
        ranks = rounds.next(new)
        stats = ranks.agg(F.sum(F.abs(F.col("score") - F.col("previous"))).alias("delta"), F.sum("score").alias("total")).first()
        total = stats["total"]
        # The scores left out move by at most as much again.
        if 2 * stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"scores still move after {max_rounds} rounds; allow more or a larger tolerance")
    between.unpersist()
    scores = ranks.select("node", "score").union(received(last, ranks).select("node", score(total)))
    return scores.select(F.col("node").alias("AccountID"), "score")
