"""Groups of similar items from the hash buckets they share, without listing all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermarts.llm.components import connected_components
from ledgermarts.llm.storage import RunTables


def _pairs_across(members: DataFrame, percent: int, tables: RunTables) -> DataFrame:
    """Pairs (a, b) of items that share a bucket, carry different labels and may be similar enough.

    ``common`` bounds what an item can share with those that it meets in the
    bucket. Items of a bucket's most frequent label are not paired among themselves.
    """
    counts = members.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    main = counts.groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
    longer = tables.put(members.join(main.filter("labels > 1").drop("labels"), "bucket"), "unsettled-buckets")
    # Sizes a <= b that share at least percent / 100 of their union have at least 2 * percent / (100 + percent) of a in common.
    shorter = longer.filter((100 + percent) * F.col("common") >= 2 * percent * F.col("size"))
    shorter = shorter.select("bucket", "main", *[F.col(c).alias(f"a_{c}") for c in ("node", "label", "size", "common")])
    longer = longer.withColumnRenamed("main", "same_main")
    enough = (100 + percent) * F.least("a_common", "common") >= percent * (F.col("a_size") + F.col("size"))
    met = shorter.filter("a_label <> main").join(longer, "bucket").union(shorter.filter("a_label = main").join(longer.filter("label <> same_main"), "bucket"))
    met = met.filter((F.col("a_size") <= F.col("size")) & (F.col("a_label") != F.col("label")) & enough)
    return met.select(F.least("a_node", "node").alias("a"), F.greatest("a_node", "node").alias("b")).distinct()


def similar_groups(
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    percent: int,
    tables: RunTables,
    finer: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Columns ``node, component`` of all items with a confirmed link; the component is its smallest node.

    ``members`` has one row ``bucket, node, size`` per item and bucket.
    ``confirm`` keeps the rows of a table of candidate pairs (a, b) that are
    similar enough, which must imply sizes within ``percent`` of each other.

    Every item is first compared only with the one of its bucket that shares
    most buckets with others, the most central copy. Items that this doesn't
    connect are then compared with all others of the bucket, so no link between
    different components is skipped while a large group of copies costs
    comparisons in proportion to its size.

    ``finer`` may deal the items of buckets that are still divided (``node,
    size, label``) into smaller buckets (``bucket, node, size, label, common``)
    in which all similar ones still meet.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = tables.put(members.join(sizes, "bucket"), "buckets")
    reach = shared.groupBy("node").agg(F.sum("n").alias("reach"))
    centres = shared.join(reach, "node").groupBy("bucket").agg(F.max_by("node", F.struct("reach", "node")).alias("centre"))
    to_centre = shared.join(centres, "bucket").filter("node <> centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    links = tables.put(confirm(to_centre.distinct()), "links-to-centres")
    labels = tables.put(connected_components(links, tables), "labels")

    labelled = shared.join(labels, "node", "left").select("bucket", "node", "size", F.coalesce("component", "node").alias("label"), F.col("size").alias("common"))
    if finer:
        divided = labelled.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).filter("least <> most")
        labelled = finer(tables.put(labelled.join(divided, "bucket", "left_semi").select("node", "size", "label").distinct(), "unsettled"))
    more = tables.put(confirm(_pairs_across(labelled, percent, tables)), "links-across")
    return tables.put(connected_components(links.union(more), tables), "labels")
