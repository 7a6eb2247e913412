"""A Merkle tree over a dataset: one digest names all its records, and a short proof shows that a record belongs to it.

Records are leaves. Those of a group, in order, form a binary tree whose root is
the group's digest; the groups' digests form the tree above. The tree is folded
in blocks: the binary digits of a record's rank are columns, and grouping them
away one by one nests two children in each parent. A block then holds its part of the
tree as one nested value, from which the proofs of all its records are read at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermarts.llm.storage import RunTables

#: Levels of the tree in one block, which therefore holds up to 256 nodes.
LEVELS = 8
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the strings put together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a record: each value as its length in UTF-8 bytes, a colon and the value, or a dash for null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _ranked(rows: DataFrame, order: list[str], tables: RunTables) -> DataFrame:
    """``rows`` with their 0-based ``rank`` among the ``n`` rows of equal ``group``, in ``order``.

    Rows are sorted over many tasks, so a large group isn't ranked in one:
    each sorted slice only counts its rows, and ranks follow from the counts of the slices before.
    """
    ordered = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = tables.put(ordered.select("*", F.spark_partition_id().alias("slice"), place.alias("place")), "sorted")
    slices = placed.groupBy(F.col("group").alias("of"), F.col("slice").alias("at")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("of")
    before = F.sum("rows").over(group.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    starts = slices.select("of", "at", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("n"))
    joined = placed.join(starts, F.col("group").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    return joined.select(*rows.columns, (F.col("place") + F.col("shift")).alias("rank"), "n")


def _folded(nodes: DataFrame, levels: int) -> DataFrame:
    """``group, n, block, node``: ``nodes`` (group, rank, n, hash, content) as one nested value a block.

    A level exists only where a group has several nodes left; below that a node passes through unchanged.
    """
    digits = [f"digit{level}" for level in range(levels)]
    columns = [F.shiftright("rank", level).bitwiseAND(1).cast("int").alias(digit) for level, digit in enumerate(digits)]
    block = F.shiftright("rank", levels).alias("block")
    rows = nodes.select("group", "n", block, *columns, F.struct("hash", "content").alias("node")).repartition("group", "block")
    for level, digit in enumerate(digits):
        keys = ["group", "n", "block", *digits[level + 1 :]]
        pairs = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("pair"))
        children = F.transform("pair", lambda child: child["node"])
        joined = F.when(F.col("n") > 2**level, digest(F.array_join(F.transform("pair", lambda child: child["node"]["hash"]), "")))
        rows = pairs.select(*keys, F.struct(F.coalesce(joined, F.col("pair")[0]["node"]["hash"]).alias("hash"), children.alias("children")).alias("node"))
    return rows


def _tiers(nodes: DataFrame, levels: int, tables: RunTables) -> list[DataFrame]:
    """Blocks of nodes, blocks of these blocks, and so on until each group is a single block."""
    tiers = []
    while True:
        blocks = tables.put(_folded(nodes, levels), "blocks")
        tiers.append(blocks)
        if (blocks.agg(F.max("n")).first()[0] or 0) <= 2**levels:
            return tiers
        rank = F.col("block").alias("rank")
        nodes = blocks.select("group", rank, F.ceil(F.col("n") / 2**levels).alias("n"), F.col("node.hash").alias("hash"), F.struct(rank).alias("content"))


def _unfolded(tiers: list[DataFrame], levels: int, above: DataFrame) -> DataFrame:
    """``group, hash, content, path, top`` of every node at the bottom of ``tiers``.

    ``above`` (group, rank, path, top) has the path from each group's root upwards. A block is joined
    with its own path once; inside the block all paths come from the nested value.
    """
    for blocks in reversed(tiers):
        over = above.select(F.col("group").alias("of"), F.col("rank").alias("at"), "path", "top")
        found = blocks.join(over, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        items = F.array(F.struct("node", "path"))
        for level in reversed(range(levels)):
            items = F.flatten(F.transform(items, lambda item: _children(item, F.col("n") > 2**level)))
        rows = found.select("group", "top", F.explode(items).alias("item"))
        above = rows.select("group", "item.node.hash", "item.node.content", "item.path", "top", F.col("item.node.content.rank").alias("rank"))
    return above


def _children(item: Column, hashed: Column) -> Column:
    """The children of a node, each with its sibling put in front of the node's own path."""
    pair = item["node"]["children"]

    def child(node: Column, place: Column) -> Column:
        before = F.when(place == 1, pair[0]["hash"]).otherwise("")
        after = F.when((place == 0) & (F.size(pair) == 2), F.get(pair, F.lit(1))["hash"]).otherwise("")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        return F.struct(node.alias("node"), F.when(hashed, F.concat(step, item["path"])).otherwise(item["path"]).alias("path"))

    return F.transform(pair, child)


def dataset_manifest(records: DataFrame, group: str, order: str, fields: list[str], keep: list[str], levels: int = LEVELS) -> DataFrame:
    """The ``keep`` columns of every record with ``leaf, subroot, root, proof``.

    ``leaf`` is the digest of the record's ``fields``. The leaves of each
    ``group`` ascend by ``order``; while several nodes are left, every two
    consecutive ones (at the end perhaps only one) become the digest of their
    digests. What is left is the group's ``subroot``. Subroots in the order of
    their groups lead to ``root`` in the same way. ``proof`` lists, from
    the leaf up to the root, what stands before and after the node at each level:
    ``fold_proof`` leads from leaf and proof to the root, and to another
    value if the record was changed.

    A null group is a group of its own and comes first, as do null order
    values. Equal order values go by their leaves, so the root never
    depends on how rows are stored; repeated rows are leaves each. An empty
    table gives an empty result. Columns not named are ignored.

    A record is shuffled as its digest, not its text. Blocks hold up to
    2 ** ``levels`` nodes whatever the size of a group.
    """
    tables = RunTables(records.sparkSession, "manifest")
    leaves = records.select(
        F.col(group).alias("group"), F.col(order).alias("place_by"), leaf_digest(*[F.col(f) for f in fields]).alias("hash"), F.struct(*keep).alias("kept")
    )
    ranked = _ranked(leaves, ["place_by", "hash"], tables)
    tiers = _tiers(ranked.select("group", "rank", "n", "hash", F.struct("rank", "kept").alias("content")), levels, tables)

    subroots = tiers[-1].select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("node.hash").alias("hash"))
    named = _ranked(subroots, ["name"], tables).select("group", "rank", "n", "hash", F.struct("rank", "name").alias("content"))
    upper = _tiers(named, levels, tables)
    root = upper[-1].select("group", F.col("block").alias("rank"), F.array().cast(PATH).alias("path"), F.col("node.hash").alias("top"))
    groups = _unfolded(upper, levels, root).select(
        F.col("content.name").alias("group"), F.lit(0).alias("rank"), "path", F.struct(F.col("hash").alias("subroot"), F.col("top").alias("root")).alias("top")
    )
    found = _unfolded(tiers, levels, tables.put(groups, "groups"))
    return found.select("content.kept.*", F.col("hash").alias("leaf"), "top.subroot", "top.root", F.col("path").alias("proof"))
