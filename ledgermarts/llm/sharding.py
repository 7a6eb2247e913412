"""Sharding by fixed virtual slots and a stored, versioned slot-to-shard map.

Records hash into a fixed number of slots. Only the bytes per slot decide which
shard a slot belongs to, and rebalancing edits the map by moving few slots
instead of dealing out all records again.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096


def slot_of(*columns: str, slots: int = SLOTS):
    """The slot of a record: a hash of ``columns``, which together should tell records apart."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, columns: list[str], size: str, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and rows per slot; at most ``slots`` entries reach the driver."""
    loads = records.groupBy(slot_of(*columns, slots=slots).alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n"))
    return {r.slot: (r.bytes or 0, r.n) for r in loads.collect()}


def assign_slots(loads: dict[int, int], shards: int, current: dict[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """Shard of every slot, with bytes per shard as equal as whole slots allow.

    Slots keep their shard in ``current`` where it still exists. Those without
    one go, largest first, to the lightest shard; then slots move from the
    heaviest to the lightest shard until they differ by 1 % of a shard or no
    move narrows their gap.
    """
    placed = {s: k for s, k in (current or {}).items() if k < shards and s < slots}
    held: list[set[int]] = [set() for _ in range(shards)]
    total = [0] * shards
    for slot, shard in placed.items():
        held[shard].add(slot)
        total[shard] += loads.get(slot, 0)
    lightest = [(t, len(held[k]), k) for k, t in enumerate(total)]
    heapq.heapify(lightest)
    for slot in sorted(set(range(slots)) - set(placed), key=lambda s: (-loads.get(s, 0), s)):
        _, _, shard = heapq.heappop(lightest)
        held[shard].add(slot)
        total[shard] += loads.get(slot, 0)
        heapq.heappush(lightest, (total[shard], len(held[shard]), shard))
    while shards > 1:
        heavy, light = max(range(shards), key=lambda k: total[k]), min(range(shards), key=lambda k: total[k])
        gap = total[heavy] - total[light]
        movable = [s for s in held[heavy] if 0 < loads.get(s, 0) < gap] if gap * shards > 0.01 * sum(total) else []
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap - 2 * loads[s]), s))
        held[heavy].remove(slot)
        held[light].add(slot)
        total[heavy] -= loads[slot]
        total[light] += loads[slot]
    return {slot: shard for shard, own in enumerate(held) for slot in own}


def store_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int], loads: dict[int, tuple[int, int]]) -> DataFrame:
    """Write one version of the map and return it: ``slot, shard, bytes, first`` (rows of the shard in earlier slots)."""
    rows, first = [], {}
    for slot in sorted(shard_of):
        size, n = loads.get(slot, (0, 0))
        shard = shard_of[slot]
        rows.append((slot, shard, size, first.get(shard, 0)))
        first[shard] = first.get(shard, 0) + n
    spark.createDataFrame(rows, "slot int, shard int, bytes long, first long").coalesce(1).write.parquet(f"{path}/version={version}")
    return read_map(spark, path, version)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int, bytes long, first long").parquet(f"{path}/version={version}")


def shard_records(records: DataFrame, columns: list[str], slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``shard``, ``virtual_slot`` and ``position`` to ``records``, replacing columns of these names.

    ``position`` counts a shard's records from 0 without gaps, slot by slot and
    by ``columns`` within a slot. Records equal in all ``columns`` share a slot;
    nulls are values like any other. The map has one row per slot, so it is
    small enough to send to every task.
    """
    records = records.drop("shard", "virtual_slot", "position").withColumn("virtual_slot", slot_of(*columns, slots=slots))
    lookup = slot_map.select(F.col("slot").alias("virtual_slot"), "shard", F.col("first").alias("position"))
    within = Window.partitionBy("virtual_slot").orderBy(*columns)
    ranked = records.withColumn("_nth", F.row_number().over(within) - 1)
    return ranked.join(F.broadcast(lookup), "virtual_slot").withColumn("position", F.col("position") + F.col("_nth")).drop("_nth")
