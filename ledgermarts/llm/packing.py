"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermarts.llm.storage import RunTables

#: Pieces that one task packs together. Longer runs would hardly fill bins better.
PIECES_PER_TASK = 50_000


def sequence_costs(capacities: tuple[int, ...] = (2048, 8192, 32768), overhead: int = 256, attention: int = 65536) -> dict[int, float]:
    """Cost of training on one sequence of each length: a fixed part, a linear part and attention's square."""
    return {c: overhead + c + c * c / attention for c in capacities}


def best_fit(lengths: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset and final capacity of each piece, given longest first.

    A piece goes into the open bin that it leaves the least room in. If none
    has room, a bin of that capacity is opened which costs least per token,
    counting only tokens that are still there to fill it. In the end every bin
    shrinks to the smallest capacity that holds its contents.
    """
    capacities = sorted(costs)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []  # distinct amounts of room in open bins, ascending
    by_room: dict[int, list[int]] = {}
    size: list[int] = []
    filled: list[int] = []
    left = int(lengths.sum())
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(room, length)
        if at < len(room):
            free = room[at]
            chosen = by_room[free].pop()
            if not by_room[free]:
                del by_room[free], room[at]
        else:
            chosen = len(size)
            free = min((c for c in capacities if c >= length), key=lambda c: (costs[c] / min(c, left), c))
            size.append(free)
            filled.append(0)
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += length
        left -= length
        free -= length
        if free:
            if free not in by_room:
                by_room[free] = []
                insort(room, free)
            by_room[free].append(chosen)
    fitted = np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.empty(0, np.int64)
    return bins, offsets, fitted[bins] if len(lengths) else fitted


def pack(docs: DataFrame, length: str, costs: Mapping[int, float] | None = None) -> DataFrame:
    """Rows ``doc_id, start, length, bin_id, capacity, offset``: which part of a document lies where.

    ``length`` names the column of token counts. Documents longer than the
    largest capacity are cut into pieces of that capacity and a rest, so every
    token is placed exactly once. Rows with a null, zero or negative length have
    nothing to place: they keep one row of length 0 without a bin. Repeated rows
    are packed each on its own. Other columns are ignored.

    Pieces are dealt out evenly, whatever their ids, and each task packs its
    own: the result of a task depends only on the set of pieces it got.
    """
    costs = dict(costs or sequence_costs())
    longest = max(costs)
    tables = RunTables(docs.sparkSession, "packing")
    tokens = F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(0))
    sized = docs.select("doc_id", tokens.alias("tokens"))
    pieces = sized.select(
        "doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.expr(f"greatest(tokens - 1, 0) div {longest}"))).alias("piece")
    ).select("doc_id", (F.col("piece") * longest).alias("start"), F.least(F.lit(longest), F.expr(f"tokens - piece * {longest}")).alias("length"))
    pieces = tables.put(pieces, "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths = rows["length"].to_numpy()
        empty = np.zeros(int((lengths == 0).sum()), np.int64)
        bins, offsets, capacity = best_fit(lengths[lengths > 0], costs)
        ids = bins + (np.int64(rows["task"][0].as_py()) << 32)
        for name, values, kind in (("bin_id", ids, pa.int64()), ("capacity", capacity, pa.int32()), ("offset", offsets, pa.int64())):
            rows = rows.append_column(name, pa.array(np.concatenate([values, empty]), kind, mask=lengths == 0))
        yield from rows.drop_columns(["task"]).to_batches()

    dealt = pieces.repartition(tasks).withColumn("task", F.spark_partition_id())
    return dealt.mapInArrow(pack_task, "doc_id long, start long, length long, bin_id long, capacity int, offset long")
