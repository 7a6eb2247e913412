"""Near-duplicate documents by SimHash: groups of documents whose 64-bit fingerprints differ in few bits.

Fingerprints are sent to every anchor of a covering code in their
neighbourhood (see ``covering``) and compared there. What an anchor reports is not all
similar pairs but enough links to connect what is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermarts.llm.components import connected_components
from ledgermarts.llm.covering import anchors, codes_for
from ledgermarts.llm.storage import RunTables

SEED = 42
#: Fingerprints around one anchor that a task compares at once, and rows of many anchors that it takes together.
BLOCK, ROWS = 20_000, 200_000
#: Groups up to this size are compared pair by pair, all groups at once.
SMALL = 8


def fingerprint(text: str | None, words: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word runs; repeats count.

    Words are separated by ASCII white space, A-Z count as a-z. A text with fewer
    words has one run, all of them; one without words has the fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = (np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1).tolist()
    width = min(words, len(found))
    starts = [0, *[end + 1 for end in ends[: len(found) - width]]]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[width - 1 :])], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def _fingerprints(words: int):
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype="int64")

    return fingerprints


def _links_of_group(values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links, one fewer than values in each connected part, found by visiting each value once."""
    links, rest = [], np.arange(len(values))
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= bits
            links += [(at, other) for other in rest[near]]
            waiting += rest[near].tolist()
            rest = rest[~near]
    return links


def links(anchor: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    """Pairs of values at the same anchor that differ in at most ``bits`` bits, enough to connect all such values."""
    values = values.view(np.uint64)  # bits of negative numbers would be counted without their sign
    order = np.lexsort((values, anchor))
    anchor, values = anchor[order], values[order]
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    size = np.diff(np.r_[first, len(anchor)])
    small = np.repeat(size <= SMALL, size)
    found = [np.empty((0, 2), values.dtype)]
    for step in range(1, SMALL):
        left, right = values[:-step], values[step:]
        meet = small[step:] & (anchor[:-step] == anchor[step:])
        near = np.flatnonzero(meet)[np.bitwise_count(left[meet] ^ right[meet]) <= bits]
        found.append(np.stack([left[near], right[near]], axis=1))
    for at, n in zip(first[size > SMALL], size[size > SMALL]):
        group = values[at : at + n]
        pairs = np.array(_links_of_group(group, bits), np.int64).reshape(-1, 2)
        found.append(group[pairs])
    return np.unique(np.concatenate(found).view(np.int64), axis=0)


def similar_values(values: DataFrame, bits: int, codes: tuple, block: int = BLOCK) -> DataFrame:
    """``a, b``: links that connect all of the distinct 64-bit ``values`` with a difference of at most ``bits`` bits.

    An anchor with more than ``block`` values is compared in pairs of blocks, so
    that no task holds a group of unbounded size.
    """
    (column,) = values.columns
    half = (bits + 1) // 2

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch[column].to_numpy()[at : at + 1024]
                place, anchor = anchors(part.view(np.uint64), codes, half)
                yield pd.DataFrame({"anchor": anchor, "value": part[place]})

    around = values.mapInPandas(spread, "anchor long, value long")
    crowded = around.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > block)
    crowded = crowded.select(F.col("anchor").alias("at"), F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    alone = F.array(F.struct(F.lit(0), F.lit(0)))
    split = around.join(crowded, F.col("anchor") == F.col("at"), "left").select("anchor", "value", F.explode(F.coalesce(others, alone)).alias("blocks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        group = rows.groupby(["anchor", "block"], sort=False).ngroup().to_numpy()
        return pd.DataFrame(links(group, rows["value"].to_numpy(), bits), columns=["a", "b"])

    tasks = max(1, values.count() * 61 // ROWS)
    groups = split.select("anchor", "value", F.xxhash64("blocks").alias("block")).withColumn("task", F.pmod(F.xxhash64("anchor", "block"), F.lit(tasks)))
    return groups.groupBy("task").applyInPandas(compare, "a long, b long").distinct()


def simhash_duplicates(docs: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    Documents are linked if their fingerprints differ in at most ``bits`` bits.
    ``component_id`` is the smallest ``doc_id`` that links lead to.
    ``fingerprint`` has 16 hex digits.

    Null, empty and wordless texts have the fingerprint 0 and are linked like any
    other. Rows may share a ``doc_id``; a null one gets the smallest other id
    of its group, null if there is none. Other columns are ignored. No similar pair is
    missed. Equal fingerprints, however many, are compared once.
    """
    tables = RunTables(docs.sparkSession, "simhash")
    marked = tables.put(docs.select("doc_id", _fingerprints(shingle_words)("text").alias("value")), "fingerprints")
    classes = tables.put(marked.groupBy("value").agg(F.min("doc_id").alias("first")), "values")
    pairs = similar_values(classes.select("value"), bits, codes_for(classes.count()))
    linked = connected_components(pairs, tables)
    grouped = classes.join(linked, F.col("value") == F.col("node"), "left").select("value", "first", F.coalesce("component", "value").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    by_value = tables.put(grouped.join(smallest, "component").select("value", "component_id"), "components")
    text = F.lower(F.lpad(F.hex("value"), 16, "0"))
    return marked.join(by_value, "value").select("doc_id", text.alias("fingerprint"), "component_id")
