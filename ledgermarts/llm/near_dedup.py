"""Near-duplicate documents: MinHash banding, exact confirmation, connected components.

Many universal hash functions each keep their minimum over a document's word
shingles. Documents that agree on all minima of a band become candidates; the
signatures, then the full shingle sets, decide which candidates are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

from ledgermarts.llm.buckets import similar_groups
from ledgermarts.llm.storage import RunTables

BANDS, ROWS = 32, 5
#: Standard errors that a signature's estimate may lie below the threshold before a candidate is given up.
SLACK = 6
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)
_BAND_FACTORS = _rng.integers(0, 2**63, (BANDS, ROWS + 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """Hash of each word, remembered because a few words make up most of a text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words, A-Z lower-cased.

    Words are separated by ASCII white space. A text with fewer words has one
    shingle, its whole word sequence; one without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(one))
    runs = np.full(len(one) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mix(runs + one[i : len(one) - width + 1 + i])
    return np.unique(runs)


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        values = (shingles[None, at : at + 1024] * _FACTORS[:, None] + _OFFSETS[:, None]) >> np.uint64(32)
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _signatures(words: int):
    """UDF: set size, digest of the set, band keys, and the minima's low 16 bits as the signature."""

    @F.pandas_udf("n_shingles long, set_digest binary, bands array<long>, signature binary")
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text, words, hashes)
                least = _minima(shingles)
                keys = _mix((least.reshape(BANDS, ROWS) * _BAND_FACTORS[:, :ROWS]).sum(axis=1) + _BAND_FACTORS[:, ROWS])
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys.view(np.int64), least.astype("<u2").tobytes()))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_digest", "bands", "signature"])

    return signatures


def _sets(words: int):
    @F.pandas_udf("array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([shingle_set(text, words, hashes).view(np.int64) for text in texts], dtype=object)

    return sets


@F.pandas_udf(IntegerType())
def _agreements(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many minima two signatures share."""
    return pd.Series([int((np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")).sum()) for a, b in zip(left, right)], dtype="int32")


def _confirmed(pairs: DataFrame, digests: DataFrame, docs: DataFrame, words: int, percent: int, tables: RunTables) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose full shingle sets are similar enough."""
    share, n = percent / 100, BANDS * ROWS
    least = int(n * share - SLACK * (n * share * (1 - share)) ** 0.5)
    signed = digests.select("doc_id", "signature")
    likely = (
        pairs.join(signed.toDF("a", "left"), "a")
        .join(signed.toDF("b", "right"), "b")
        .filter(_agreements("left", "right") >= least)
        .select("a", "b")
    )
    likely = tables.put(likely, "candidates")
    named = tables.put(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-documents")
    sets = tables.put(docs.join(named, "doc_id", "left_semi").select("doc_id", _sets(words)("text").alias("shingles")), "shingles")
    shared = F.size(F.array_intersect("left", "right"))
    return (
        likely.join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .filter(100 * shared >= percent * (F.size("left") + F.size("right") - shared))
        .select("a", "b")
    )


def _rare_shingles(items: DataFrame, docs: DataFrame, words: int, percent: int, tables: RunTables) -> DataFrame:
    """Buckets ``bucket, node, size, label, common``: the rarest shingles of every item.

    In an order from rare to common, the first shingle that two similar sets
    share has most of both sets behind it. ``common`` counts a set's shingles
    from that one on; where it is too small no similar set can begin to agree.
    Documents that only share a long passage therefore never meet on it.
    """
    named = docs.join(items.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = tables.put(named.select("doc_id", _sets(words)("text").alias("shingles")), "unsettled-shingles")
    each = sets.select(F.col("doc_id").alias("node"), F.xxhash64("shingles").alias("text"), F.explode("shingles").alias("bucket"))
    seen = each.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    from_common = Window.partitionBy("node", "text").orderBy(F.desc("n"), F.desc("bucket"))
    ranked = each.join(seen, "bucket").withColumn("common", F.row_number().over(from_common)).select("bucket", "node", "common")
    return ranked.join(items, "node").filter(100 * F.col("common") >= percent * F.col("size")).select("bucket", "node", "size", "label", "common")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is
    the smallest ``doc_id`` that links lead to, and ``kept`` marks that one.
    With 32 bands of 5 minima a pair at a similarity of 0.8 escapes all bands
    about three times in a million; more similar pairs less often.

    Equal shingle sets are one class, compared once. Documents of a band that
    its most central one doesn't connect are compared where they share a rare shingle.

    Null and wordless texts have no shingles and stay alone. Rows that share a
    ``doc_id`` count as one document; a null ``doc_id`` stays alone with a null
    component and is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    tables = RunTables(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    digests = tables.put(docs.select("doc_id", _signatures(shingle_words)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    full = digests.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = Window.partitionBy("set_digest").orderBy("doc_id")
    classes = tables.put(full.withColumn("nth", F.row_number().over(first)).filter("nth = 1").drop("nth"), "classes")
    members = classes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"))
    labels = similar_groups(
        members,
        lambda pairs: _confirmed(pairs, classes, docs, shingle_words, percent, tables),
        percent,
        tables,
        finer=lambda items: _rare_shingles(items, docs, shingle_words, percent, tables),
    )

    by_set = classes.join(labels, classes.doc_id == labels.node).select("set_digest", "component")
    smallest = full.groupBy("set_digest").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n")).filter("n > 1")
    grouped = smallest.join(by_set, "set_digest", "full").select("set_digest", F.coalesce("component", "smallest").alias("component"))
    found = digests.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_digest")))
    return found.join(grouped.withColumnRenamed("set_digest", "set_key"), "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )
