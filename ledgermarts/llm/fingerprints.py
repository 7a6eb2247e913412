"""Document fingerprints from content-defined chunks.

A rolling gear hash over the text's bytes decides where chunks end, so an edit
changes only the chunks around it and shifted text still gives equal chunks.
Boundaries are normalised: rarer before the usual chunk length, more frequent
after it. A fingerprint is the set of the chunks' digests and lengths.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from typing import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

SHORTEST, USUAL, LONGEST = 24, 64, 512
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_RARE, _FREQUENT = np.uint32(0x7F << 25), np.uint32(0x1F << 27)
#: Bytes hashed at once; longer texts go through in overlapping parts.
_SLICE = 1 << 20
_COMPARED = StructType().add("fingerprint", StringType()).add("others", ArrayType(StringType())).add("contained", ArrayType(DoubleType()))


def _boundaries(data: bytes) -> tuple[list[int], list[int]]:
    """Ends that chunks may have before the usual length, and after it."""
    rare, frequent = [], []
    for start in range(0, len(data), _SLICE):
        lead = min(start, 31)  # the hash at a byte depends on the 31 bytes before it
        h = _GEAR[np.frombuffer(data, np.uint8, min(len(data) - start, _SLICE) + lead, start - lead)]
        for width in (1, 2, 4, 8, 16):
            h[width:] += h[:-width] << np.uint32(width)
        ends = np.flatnonzero((h[lead:] & _FREQUENT) == 0)
        frequent.append(ends + start + 1)
        rare.append(ends[(h[lead:][ends] & _RARE) == 0] + start + 1)
    return np.concatenate(rare).tolist(), np.concatenate(frequent).tolist()


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``, in order; the last is its length."""
    if not data:
        return []
    rare, frequent = _boundaries(data)
    ends, at, n = [], 0, len(data)
    while at < n:
        i = bisect_left(rare, at + SHORTEST)
        end = rare[i] if i < len(rare) else n
        if end > at + USUAL:
            i = bisect_left(frequent, at + USUAL)
            end = min(frequent[i] if i < len(frequent) else n, at + LONGEST, n)
        ends.append(end)
        at = end
    return ends


def fingerprint(text: str | None) -> str:
    """Sorted distinct chunks as base64 of 64-bit numbers: 48 bits of digest, then 16 of length."""
    data = (text or "").encode("utf-8", "replace")
    chunks, at = set(), 0
    for end in chunk_ends(data):
        chunks.add((xxhash.xxh3_64_intdigest(data[at:end]) >> 16 << 16) | (end - at))
        at = end
    return base64.b64encode(np.array(sorted(chunks), "<u8").tobytes()).decode()


def containment(fingerprint_a: str, fingerprint_b: str) -> float:
    """Share of A's distinct chunks, by length, that B has too; 1 for two empty texts, 0 if only one is empty."""
    if fingerprint_a == fingerprint_b:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(f), "<u8") for f in (fingerprint_a, fingerprint_b))
    lengths = a & np.uint64(0xFFFF)
    return float(lengths[np.isin(a, b, assume_unique=True)].sum() / lengths.sum()) if len(a) else 0.0


@F.pandas_udf(StringType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column function: fingerprint of each whole text; null counts as empty."""
    for texts in batches:
        yield texts.map(fingerprint, na_action=None).astype(object)


@F.pandas_udf(DoubleType())
def containments(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: how much of the first fingerprint the second contains, from 0 to 1."""
    return pd.Series([containment(x, y) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(_COMPARED)
def compared_fingerprints(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """Column function of a text and others: all fingerprints, and how much of the first each other contains.

    Null counts as empty. One Python worker does all of it, where separate
    functions would hold one each with its own copy of the texts.
    """
    for columns in batches:
        rows = []
        for texts in zip(*columns):
            own, *others = map(fingerprint, texts)
            rows.append((own, others, [containment(own, other) for other in others]))
        yield pd.DataFrame(rows, columns=["fingerprint", "others", "contained"])
