"""Short codes for vectors: each part of a vector is named by the nearest entry of a learnt codebook.

All arithmetic is exact, so codes don't depend on how rows are spread over
tasks. Components become integers. The products that find the nearest entry run
as floating-point matrix products: integers are cut into limbs small enough that
every such product stays below 2^53, and the parts are put together as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermarts.llm.storage import RunTables

#: Vectors compared with the codebooks at once.
BLOCK = 2048


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Matrices of at most ``bits`` bits whose sum, each shifted ``bits`` further than the last, is ``values``."""
    limbs = []
    while np.abs(values).max(initial=0) > 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of 64-bit integer matrices, exact if the results fit 64 bits."""
    bits = (53 - int(left.shape[1]).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    right_limbs = _limbs(right, bits)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(right_limbs):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry by squared distance, the first of equals, and that distance."""
    apart = (entries * entries).sum(axis=1) - 2 * exact_products(values, entries)
    nearest = apart.argmin(axis=1)
    return nearest, apart[np.arange(len(values)), nearest] + (values * values).sum(axis=1)


def as_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, held within the range in which distances fit 64 bits."""
    limit = isqrt((2**63 - 1) // (4 * vectors.shape[1]))
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors.astype(np.float64) * scale), -limit, limit).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            rows = batch.slice(at, BLOCK)
            vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield rows, as_integers(vectors.reshape(-1, size), scale)


def _learn(clean: DataFrame, size: int, books: list[np.ndarray], scale: int) -> list[np.ndarray]:
    """Codebooks with each used entry moved to the mean, rounded down, of the vector parts nearest to it."""
    starts = np.cumsum([book.shape[1] for book in books])[:-1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), np.int64) for book in books]
        totals = [np.zeros_like(book) for book in books]
        for _, values in _blocks(batches, size, scale):
            for part, cut in enumerate(np.split(values, starts, axis=1)):
                nearest, _ = nearest_entries(cut, books[part])
                order = np.argsort(nearest, kind="stable")
                used, first = np.unique(nearest[order], return_index=True)
                totals[part][used] += np.add.reduceat(cut[order], first, axis=0)
                counts[part] += np.bincount(nearest, minlength=len(books[part]))
        rows = [(p, e, int(counts[p][e]), totals[p][e]) for p in range(len(books)) for e in np.flatnonzero(counts[p])]
        types = [("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(types)], [n for n, _ in types])

    widest = max(book.shape[1] for book in books)
    per_entry = (
        clean.select("vector")
        .mapInArrow(sums, "part int, entry int, n long, total array<long>")
        .groupBy("part", "entry")
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(widest)]).alias("total"))
    )
    learnt = [book.copy() for book in books]
    for part, entry, n, total in per_entry.collect():
        learnt[part][entry] = [int(x) // n for x in total[: learnt[part].shape[1]]]
    return learnt


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256``: a short code for each vector.

    Components become ``floor(scale * x)`` and vectors are cut into ``parts``
    consecutive parts, equally long or, if the length doesn't divide, the first
    ones one longer. A part's codebook starts as that part of the ``entries``
    (256 at most) vectors with the smallest ids and is learnt in ``rounds``
    rounds over all vectors. ``code`` has two hex digits for each part,
    ``error`` is the squared distance to the coded vector and ``label_error``
    its sum over all rows of equal label, nulls together.

    Rows whose vector is null, empty or holds a null, NaN or infinite component
    are left out, and so are vectors of another length than that of the smallest
    id. Integers so large that distances wouldn't fit 64 bits are held at
    that bound; a label's error too large for 64 bits is null. Repeated rows
    count each time; null ids are coded and count as the largest. An
    empty table gives an empty result. Other columns are ignored.

    The table is read once a round and once at the end. Tasks send one
    sum per codebook entry, so what is shuffled and collected doesn't grow with the vectors.
    """
    tables = RunTables(vectors.sparkSession, "vector-codes")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    clean = named.filter(usable & (F.size("vector") > 0))
    by_id = [F.asc_nulls_last("vec_id"), F.asc("vector")]
    first = clean.orderBy(*by_id).first()
    if first is None:
        return clean.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in [("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string")]])
    size = len(first.vector)
    clean = clean.filter(F.size("vector") == size)
    start = as_integers(np.array([row.vector for row in clean.orderBy(*by_id).limit(entries).collect()]), scale)
    books = np.array_split(start, min(parts, size), axis=1)
    for _ in range(rounds):
        books = _learn(clean, size, books, scale)
    starts = np.cumsum([book.shape[1] for book in books])[:-1]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _blocks(batches, size, scale):
            found = [nearest_entries(cut, book) for cut, book in zip(np.split(values, starts, axis=1), books)]
            text = [bytes(row).hex() for row in np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)]
            columns = [rows.column("vec_id"), rows.column("label"), pa.array(text, pa.string()), pa.array(sum(d for _, d in found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    id_type, label_type = (clean.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    coded = tables.put(clean.mapInArrow(codes, f"vec_id {id_type}, label {label_type}, code string, error long"), "codes")
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
