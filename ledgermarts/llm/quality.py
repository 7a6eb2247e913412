"""Quality scores from compression: which of two dictionaries explains a text better?

One zstandard dictionary holds passages of texts labelled good, the other of
texts labelled bad. A text compresses better with the dictionary it resembles;
the difference of the two sizes per byte, together with the better size per
byte (repetitive text compresses suspiciously well), is calibrated to a
probability by logistic regression.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = 3
#: Bytes compressed at once: with a dictionary before them they fit into the compressor's window.
BLOCK = 1 << 20


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents for bad and good texts, and the weights of the calibration."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float]


def _compressor(passages: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    """Size of all blocks, each compressed with the whole dictionary in reach."""
    return sum(len(compressor.compress(data[at : at + BLOCK])) for at in range(0, max(1, len(data)), BLOCK))


def _size_udf(bad: bytes, good: bytes):
    """UDF: size difference per byte and smaller size per byte, over the whole text."""

    @F.pandas_udf("difference double, density double")
    def sizes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_bad, by_good = _compressor(bad), _compressor(good)
        for texts in batches:
            rows = []
            for text in texts:
                data = (text or "").encode("utf-8", "replace")
                b, g = _compressed_size(by_bad, data), _compressed_size(by_good, data)
                rows.append((10 * (b - g) / (len(data) + 16), 4 * min(b, g) / (len(data) + 16)))
            yield pd.DataFrame(rows, columns=["difference", "density"])

    return sizes


def _logistic(features: np.ndarray, labels: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    """Newton's method with a small ridge, which keeps separable classes finite."""
    weights = np.zeros(features.shape[1])
    ridge = 0.01 * np.eye(len(weights))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (row_weights * (labels - p)) - ridge @ weights
        weights += np.linalg.solve((features * (row_weights * p * (1 - p))[:, None]).T @ features + ridge, slope)
    return weights


def _passage(text: str, length: int) -> bytes:
    """A passage at a place that depends on the text, so that openings aren't all a dictionary holds."""
    data = text.encode("utf-8", "replace")
    start = zlib.crc32(data) % max(1, len(data) - length + 1)
    return data[start : start + length]


def _dictionary(passages: list[bytes], most: int) -> bytes:
    """All passages, each cut to an equal share of ``most`` bytes if need be, so that none is left out."""
    share = most // max(1, len(passages))
    return b"".join(p[:share] for p in sorted(passages))


def fit_quality(
    docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, dictionary_bytes: int = 1 << 19, passage_bytes: int = 1024
) -> QualityModel | None:
    """Fit a model on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are left
    out). At most ``rows_per_class`` documents of each label are drawn by a hash
    of their id. A third of them fill the dictionaries, at most
    ``dictionary_bytes`` each, with a passage of every document; the rest calibrate the score, weighted to the
    labels' true shares. Returns None if a label has fewer than three documents.
    """
    shares = {r.quality: r["count"] for r in labels.filter("quality IN (0, 1)").groupBy("quality").count().collect()}
    ids = [labels.filter(F.col("quality") == q).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(ids[0].union(ids[1])), "doc_id").filter("text <> ''")
    sample = sample.withColumn("builds", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0)

    passage = F.udf(lambda text: _passage(text, passage_bytes), "binary")
    built = sample.filter("builds").select("quality", passage("text").alias("passage")).collect()
    contents = [_dictionary([bytes(r.passage) for r in built if r.quality == q], dictionary_bytes) for q in (0, 1)]
    if not all(len(c) > 8 for c in contents):
        return None
    rows = sample.filter("NOT builds").select("quality", _size_udf(*contents)("text").alias("s")).select("quality", "s.*").toPandas()
    label = rows["quality"].to_numpy(float)
    if not 0 < label.sum() < len(label):
        return None
    features = np.column_stack([np.ones(len(rows)), rows["difference"], rows["density"]])
    good = shares[1] / (shares[0] + shares[1])
    row_weights = np.where(label == 1, good / label.mean(), (1 - good) / (1 - label.mean()))
    return QualityModel(*contents, tuple(_logistic(features, label, row_weights)))


def _probability(model: QualityModel) -> Column:
    bias, difference, density = map(float, model.weights)
    return 1 / (1 + F.exp(-(F.col("s.difference") * difference + F.col("s.density") * density + bias)))


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, score, predicted``.

    ``score`` is the probability that the whole text is good and ``predicted``
    is 1 from ``threshold`` on. Null and empty texts get the score of an empty
    text; without a model every score is 0.5. Other columns are ignored.
    """
    if model is None:
        scored = docs.select("doc_id", F.lit(0.5).alias("score"))
    else:
        scored = docs.select("doc_id", _size_udf(model.bad, model.good)("text").alias("s")).select("doc_id", _probability(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns, whatever these are called."""
    if model is None:
        return docs
    rows = docs.select(F.struct("*").alias("row"), _size_udf(model.bad, model.good)("text").alias("s"))
    return rows.filter(_probability(model) >= threshold).select("row.*")
