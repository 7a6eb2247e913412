"""Document scores from a masked language model: how well both sides predict each character.

A small network sees the two characters before and after a masked one and gives
a distribution over the alphabet. The sum of the true characters' conditional
log-probabilities is the document's pseudo-log-likelihood. Rare characters share
a class; each adds its own log-probability within it, from the corpus counts.

The model learns from window counts of the whole corpus: every part of the
corpus trains on its own counts from common weights, and the weights are then
averaged, for a few rounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermarts.llm.storage import RunTables

#: Character classes: 0 beyond the text, 1 any rare character, the others one frequent character each.
CLASSES, HIDDEN = 64, 16
NEIGHBOURS = (-2, -1, 1, 2)
#: Characters handled at once, which bounds a task's memory.
_SLICE = 1 << 19
_SHAPES = [(len(NEIGHBOURS), CLASSES, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]


@dataclass(frozen=True)
class CharacterModel:
    """The frequent characters' code points in class order from 2, the network's weights in one array, and the rare characters' counts."""

    alphabet: tuple[int, ...]
    weights: np.ndarray
    rare: dict[int, int]

    def within_class(self) -> np.ndarray:
        """Log-probability of every code point within its class; one is added to each count, and one unseen character counts once."""
        total = sum(self.rare.values()) + len(self.rare) + 1
        own = np.full(0x110000, -np.log(total))
        own[list(self.alphabet)] = 0
        own[np.array(list(self.rare), int)] = np.log((np.array(list(self.rare.values()), float) + 1) / total)
        return own


def _code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)


def _classes(points: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    order = np.argsort(alphabet)
    at = np.minimum(np.searchsorted(alphabet, points, sorter=order), len(alphabet) - 1)
    return np.where(alphabet[order[at]] == points, order[at] + 2, 1).astype(np.int32)


def _windows(texts: list, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Padded class sequences, positions of their real characters and the index of the text they belong to.

    Long texts come in several slices that overlap, so every window is whole.
    """
    for i, text in enumerate(texts):
        points = _code_points(text)
        for start in range(0, len(points), _SLICE):
            lead = min(start, 2)
            part = points[start - lead : start + _SLICE + 2]
            size = min(_SLICE, len(points) - start)
            padded = np.zeros(len(part) + 4, np.int32)
            padded[2:-2] = _classes(part, alphabet)
            yield padded, np.arange(2 + lead, 2 + lead + size), i


def _gathered(texts: list, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_windows``, with short texts put together: classes, positions, owner of each position."""
    parts, places, owners, length = [], [], [], 0
    for padded, positions, i in _windows(texts, alphabet):
        parts.append(padded)
        places.append(positions + length)
        owners.append(np.full(len(positions), i))
        length += len(padded)
        if length >= _SLICE:
            yield np.concatenate(parts), np.concatenate(places), np.concatenate(owners)
            parts, places, owners, length = [], [], [], 0
    if parts:
        yield np.concatenate(parts), np.concatenate(places), np.concatenate(owners)


def _unpacked(weights: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([np.prod(s) for s in _SHAPES])
    return [w.reshape(s) for w, s in zip(np.split(weights, ends[:-1]), _SHAPES)]


def _forward(weights: np.ndarray, context: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and log-probabilities of all classes for each context."""
    inputs, bias, outputs, base = _unpacked(weights)
    hidden = inputs[0][context[0]]
    for table, classes in zip(inputs[1:], context[1:]):
        hidden += table[classes]
    hidden = np.tanh(hidden + bias)
    logits = hidden @ outputs + base
    logits -= logits.max(axis=1, keepdims=True)
    return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _gradient(weights: np.ndarray, context: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """Gradient of the mean negative log-probability of ``target``."""
    outputs = _unpacked(weights)[2]
    hidden, logp = _forward(weights, context)
    error = np.exp(logp)
    error[np.arange(len(target)), target] -= 1
    error /= len(target)
    back = (error @ outputs.T) * (1 - hidden**2)
    inputs = np.stack([np.eye(CLASSES, dtype=np.float32)[c].T @ back for c in context])
    return np.concatenate([inputs.ravel(), back.sum(axis=0), (hidden.T @ error).ravel(), error.sum(axis=0)])


def train(weights: np.ndarray, codes: np.ndarray, counts: np.ndarray, steps: int, rate: float, seed: int) -> np.ndarray:
    """Adam steps on windows drawn in proportion to their counts."""
    rng, upto = np.random.default_rng(seed), np.cumsum(counts)
    weights = weights.astype(np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        drawn = codes[np.searchsorted(upto, rng.integers(0, upto[-1], 2048), side="right")]
        slots = [drawn >> 6 * k & 63 for k in range(5)]
        slope = _gradient(weights, slots[:2] + slots[3:], slots[2])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _part_trainer(start: np.ndarray, steps: int, rate: float, seed: int):
    def train_part(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("code")
        learnt = train(start, rows["code"].to_numpy(), rows["n"].to_numpy(), steps, rate, seed)
        return pd.DataFrame({"weights": [learnt.astype(float).tolist()], "n": [int(rows["n"].sum())]})

    return train_part


def fit_characters(docs: DataFrame, rounds: int = 3, steps: int = 150, rate: float = 0.02) -> CharacterModel | None:
    """Fit the network on all texts; None if there is no text.

    The frequent characters and all five-character windows are counted over the
    whole table, per task, so counts grow with the corpus and stay distributed.
    Only the averaged weights, a few thousand numbers, and one count for each
    different character reach the driver.
    """
    tables = RunTables(docs.sparkSession, "likelihood")

    def count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(0x110000, np.int64)
            for text in batch.column(0).to_pylist():
                counted = np.bincount(_code_points(text))
                total[: len(counted)] += counted
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["point", "n"])

    points = docs.select("text").mapInArrow(count_characters, "point long, n long").groupBy("point").agg(F.sum("n").alias("n"))
    counts = sorted(((r.point, r.n) for r in points.collect()), key=lambda c: (-c[1], c[0]))
    alphabet, rare = tuple(point for point, _ in counts[: CLASSES - 2]), dict(counts[CLASSES - 2 :])
    if not alphabet:
        return None

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, known = TaskContext.get().partitionId(), np.array(alphabet)
        for batch in batches:
            for classes, at, _ in _gathered(batch.column(0).to_pylist(), known):
                codes = sum(classes[at + k - 2] << 6 * k for k in range(5))
                codes, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), task, np.int32)), pa.array(codes.astype(np.int32)), pa.array(n)], ["part", "code", "n"])

    windows = docs.select("text").mapInArrow(count_windows, "part int, code int, n long")
    windows = tables.put(windows.groupBy("part", "code").agg(F.sum("n").alias("n")), "windows")
    weights = np.random.default_rng(3).normal(0, 0.1, sum(int(np.prod(s)) for s in _SHAPES)).astype(np.float32)
    for turn in range(rounds):
        train_part = _part_trainer(weights, steps, rate / (turn + 1), turn)
        trained = windows.groupBy("part").applyInPandas(train_part, "weights array<double>, n long")
        values = trained.select("n", F.posexplode("weights").alias("place", "value"))
        mean = values.groupBy("place").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value"))
        weights = np.array([r.value for r in sorted(mean.collect(), key=lambda r: r.place)], np.float32)
    return CharacterModel(alphabet, weights, rare)


def score_likelihood(docs: DataFrame, model: CharacterModel | None) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, per_token``: one row per row of ``docs``.

    Tokens are lower-cased characters. ``per_token`` compares documents of
    different lengths and is null for null and empty texts, whose sum is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0).cast("long").alias("n_tokens"), F.lit(0.0).alias("log_likelihood"), F.lit(None).cast("double").alias("per_token"))

    @F.pandas_udf("n long, total double")
    def likelihood(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, own = np.array(model.alphabet), model.within_class()
        for texts in batches:
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for i, text in enumerate(texts):
                points = _code_points(text)
                total[i] = sum(own[points[at : at + _SLICE]].sum() for at in range(0, len(points), _SLICE))
            for classes, positions, owners in _gathered(texts.tolist(), known):
                for start in range(0, len(positions), 1 << 14):  # small enough for the processor's cache
                    at, owner = positions[start : start + (1 << 14)], owners[start : start + (1 << 14)]
                    _, logp = _forward(model.weights, [classes[at + k] for k in NEIGHBOURS])
                    total += np.bincount(owner, logp[np.arange(len(at)), classes[at]], len(texts))
                    n += np.bincount(owner, minlength=len(texts))
            yield pd.DataFrame({"n": n, "total": total})

    scored = docs.select("doc_id", likelihood("text").alias("s"))
    return scored.select("doc_id", F.col("s.n").alias("n_tokens"), F.col("s.total").alias("log_likelihood"), F.try_divide("s.total", "s.n").alias("per_token"))
