"""Toxicity score: a linear classifier over character n-grams scaled by naive Bayes ratios.

The features of a text are the hashed runs of four to six bytes that occur in
it, in lower case. Each is scaled by the logarithm of how much more often it
occurs in toxic than in other labelled documents, which lets a few telling
words stand out in a long text. A logistic regression on the scaled features
gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm import words as W
from plantpulse.llm.tables import labelled_texts, saved, steps, text_buffer

SIZES = (4, 5, 6)
BITS = 18


def present(raw: np.ndarray, offsets: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, feature)`` pairs in order; with ``keep``, only of the features it marks."""
    pairs = []
    for size in SIZES:
        row, feature = W.byte_ngrams(raw, offsets, size, BITS, lower=True)
        if keep is not None:
            wanted = keep[feature]
            row, feature = row[wanted], feature[wanted]
        pairs.append((row << BITS) | feature)
    ordered = np.sort(np.concatenate(pairs))
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    ordered = ordered[first]
    return ordered >> BITS, ordered & ((1 << BITS) - 1)


@dataclass
class LinearModel:
    """One weight for each feature (zero for most) and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        raw, offsets = text_buffer(column)
        row, feature = present(raw, offsets, self.weights != 0)
        margin = np.bincount(row, self.weights[feature], len(column)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def count_ratios(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int,
                 strongest: int = 20_000, smoothing: float = 1.0) -> np.ndarray:
    """Naive Bayes log-count ratio of each feature, from the documents of each class that have it.

    Features whose counts lie within three standard deviations of equal rates
    tell nothing and get 0, as do all but the ``strongest``.
    """
    if not n_toxic or not n_other:
        return np.zeros(len(toxic))
    ratio = np.log((toxic + smoothing) / (n_toxic + 2 * smoothing)) - np.log(
        (other + smoothing) / (n_other + 2 * smoothing))
    share = n_toxic / (n_toxic + n_other)
    expected = (toxic + other) * share
    surprise = np.abs(toxic - expected) / np.sqrt(expected * (1 - share) + 1)
    chosen = np.zeros(len(toxic), bool)
    chosen[np.argsort(-surprise, kind="stable")[:strongest]] = True
    return np.where(chosen & (surprise > 3), ratio, 0.0)


def fit_linear(row: np.ndarray, feature: np.ndarray, labels: np.ndarray, ratio: np.ndarray,
               penalty: float = 0.02, steps: int = 300) -> LinearModel:
    """Logistic regression on ``(row, feature)`` pairs scaled by their ratios.

    With one class or no row, every text scores the smoothed share of label 1.
    """
    y, n, features = (labels == 1).astype(float), max(len(labels), 1), len(ratio)
    share = (y.sum() + 0.5) / (len(y) + 1)
    weight, intercept, scale = np.zeros(features), float(np.log(share / (1 - share))), ratio[feature]
    sum_w, sum_i = np.full(features, 1e-8), 1e-8
    for _ in range(steps if 0 < y.sum() < len(y) else 0):
        margin = np.bincount(row, weight[feature] * scale, len(y)) + intercept
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - y
        slope = (np.bincount(feature, error[row] * scale, features) + penalty * weight) / n
        sum_w += slope**2
        sum_i += error.mean()**2
        weight -= 0.1 * slope / np.sqrt(sum_w)
        intercept -= 0.1 * error.mean() / np.sqrt(sum_i)
    return LinearModel(weight * ratio, intercept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 8_000, learn=None) -> LinearModel:
    """Learn from the ``toxic`` labels of at most ``rows`` documents."""
    sample = saved(labelled_texts(docs, labels, "toxic", rows, learn).repartition(16), "toxic-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BITS), np.int64)
        for batch in steps(batches, limit=1 << 20):
            row, feature = present(*text_buffer(batch.column("text")))
            toxic = (batch.column("label").to_numpy() == 1)[row]
            for side in (0, 1):
                seen[side] += np.bincount(feature[toxic == bool(side)], minlength=1 << BITS)
        at = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[1][at]), pa.array(seen[0][at])],
                                         ["feature", "toxic", "other"])

    seen = (sample.mapInArrow(count, "feature long, toxic long, other long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toPandas())
    sizes = dict(sample.groupBy((F.col("label") == 1).alias("toxic")).count().collect())
    toxic, other = np.zeros(1 << BITS), np.zeros(1 << BITS)
    toxic[seen["feature"]], other[seen["feature"]] = seen["toxic"], seen["other"]
    ratio = count_ratios(toxic, other, sizes.get(True, 0), sizes.get(False, 0))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, limit=1 << 20):
            row, feature = present(*text_buffer(batch.column("text")), ratio != 0)
            parts = np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p.tobytes() for p in parts], pa.binary()), batch.column("label")], ["f", "label"])

    table = sample.mapInArrow(extract, "f binary, label int").toArrow().sort_by([("label", "ascending"), ("f", "ascending")])
    parts = table["f"].to_pylist()
    row = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) // 4 for p in parts])
    return fit_linear(row, np.frombuffer(b"".join(parts), np.int32), table["label"].to_numpy(), ratio)


def toxicity(docs: DataFrame, model: LinearModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add a toxicity score from 0 to 1 to every row.

    Empty and null texts have no features and get the score of the intercept
    alone. ``score_col`` replaces an input column of that name.
    """

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        parts = [model.score(s.column(0)) for s in steps([pa.RecordBatch.from_arrays([column], ["text"])])]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_col, rate(F.col(text_col)))
