"""Quality score by the labels of similar documents in a latent space.

Texts become weighted counts of three-byte runs, which a truncated singular
value decomposition maps to a few latent dimensions. The vectors of a bounded
number of labelled documents are sent to every task. There, each document is
compared with all of them, a block of documents at a time, and the closest
ones vote for their label, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm import words as W
from plantpulse.llm.tables import labelled_texts, steps, text_buffer

TERM_BITS = 12
#: A repeated word counts so much more than a three-byte run, of which texts have hundreds.
REPEAT_WEIGHT = 8
_BLOCK = 512


def term_weights(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Logarithmic counts of hashed terms, one row per text.

    Terms are three-byte runs and, under a bucket of their own, words that
    repeat the word before them.
    """
    n, size = len(offsets) - 1, 1 << TERM_BITS
    row, term = W.byte_ngrams(raw, offsets, 3, TERM_BITS)
    counts = np.bincount(row * size + term, minlength=n * size).reshape(n, size).astype(np.float32)
    words = W.find_words(raw, offsets)
    again = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    counts[:, 0] = np.bincount(words.row[1:][again], minlength=n)
    weights = np.log1p(counts)
    weights[:, 0] *= REPEAT_WEIGHT
    return weights


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Neighbours:
    """Term weights and projection of the latent space, and labelled vectors in it."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, weights: np.ndarray) -> np.ndarray:
        return _unit(_unit(weights * self.idf) @ self.projection)

    def score(self, column: pa.Array, nearest: int) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine."""
        raw, offsets = text_buffer(column)
        out = np.full(len(column), self.prior)
        k = min(nearest, len(self.labels))
        for a in range(0, len(column) if k else 0, _BLOCK):
            part = offsets[a:a + _BLOCK + 1]
            cosine = self.embed(term_weights(raw[part[0]:part[-1]], part - part[0])) @ self.vectors.T
            best = np.argpartition(cosine, len(self.labels) - k, axis=1)[:, -k:]
            vote = np.maximum(np.take_along_axis(cosine, best, 1), 0) ** 4
            total = vote.sum(1)
            share = (vote * self.labels[best]).sum(1) / np.maximum(total, 1e-12)
            out[a:a + len(part) - 1] = np.where(total > 1e-9, share, self.prior)
        return np.clip(out, 0, 1)


def fit_neighbours(weights: np.ndarray, labels: np.ndarray, dimensions: int = 64) -> Neighbours:
    """Latent space and labelled vectors of a sample's term weights.

    The decomposition is found from random projections, refined by two rounds
    of power iteration. The rows are weighed in blocks, so that the weights given
    are the only large array. Without labelled rows every score is 0.5.
    """
    if not len(labels):
        return Neighbours(np.ones(1 << TERM_BITS), np.zeros((1 << TERM_BITS, 1)), np.zeros((0, 1)), labels, 0.5)
    blocks = [weights[a:a + _BLOCK] for a in range(0, len(weights), _BLOCK)]
    idf = np.log((len(labels) + 1) / (sum((b > 0).sum(0) for b in blocks) + 1)).astype(np.float32) + 1
    basis = np.random.default_rng(5).standard_normal((weights.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(3):
        basis = np.linalg.qr(sum(x.T @ (x @ basis) for x in (_unit(b * idf) for b in blocks)))[0]
    reduced = np.concatenate([_unit(b * idf) @ basis for b in blocks])
    rotation = np.linalg.svd(reduced, full_matrices=False)[2].T[:, :dimensions]
    return Neighbours(idf, (basis @ rotation).astype(np.float32), _unit(reduced @ rotation), labels.astype(np.float32),
                      float(labels.mean()))


def fit_quality_neighbours(docs: DataFrame, labels: DataFrame, rows: int = 4_000, learn=None) -> Neighbours:
    """Learn from the ``quality`` labels of at most ``rows`` documents (about 300 bytes each once fitted)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, limit=1 << 20):
            weights = term_weights(*text_buffer(batch.column("text"))).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.tobytes() for w in weights], pa.binary()), batch.column("label")], ["w", "label"])

    sample = labelled_texts(docs, labels, "quality", rows, learn)
    table = sample.mapInArrow(weigh, "w binary, label int").toArrow()
    order = pc.sort_indices(table, [("label", "ascending"), ("w", "ascending")]).to_numpy()  # tasks finish in any order
    labels, column = table["label"].to_numpy()[order], table["w"].combine_chunks()
    del table
    weights = np.frombuffer(column.buffers()[2] or b"", np.float16).reshape(-1, 1 << TERM_BITS)[order]
    del column
    return fit_neighbours(weights, labels)


def neighbour_quality(docs: DataFrame, model: Neighbours, nearest: int = 15,
                      text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add a quality score from 0 to 1 to every row.

    Empty and null texts get the share of label 1 in the sample or a vote of
    whatever is closest; ties among neighbours are broken arbitrarily but
    alike on every run. ``score_col`` replaces an input column of that name.
    """

    @F.arrow_udf("double")
    def vote(column: pa.Array) -> pa.Array:
        parts = [model.score(s.column(0), nearest) for s in steps([pa.RecordBatch.from_arrays([column], ["text"])])]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_col, vote(F.col(text_col)))
