"""Quality rules: boosted trees over document statistics, and fixed limits.

Every document is described by counts over its whole text. Two fixed limits
reject very short and very repetitive documents. The others are judged by
gradient-boosted trees fitted to labelled documents. More repetition or more
symbols never raise the trees' score, whatever the labels suggest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm import words as W
from plantpulse.llm.tables import labelled_texts, steps, text_buffer

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[0x41:0x5B] = True
DIGIT = np.zeros(256, bool)
DIGIT[0x30:0x3A] = True
PUNCTUATION = np.array([b < 0x80 and chr(b) in "!\"'(),-./:;=?@[\\]^_`{}~+" for b in range(256)])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Inputs of the trees, and the direction in which the score may move with each.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
            "upper": 0, "punctuation": 0, "digits": 0, "distinct": 0, "same_as_last": -1}


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _keyed(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Keys that differ between rows: the row number in front of as much of the hash as fits."""
    bits = np.uint64(max(1, (rows - 1).bit_length()))
    return (row.astype(np.uint64) << (np.uint64(64) - bits)) | (keys >> bits)


def _surplus(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Entries of each row that equal an earlier entry of that row."""
    keyed = np.sort(_keyed(keys, row, rows))
    bits = np.uint64(64 - max(1, (rows - 1).bit_length()))
    return np.bincount((keyed[1:][keyed[1:] == keyed[:-1]] >> bits).astype(np.int64), minlength=rows)


def _repeated(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Positions of the entries that stand more than once in their row."""
    keyed = _keyed(keys, row, rows)
    ordered = np.sort(keyed)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    return np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keyed), len(twice) - 1)] == keyed)


def statistics(column: pa.Array, window: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The :data:`COUNTS` and the :data:`FEATURES` of each text, one row for each."""
    raw, offsets = text_buffer(column)
    words = W.find_words(raw, offsets, lower=False)
    n = len(offsets) - 1
    per_row = lambda flags: np.bincount(words.row[flags], minlength=n)

    wordy = W.marked(raw, ~W.WHITE)
    lead = W.marked(raw, np.arange(256) & 0xC0 != 0x80)
    breaks = np.ones(256, bool)
    breaks[0x0A] = False
    start, end = W.spans(W.marked(raw, breaks), offsets)
    line_row = np.searchsorted(offsets, start, "right") - 1
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, line_row = start[has_word], end[has_word], line_row[has_word]
    dup_lines = _surplus(W.hash_spans(raw, start, end, lower=False), line_row, n)

    runs, at = W.shingles(words, window)
    at = at[_repeated(runs, words.row[at], n)]
    covered = np.zeros(len(words.hash) + window, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window, -1)
    repeated = np.cumsum(covered)[:len(words.hash)] > 0

    again = np.zeros(len(words.hash), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    counts = np.stack([words.counts, _sums(wordy & lead, offsets), _sums(W.marked(raw, SYMBOLS), offsets),
                       dup_lines, per_row(repeated)], 1).astype(np.int64)
    total, chars = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1)
    features = np.stack([
        np.log1p(counts[:, 0]), counts[:, 1] / total, counts[:, 2] / chars,
        counts[:, 3] / np.maximum(np.bincount(line_row, minlength=n), 1), counts[:, 4] / total,
        _sums(W.marked(raw, UPPER), offsets) / chars, _sums(W.marked(raw, PUNCTUATION), offsets) / chars,
        _sums(W.marked(raw, DIGIT), offsets) / chars, 1 - _surplus(words.hash, words.row, n) / total, per_row(again) / total], 1)
    return counts, features


@dataclass
class Trees:
    """All trees in flat arrays; a leaf is its own child, so every row takes ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        node = np.repeat(self.roots[None, :], len(x), 0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = self.child[node, (x[rows, self.feature[node]] > self.threshold[node]).astype(np.int8)]
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
              bins: int = 64, rate: float = 0.2, least: float = 5.0) -> Trees:
    """Boost trees on logistic loss, splitting at quantiles of each feature.

    A feature with a direction is split only where the two sides' values obey
    it, and the values further down stay on their side of the midpoint. So
    the whole sum is monotonic in that feature. ``least`` is the smallest
    number of rows a leaf may hold. Without rows the score is 0.5 throughout.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T] if len(x) else []
    code = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], 1) if len(x) else None
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    feature, threshold, child, value, roots = [], [], [], [], []
    margin = np.full(len(y), base)

    def leaf_value(g, h):
        return -g / (h + 1.0)

    def grow(rows, g, h, level, low, high):
        node = len(feature)
        feature.append(0)
        threshold.append(np.inf)
        child.append([node, node])
        value.append(rate * float(np.clip(leaf_value(g[rows].sum(), h[rows].sum()), low, high)))
        best = (1e-6, None)
        for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * least else ():
            size = len(edges[f]) + 1
            left_g, left_h, left_n = (np.cumsum(np.bincount(code[rows, f], w, size))[:-1] for w in (g[rows], h[rows], None))
            right_g, right_h = g[rows].sum() - left_g, h[rows].sum() - left_h
            a, b = (np.clip(leaf_value(*s), low, high) for s in ((left_g, left_h), (right_g, right_h)))
            gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g[rows].sum()**2 / (h[rows].sum() + 1)
            gain[(left_n < least) | (len(rows) - left_n < least) | (directions[f] * (b - a) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], f, k, (a[k] + b[k]) / 2)
        if best[1] is not None:
            _, f, k, middle = best
            feature[node], threshold[node] = f, edges[f][k]
            right = code[rows, f] > k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                directions[f], ((low, high), (low, high)))
            child[node] = [grow(rows[~right], g, h, level + 1, *bounds[0]),
                           grow(rows[right], g, h, level + 1, *bounds[1])]
        return node

    def leaves(root, rows):
        """The margin each row gains from the tree just grown."""
        node = np.full(len(rows), root)
        links, splits, cuts = np.array(child), np.array(feature), np.array(threshold)
        for _ in range(depth):
            node = links[node, (rows[np.arange(len(rows)), splits[node]] > cuts[node]).astype(np.int8)]
        return np.array(value)[node]

    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf))
        margin += leaves(roots[-1], x)
    return Trees(np.array(feature or [0]), np.array(threshold or [np.inf]), np.array(child or [[0, 0]]),
                 np.array(value or [0.0]), np.array(roots or [0]), depth, base if len(x) else 0.0)


def fit_quality_trees(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> Trees:
    """Fit the trees to the ``quality`` labels of at most ``rows`` documents."""
    sample = labelled_texts(docs, labels, "quality", rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(statistics(batch.column("text"))[1])), batch.column("label")], ["x", "label"])

    table = sample.mapInArrow(describe, "x array<double>, label int").toPandas()
    x = np.stack(table["x"].to_list()) if len(table) else np.zeros((0, len(FEATURES)))
    order = np.lexsort((*x.T, table["label"].to_numpy()))  # tasks finish in any order
    return fit_trees(x[order], table["label"].to_numpy(float)[order], list(FEATURES.values()))


def quality_rules(docs: DataFrame, trees: Trees, threshold: float = 0.3, min_words: int = 10,
                  max_repeated: float = 20.0, text_col: str = "text", prefix: str = "") -> DataFrame:
    """Add counts, ``base_failed``, ``rule_score`` and ``kept`` to every row.

    A document fails outright with fewer than ``min_words`` words, or if more
    than ``max_repeated`` percent of its words lie in five-word runs that it
    repeats. Others are kept if the trees score them at ``threshold`` or more.
    A null text counts as empty and fails. Rows are judged one by one, so
    repeated rows get equal results. New columns replace input columns of the
    same name; ``prefix`` names them apart.
    """
    kind = "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",rule_score:double>"

    @F.arrow_udf(kind)
    def judge(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        parts = [(c, trees.score(f)) for c, f in (statistics(s.column(0)) for s in steps([batch]))]
        counts = np.concatenate([c for c, _ in parts]) if parts else np.zeros((0, len(COUNTS)), np.int64)
        score = np.concatenate([s for _, s in parts]) if parts else np.zeros(0)
        return pa.StructArray.from_arrays([*map(pa.array, counts.T), pa.array(score)], [*COUNTS, "rule_score"])

    judged = docs.withColumn("__judged", judge(F.col(text_col)))
    n, repeated = F.col("__judged.n_words"), F.col("__judged.n_repeat_words")
    failed = (n < min_words) | (100 * repeated > max_repeated * n)
    new = {f"{prefix}{c}": F.col(f"__judged.{c}") for c in (*COUNTS, "rule_score")}
    new |= {f"{prefix}base_failed": failed,
            f"{prefix}kept": ~failed & (F.col("__judged.rule_score") >= threshold)}
    return judged.withColumns(new).drop("__judged")
