"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Space and the characters U+0009 to U+000D separate words.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits separates words.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Lower case for A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_SPAN = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_random = np.random.default_rng(20240131)
_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIER = [np.uint64(int(x) | 1) for x in _random.integers(1, 1 << 63, 64, dtype=np.uint64)]


def _powers(base: int) -> np.ndarray:
    factors = np.full(_SPAN + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def marked(raw: np.ndarray, table: np.ndarray) -> np.ndarray:
    """True where a byte's entry in a table of 256 booleans is true."""
    return np.frombuffer(raw.tobytes().translate(table.tobytes()), bool)


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``, which ascend and do not overlap.

    Each byte adds its value times a power of the base (modulo 2**64), so one
    running sum over the bytes serves all spans; long spans add up over blocks.
    """
    out = np.zeros(len(start), np.uint64)
    value = _VALUE[LOWER] if lower else _VALUE
    for a in range(0, len(raw), _SPAN):
        b = min(a + _SPAN, len(raw))
        i, j = np.searchsorted(end, a, "right"), np.searchsorted(start, b, "left")
        if i >= j:
            continue
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(np.take(value, raw[a:b], mode="clip") * _UP[:b - a], out=total[1:])
        s, e = np.maximum(start[i:j], a) - a, np.minimum(end[i:j], b) - a
        part = (total[e] - total[s]) * _DOWN[s]
        if start[i] < a:
            part[:1] *= np.uint64(pow(_BASE, int(a - start[i]), 1 << 64))
        out[i:j] += part
    return mix(out ^ (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words in text order: byte spans, row numbers and hashes; ``first`` has each row's first word."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of true bytes, cut where a row ends."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def find_words(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE,
               lower: bool = True) -> Words:
    start, end = spans(marked(raw, ~separators), offsets)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, row, hash_spans(raw, start, end, lower), first)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and the run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h += words.hash[k:k + n] * MULTIPLIER[k]
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mix(h[at]), at


def byte_ngrams(raw: np.ndarray, offsets: np.ndarray, size: int, bits: int,
                lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket (below ``2**bits``) of every run of ``size`` bytes, 8 at most, within a row."""
    n = len(raw) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if lower:
        raw = np.frombuffer(raw.tobytes().translate(LOWER.tobytes()), np.uint8)
    key = np.full(n, size, np.uint64)
    for k in range(size):
        key <<= np.uint64(8)
        key |= raw[k:k + n]
    key *= np.uint64(0x9FB21C651E98DF25)
    key >>= np.uint64(64 - bits)
    rows = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - size + 1, 0))
    inside = np.ones(n, bool)
    for back in range(1, size):
        ends = offsets[1:-1] - back
        inside[ends[(ends >= 0) & (ends < n)]] = False
    return rows, key[inside].astype(np.int64)


def runs(begins: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of chosen runs of an array put one after the other, and where each run then ends."""
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(begins[which] - (ends - lengths), lengths), ends
