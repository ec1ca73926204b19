"""Token ids of text pieces, remembered from one batch of texts to the next."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from plantpulse.llm import words as W


class PieceMemory:
    """Encodes texts piece by piece, and only pieces that are not in memory.

    ``encode`` gives the ids of each of ``at_once`` pieces or fewer. The memory
    starts anew when it holds more than ``most`` pieces.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 1_500_000, at_once: int = 4096):
        self.encode, self.most, self.at_once = encode, most, at_once
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        lists = [ids for a in range(0, len(pieces), self.at_once) for ids in self.encode(pieces[a:a + self.at_once])]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.begins, self.sizes = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.begins, begins), (self.sizes, sizes)))

    def look_up(self, raw: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's begin.

        ``starts`` marks the bytes at which pieces begin, besides the first one of each text.
        """
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        # a text's last character begins no piece with the next text's first
        starts[offsets[1:-1][offsets[1:-1] > 0] - 1] = False
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(starts)
        end = np.append(start[1:], len(raw))
        hashes = W.hash_spans(raw, start, end, lower=False)
        keys, one = np.unique(hashes, return_index=True)
        if len(self.keys) > self.most:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        data = raw.tobytes()
        self._learn(keys[new], [data[a:b].decode() for a, b in zip(start[one[new]].tolist(), end[one[new]].tolist())])
        at, ends = W.runs(self.begins, self.sizes, np.searchsorted(self.keys, hashes))
        return self.ids[at], np.append(0, ends)[np.searchsorted(start, offsets)]
