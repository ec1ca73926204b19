"""Packing of whole documents into as few token sequences as possible.

A sequence has several capacities: tokens, documents, and the cost of
attention, which grows with the square of each document's length. Documents
are placed longest first. Each goes to the open sequence that has room in every
respect and that it leaves with the smallest rest, measured as the weighted
norm of what remains of all capacities.

Every task packs the documents that it reads. Its last sequences are not full,
so the documents in them are packed once more, together with those of other
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm.packing import Encoder
from plantpulse.llm.tables import saved, steps

#: Tokens that a task packs at a time.
BLOCK_TOKENS = 8_000_000
PLACED = pa.schema({"id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
                    "sequence_id": pa.int64(), "offset": pa.int64(), "open": pa.bool_()})
PLACED_DDL = ("id long, piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean")


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each rest counts when sequences are compared.

    ``attention`` is the sum of squared piece lengths. The defaults for
    documents and attention are what a sequence full of tokens can reach at most.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The number of the sequence that each piece goes to; pieces must fit into an empty one."""
    limits, weights = capacity.limits, np.array(capacity.weights) / capacity.limits ** 2
    order, bins = np.argsort(-lengths, kind="stable"), np.zeros(len(lengths), np.int64)
    sizes, counts = np.unique(lengths, return_counts=True)
    rest, names, used, opened, at = np.empty((3, 1024)), np.empty(1024, np.int64), 0, 0, 0
    for size, count in zip(sizes[::-1].tolist(), counts[::-1].tolist()):
        need = np.array([size, 1, size ** 2], float)
        while count:
            after = rest[:, :used] - need[:, None]
            fits = np.flatnonzero((after >= 0).all(0))
            if len(fits):
                chosen = fits[np.argmin(weights @ after[:, fits] ** 2)]
            else:
                if used == len(names):
                    rest, names = np.concatenate([rest, rest], 1), np.concatenate([names, names])
                rest[:, used], names[used] = limits, opened
                chosen, used, opened = used, used + 1, opened + 1
            # the chosen sequence stays the best one for pieces of this length as long as they fit
            several = min(count, int((rest[:, chosen] // need).min()))
            bins[order[at:at + several]] = names[chosen]
            rest[:, chosen] -= several * need
            at, count = at + several, count - several
            if rest[:, chosen].min() < 1:
                used -= 1
                rest[:, chosen], names[chosen] = rest[:, used], names[used]
    return bins


def _place(pieces: list[tuple], first: int, capacity: Capacity, final: bool) -> Iterator[pa.RecordBatch]:
    """Pack pieces ``(id, piece, start, ids)``; sequences are numbered from ``first``.

    Unless this is final, sequences with room for a 64th of their tokens or more stay open.
    """
    lengths = np.array([len(p[3]) // 4 for p in pieces], np.int64)
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    total = np.bincount(bins, lengths).astype(np.int64)
    ends = np.cumsum(lengths[order])
    offset = ends - lengths[order] - (np.cumsum(total) - total)[bins[order]]
    loose = (total <= capacity.tokens - capacity.tokens // 64) & (not final)
    for a in range(0, len(order), 4096):
        own = order[a:a + 4096]
        id_, piece, start, ids = zip(*(pieces[i] for i in own.tolist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip((id_, piece, start, lengths[own], ids, first + bins[own], offset[a:a + 4096],
                                             loose[bins[own]]), PLACED.types)], schema=PLACED)


def _blocks(pieces: Iterator[tuple], capacity: Capacity, final: bool) -> Iterator[pa.RecordBatch]:
    """Pack a task's pieces a block at a time."""
    # sequences of both rounds and of all tasks get different numbers
    first = (TaskContext.get().partitionId() * 2 + final) << 32
    block, tokens = [], 0
    for piece in pieces:
        block.append(piece)
        tokens += len(piece[3]) // 4
        if tokens >= BLOCK_TOKENS:
            yield from _place(block, first, capacity, final)
            first, block, tokens = first + len(block), [], 0
    if block:
        yield from _place(block, first, capacity, final)


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def fit_sequences(docs: DataFrame, tokenizer: str, end_id: int, capacity: Capacity = Capacity(),
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all documents in sequences, cutting only those that are longer than one.

    Each document is encoded with the tokenizer file at the path ``tokenizer``
    and closed with ``end_id``; a null or empty text is that id alone. Of a
    longer document all pieces are full sequences but the first. A piece has
    its document's id, its number ``piece`` from 0, its ``start`` and
    ``length`` there, its ``ids`` as little-endian 32-bit numbers, and its
    ``sequence_id`` and ``offset``. Repeated rows are packed as often as they
    occur.
    """
    if capacity.limits[2] < capacity.tokens ** 2:
        # a full sequence would exceed the cost of attention
        longest = int(capacity.limits[2] ** 0.5)
    else:
        longest = capacity.tokens

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in steps(batches):
            ids, first = _encoder(tokenizer).encode(batch.column("text"))
            for doc, a, b in zip(batch.column("id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                own, size, start, piece = np.append(ids[a:b], np.uint32(end_id)).astype("<u4"), b - a + 1, 0, 0
                while start < size:
                    stop = start + ((size - start) % longest or longest)
                    yield doc, piece, start, own[start:stop].tobytes()
                    start, piece = stop, piece + 1

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("id", "piece", "start", "ids")))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    placed = saved(texts.mapInArrow(lambda batches: _blocks(encode(batches), capacity, False), PLACED_DDL), "sequences")
    loose = placed.where("open").select("id", "piece", "start", "length", "ids")
    tokens = loose.agg(F.sum("length")).first()[0] or 0
    packed = loose.drop("length").coalesce(-(-tokens // BLOCK_TOKENS) or 1).mapInArrow(
        lambda batches: _blocks(again(batches), capacity, True), PLACED_DDL)
    return placed.where("not open").unionByName(packed).drop("open").withColumnRenamed("id", id_col)
