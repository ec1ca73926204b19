"""Alignment of two tokenizations of the same texts.

Both tokenizers cut a text's bytes into tokens without gaps. So where a token
starts, exactly one token of the other side covers that place. Looked up from
both sides, these are all pairs of tokens that overlap. Where tokens of both
sides end at the same place, a group of tokens ends that stand for the same
bytes.

How often two tokens are linked in the whole corpus is counted over blocks of
documents: each block sends its distinct pairs once, and gets their counts back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm import words as W
from plantpulse.llm.packing import Encoder
from plantpulse.llm.piece_memory import PieceMemory
from plantpulse.llm.tables import saved, steps, text_buffer

STEP_BYTES = 1 << 20
#: Text whose pairs are counted together before they are sent.
BLOCK_BYTES = 16 << 20
SPACE = "▁"
_PER_DOC = ("ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
BLOCKS = ("block long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, pairs array<long>, pair_docs array<long>, docs binary, links binary")


class Side:
    """One tokenizer: the ids of texts with a blank in front, and the bytes of each id."""

    def __init__(self, ids_of, decoded: list[bytes]):
        self.ids_of = ids_of
        self.sizes = np.array([len(b) for b in decoded])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(decoded), np.uint8)
        digits = np.array([str(i) for i in range(len(decoded))], "S")
        self.digits = digits.view(np.uint8).reshape(len(decoded), -1)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return self.data[W.runs(self.begins, self.sizes, ids)[0]].tobytes()


def byte_level_side(path: str) -> Side:
    """A byte-level BPE tokenizer file; names of special tokens in texts are ordinary text."""
    encoder = Encoder(path, plain=True)
    # printable bytes stand for themselves, the others for the characters from 256 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    tokens = [encoder.tokenizer.id_to_token(i) or "" for i in range(encoder.tokenizer.get_vocab_size())]
    return Side(encoder.encode, [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens])


def piece_side(path: str) -> Side:
    """A SentencePiece model that puts a blank in front of a text by itself.

    Its pieces never go on after the end of a word, so texts are encoded word
    by word, and only words that are not in memory.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError(f"{path} has pieces of several words")
    blank = [model.piece_to_id(SPACE)]
    # the model puts the first blank back, but not in front of nothing
    memory = PieceMemory(lambda words: [ids or blank for ids in model.encode([w[1:] for w in words], num_threads=1)])

    def ids_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = text_buffer(column)
        starts = raw == 0x20
        starts[1:] &= raw[:-1] != 0x20
        return memory.look_up(raw, offsets, starts)

    return Side(ids_of, [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                         else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])


@lru_cache(1)
def _sides(a: str, b: str) -> tuple[Side, Side]:
    """Both tokenizers, loaded once by each Python worker."""
    return byte_level_side(a), piece_side(b)


def covering(doc_a: np.ndarray, end_a: np.ndarray, doc_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, as positions in both sides.

    Ends are places in all texts put one after the other, so they ascend.
    """
    frames = [pd.DataFrame({"start": np.append(0, end)[:-1], "doc": doc, name: np.arange(len(end))})
              for name, doc, end in (("a", doc_a, end_a), ("b", doc_b, end_b))]
    from_a = pd.merge_asof(frames[0], frames[1], on="start", by="doc")
    from_b = pd.merge_asof(frames[1], frames[0].assign(at=frames[0]["start"]), on="start", by="doc")
    # two tokens that start together were found from the first side
    from_b = from_b[from_b["at"].to_numpy() < from_b["start"].to_numpy()]
    return (np.concatenate([from_a["a"].to_numpy(), from_b["a"].to_numpy()]),
            np.concatenate([from_a["b"].to_numpy(), from_b["b"].to_numpy()]))


def _written(side: Side, ids: np.ndarray, last: np.ndarray, close: str) -> np.ndarray:
    """Decimal ids padded with zero bytes, each with a comma or, where ``last``, with ``close``."""
    mark = np.where(last, ord(close), ord(",")).astype(np.uint8)[:, None]
    return np.concatenate([side.digits[ids], mark], 1)


def align(texts: pa.Array, a: Side, b: Side) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text the columns of :func:`align_tokens` that need no corpus counts, and its links.

    Links are ``(pair, text, how many)`` in order, with a pair's ids in one number.
    """
    spaced = pc.binary_join_element_wise(pa.scalar(""), texts.cast(pa.string()), pa.scalar(" "))
    spaced = pc.if_else(pc.equal(pc.binary_length(spaced), 1), "", pc.fill_null(spaced, ""))
    raw, offsets = text_buffer(spaced)
    data, rows = raw.tobytes(), len(offsets) - 1
    ids, docs, ends, same = [], [], [], np.ones(rows, bool)
    for side in (a, b):
        own, first = side.ids_of(spaced)
        joined, upto = side.bytes_of(own), np.append(0, np.cumsum(side.sizes[own]))[first].tolist()
        same &= [joined[x:y] == data[v:w] for x, y, v, w in zip(upto, upto[1:], offsets.tolist(), offsets[1:].tolist())]
        ids.append(own)
        docs.append(np.repeat(np.arange(rows), np.diff(first)))
    for k, side in enumerate((a, b)):
        ids[k], docs[k] = ids[k][same[docs[k]]], docs[k][same[docs[k]]]
        ends.append(np.cumsum(side.sizes[ids[k]]))
    counts = [np.bincount(d, minlength=rows) for d in docs]
    left, right = covering(docs[0], ends[0], docs[1], ends[1])
    # tokens of both sides in order: each group's of the first, then of the second
    last = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
    group = [np.cumsum(x) - x for x in last]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    width = max(a.digits.shape[1], b.digits.shape[1]) + 1
    written = np.concatenate([np.pad(_written(side, i, end, close), ((0, 0), (width - side.digits.shape[1] - 1, 0)))
                              for side, i, end, close in ((a, ids[0], last[0], "|"), (b, ids[1], last[1], ";"))])[order].tobytes()
    cuts = (np.append(0, np.cumsum(counts[0] + counts[1])) * width).tolist()
    digests = ["" if x == y else hashlib.sha256(written[x:y].translate(None, b"\0")[:-1]).hexdigest()
               for x, y in zip(cuts, cuts[1:])]
    pair = ids[0][left].astype(np.int64) << 32 | ids[1][right].astype(np.int64)
    known, number = np.unique(pair, return_inverse=True)
    keys, many = np.unique(number * rows + docs[0][left], return_counts=True)
    return ({"n_a": counts[0], "n_b": counts[1], "n_groups": np.bincount(docs[0][last[0]], minlength=rows),
             "n_links": np.bincount(docs[0][left], minlength=rows), "groups_sha256": np.array(digests, object)},
            (known[keys // max(rows, 1)], keys % max(rows, 1), many))


def _block(number: int, parts: list) -> pa.RecordBatch:
    """One row for a block: its documents, its distinct pairs in order, and which documents have them."""
    ids, columns, links = zip(*parts)
    before = np.cumsum([0, *map(len, ids)])
    pair, doc, many = (np.concatenate(x) for x in zip(*((p, d + k, m) for (p, d, m), k in zip(links, before))))
    order = np.argsort(pair, kind="stable")
    pairs, held = np.unique(pair, return_counts=True)
    row = {"block": number, "ids": [i for own in ids for i in own],
           **{c: np.concatenate([x[c] for x in columns]) for c in _PER_DOC[1:]}, "pairs": pairs, "pair_docs": held,
           "docs": doc[order].astype(np.int32).tobytes(), "links": many[order].astype(np.int32).tobytes()}
    kinds = {"block": pa.int64(), "groups_sha256": pa.list_(pa.string()), "docs": pa.binary(), "links": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(c, pa.list_(pa.int64()))) for c, v in row.items()], list(row))


def _align_blocks(a: str, b: str):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for step in steps(batches, limit=STEP_BYTES):
            parts.append((step.column("id").to_pylist(), *align(step.column("text"), *_sides(a, b))))
            size += len(text_buffer(step.column("text"))[0])
            if size >= BLOCK_BYTES:
                yield _block(number, parts)
                number, parts, size = number + 1, [], 0
        if parts:
            yield _block(number, parts)
    return blocks


def _sum_up(key, block: pa.Table, answer: pa.Table) -> pa.Table:
    """Add up the corpus counts of each document's links."""
    row = {c: block[c][0] for c in block.column_names}
    answer = answer.sort_by("pair")
    rows = len(row["ids"])
    held = row["pair_docs"].values.to_numpy()
    doc, many = (np.frombuffer(row[c].as_py(), np.int32) for c in ("docs", "links"))
    count, best = (np.repeat(answer[c].to_numpy(), held) for c in ("count", "best"))
    # sums stay whole numbers beyond what a float can hold
    total = np.zeros(rows, np.int64)
    np.add.at(total, doc, many * count)
    return pa.table({**{c: row[c].values for c in _PER_DOC}, "n_best": np.bincount(doc, many * best, rows).astype(np.int64),
                     "count_sum": total})


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's tokens of two tokenizers, and say how usual its links are.

    ``byte_level`` is the path of a byte-level BPE file (side A), ``pieces`` of
    a SentencePiece model (side B). Both encode the text with a blank in front.
    Returns ``id_col``; the tokens ``n_a`` and ``n_b``; ``n_groups``, the
    smallest groups of tokens that stand for the same bytes, and
    ``groups_sha256`` of them, written as ``a1,a2|b1;a3|b2,b3``; ``n_links``,
    the pairs of overlapping tokens. Two ids' count is the number of documents
    in which they are linked: ``count_sum`` adds it up over all links, and
    ``n_best`` counts the links whose count no other has with the same A id.

    A text that is null or empty, or that either side does not give back byte
    for byte, has no tokens: its numbers are 0 and its digest is empty.
    Repeated rows count as separate documents.
    """
    blocks = saved(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                   .mapInArrow(_align_blocks(byte_level, pieces), BLOCKS), "aligned-blocks", group_rows=1)
    asked = (blocks.select(F.col("block").alias("of_block"), F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p"))
             .select("of_block", F.col("p.pairs").alias("pair"), F.col("p.pair_docs").alias("n")))
    counts = saved(asked.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("a")).agg(F.max("count").alias("highest"))
    counts = (counts.withColumn("a", first).join(highest, "a")
              .select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    answers = asked.join(counts, "pair").select("of_block", "pair", "count", "best")
    summed = (blocks.groupBy("block").cogroup(answers.groupBy("of_block"))
              .applyInArrow(_sum_up, "ids long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                     "n_best long, count_sum long"))
    return summed.withColumnRenamed("ids", id_col)
