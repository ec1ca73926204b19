"""Encoding with a subword vocabulary by suffix-array matching, and decoding.

The words of a batch of texts that are not known from earlier ones are put one
after the other and their suffixes sorted. Two binary searches for each piece of the vocabulary then
find all the places where it stands. These occurrences are the edges of a
graph over character positions. Starting from single characters, every word
takes its best edge that joins two neighbouring pieces, until none is left.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm.piece_memory import PieceMemory
from plantpulse.llm.tables import steps, text_buffer

SPACE = "▁"
#: Text that is encoded at a time, and new words whose suffixes are sorted together.
STEP_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 16
#: Words up to this many characters are relaxed side by side, longer ones each on its own.
SHORT = 64


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece byte-pair model, as code points, with their ids and the order of their scores, best first."""

    model: sentencepiece.SentencePieceProcessor
    chars: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    order: np.ndarray
    single: dict[int, int]
    byte_ids: np.ndarray
    decoded: list[bytes]
    spans_words: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = range(model.vocab_size())
        pieces = [model.id_to_piece(i) for i in count]
        normal = [i for i in count if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        longer = [i for i in normal if len(pieces[i]) > 1]
        lengths = np.array([len(pieces[i]) for i in longer])
        chars = np.full((len(longer), lengths.max()), -1, np.int64)
        for row, i in zip(chars, longer):
            row[:len(pieces[i])] = [ord(c) for c in pieces[i]]
        decoded = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                   else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        return cls(model, chars, lengths, np.array(longer), np.unique([-model.get_score(i) for i in longer], return_inverse=True)[1],
                   {ord(pieces[i]): i for i in normal if len(pieces[i]) == 1},
                   np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]), decoded,
                   any(SPACE in pieces[i].lstrip(SPACE) for i in longer))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` or more characters that follow.

    The first sort takes as many characters as fit into a number, and each
    further one twice as many, from the ranks before it.
    """
    known = np.unique(codes)
    rank = np.searchsorted(known, codes) + 1
    bits = int(len(known)).bit_length()
    length = min(63 // bits, depth)
    key = np.zeros(len(codes), np.int64)
    for k in range(length):
        key <<= bits
        key[:len(codes) - k] |= rank[k:]
    while length < depth:
        _, rank = np.unique(key, return_inverse=True)
        key = rank * (len(codes) + 2)
        key[:-length] += rank[length:] + 1
        length *= 2
    return np.argsort(key)


def occurrences(codes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Edges: start positions, ascending, and the number of the piece that stands there."""
    width = vocabulary.chars.shape[1]
    order = suffix_array(codes, width)
    padded = np.concatenate([codes, np.full(width, -2)])
    inside = np.arange(width) < vocabulary.lengths[:, None]
    bounds = []
    for equal_is_below in (False, True):
        low, high = np.zeros(len(vocabulary.ids), np.int64), np.full(len(vocabulary.ids), len(codes))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(codes) - 1)
            text = padded[order[middle][:, None] + np.arange(width)]
            differs = (text != vocabulary.chars) & inside
            at = differs.argmax(1)[:, None]
            below = np.take_along_axis(text, at, 1)[:, 0] < np.take_along_axis(vocabulary.chars, at, 1)[:, 0]
            below = np.where(differs.any(1), below, equal_is_below) & (low < high)
            high = np.where(below | (low >= high), high, middle)
            low = np.where(below, middle + 1, low)
        bounds.append(low)
    sizes = bounds[1] - bounds[0]
    piece = np.repeat(np.arange(len(sizes)), sizes)
    start = order[np.repeat(bounds[0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    by_position = np.argsort(start)
    return start[by_position], piece[by_position]


def _relax_long(edges: list[tuple[int, int, int, int]], after: np.ndarray, token: np.ndarray) -> None:
    """Join the pieces of one long word; an edge waits for the moment its two halves meet."""
    halves = {(edge[1], edge[2]): edge for edge in edges}
    before = {int(after[s]): s for s in {e[1] for e in edges} | {e[2] - 1 for e in edges}}
    ready = [e for e in edges if after[after[e[1]]] == e[2] and after[e[1]] < e[2]]
    heapq.heapify(ready)
    gone = set()
    while ready:
        _, start, end, piece = heapq.heappop(ready)
        middle = int(after[start])
        if start in gone or middle >= end or after[middle] != end:
            continue
        gone.add(middle)
        after[start], token[start], token[middle] = end, piece, -1
        before[end] = start
        for a, b in ((before.get(start), end), (start, int(after[end]) if end < len(after) else -1)):
            if a is not None and (a, b) in halves and a not in gone:
                heapq.heappush(ready, halves[a, b])


def relax(word: np.ndarray, size: np.ndarray, start: np.ndarray, end: np.ndarray, piece: np.ndarray,
          worse: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Join neighbouring pieces along the edges, best score first, then leftmost.

    ``token`` has each character's own piece and receives the joined ones;
    where a piece swallowed a character, it becomes -1.
    """
    after = np.arange(1, len(token) + 2)
    long = size[word[start]] > SHORT
    for w in np.unique(word[start[long]]).tolist():
        own = np.flatnonzero(long & (word[start] == w))
        _relax_long(list(zip(worse[own].tolist(), start[own].tolist(), end[own].tolist(), piece[own].tolist())), after, token)
    order = np.flatnonzero(~long)
    first = np.cumsum(size + 1) - size - 1
    owner = word[start[order]]
    # a word has at most SHORT characters here, so its own positions need few bits
    order = order[np.argsort(((owner * (int(worse.max(initial=0)) + 1) + worse[order]) << SHORT.bit_length()) | (start[order] - first[owner]))]
    start, end, piece = start[order], end[order], piece[order]
    while len(start):
        middle = after[start]
        ready = np.flatnonzero((middle < end) & (after[np.minimum(middle, end)] == end))
        if not len(ready):
            break
        owner = word[start[ready]]
        best = ready[np.append(True, owner[1:] != owner[:-1])]
        token[after[start[best]]] = -1
        after[start[best]], token[start[best]] = end[best], piece[best]
        # an edge whose ends are no longer ends of pieces is of no more use
        open_ = (token[start] != -1) & (after[start] < end) & (token[np.minimum(end, len(token) - 1)] != -1)
        start, end, piece = start[open_], end[open_], piece[open_]
    return token


def encode_words(words: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and how many each has."""
    # code point 0 in a text has no piece, so it can part the words as well
    codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
    size = np.array([len(w) for w in words])
    word = np.repeat(np.arange(len(words)), size + 1)
    start, piece = occurrences(codes, vocabulary)
    known, which = np.unique(codes, return_inverse=True)
    # characters without a piece get numbers below -1, and their bytes at the end
    own = np.array([vocabulary.single.get(c, -2 - c) for c in known.tolist()])
    token = relax(word, size, start, start + vocabulary.lengths[piece], vocabulary.ids[piece],
                  vocabulary.order[piece], own[which])
    parted = np.cumsum(size + 1) - 1
    token[parted] = -1
    at = np.flatnonzero(token != -1)
    ids, word = token[at], word[at]
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        spelled = [vocabulary.byte_ids[list(chr(-2 - c).encode())] for c in ids[unknown].tolist()]
        lengths = np.ones(len(ids), np.int64)
        lengths[unknown] = [len(s) for s in spelled]
        ids, word = np.repeat(ids, lengths), np.repeat(word, lengths)
        ids[ids < 0] = np.concatenate(spelled)
    return ids, np.bincount(word, minlength=len(words))


class PieceEncoder:
    """Piece ids of texts; words that were encoded before come from memory."""

    def __init__(self, model: str):
        self.vocabulary = Vocabulary.load(model)
        self.memory = PieceMemory(self._encode, at_once=WORDS_AT_ONCE)

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        ids, sizes = encode_words(words, self.vocabulary)
        return np.split(ids, np.cumsum(sizes)[:-1])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's begin."""
        texts = self.vocabulary.model.normalize(["" if t is None else t for t in column.to_pylist()])
        raw, offsets = text_buffer(pa.array(texts, pa.large_string()))
        begins = np.zeros(len(raw), bool)
        if not self.vocabulary.spans_words:
            mark = np.zeros(len(raw) + 3, bool)
            mark[:max(len(raw) - 2, 0)] = (raw[:-2] == 0xE2) & (raw[1:-1] == 0x96) & (raw[2:] == 0x81)
            begins[3:] = mark[3:len(raw)] & ~mark[:max(len(raw) - 3, 0)]
            begins[:3] = mark[:3][:len(raw)]
        return self.memory.look_up(raw, offsets, begins)


@lru_cache(1)
def _encoder(model: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(model)


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of a sequence of ids, without the blank that encoding puts in front."""
    text = b"".join([vocabulary.decoded[i] for i in ids]).decode(errors="replace")
    return text[1:] if text.startswith(" ") else text


def encode_texts(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids",
                 round_trip_col: str = "round_trip") -> DataFrame:
    """Add each text's piece ids, and whether they decode to the text again.

    ``model`` is the path of a SentencePiece byte-pair model. Null and empty
    texts have no ids, and repeated rows have the same ones. The ids are those
    that the SentencePiece library gives.
    New columns replace input columns of the same name.
    """

    @F.arrow_udf("struct<ids:array<int>,same:boolean>")
    def convert(column: pa.Array) -> pa.Array:
        encoder, ids, same, sizes = _encoder(model), [], [], []
        for step in steps([pa.RecordBatch.from_arrays([column], ["text"])], limit=STEP_BYTES):
            own, first = encoder.encode(step.column(0))
            ids.append(own.astype(np.int32))
            sizes.append(np.diff(first))
            same += [decode(own[a:b].tolist(), encoder.vocabulary) == (t or "")
                     for a, b, t in zip(first[:-1].tolist(), first[1:].tolist(), step.column(0).to_pylist())]
        offsets = np.append(0, np.cumsum(np.concatenate(sizes or [np.zeros(0, np.int64)]))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids or [np.zeros(0, np.int32)]))),
             pa.array(same, pa.bool_())], ["ids", "same"])

    return (docs.withColumn("__encoded", convert(F.col(text_col)))
            .withColumns({ids_col: F.col("__encoded.ids"), round_trip_col: F.col("__encoded.same")}).drop("__encoded"))
