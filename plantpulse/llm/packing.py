"""Packing of tokenised documents into windows with a steady mixture of sources.

Every source is a queue of tokens, served by deficit round-robin: a few
tokens at a turn, with turns in proportion to the queue's share of all
tokens. What a window leaves a queue short of is its deficit, which the next
windows make up. So all queues run out together, and only the last windows
need padding. With other target shares, queues run out one after the other;
those left go on in proportion to their targets.

The deficits have a closed form: where a turn goes follows from its number in
its queue and the queues' lengths. Tasks need only these, and carry deficits
on from one partition to the next without waiting for each other.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from plantpulse.llm import words as W
from plantpulse.llm.piece_memory import PieceMemory
from plantpulse.llm.tables import saved, steps, text_buffer

#: Turns of sources that share a queue; ``due`` orders them.
TURNS = pa.schema({"id": pa.int64(), "source": pa.int64(), "due": pa.float64(), "place": pa.int64(), "start": pa.int64(),
                   "length": pa.int64(), "doc_tokens": pa.int64(), "narrow": pa.bool_(), "ids": pa.binary()})
PIECES = pa.schema({"id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
                    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()})
#: Bytes that may start a word after a white-space character: printable ASCII and the two-byte letters above it.
_STARTS = np.zeros(256, bool)
_STARTS[[*range(0x21, 0x7F), *range(0xC3, 0xE0)]] = True


class Encoder:
    """Token ids of texts, with a memory of the pieces that were encoded before.

    The tokenizer never joins characters across the start of a word with its
    leading white space. So texts are cut there, and only pieces that are not
    in memory go through the tokenizer. With ``plain``, the names of special
    tokens in a text are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.memory = PieceMemory(lambda pieces: [
            e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's begin."""
        raw, offsets = text_buffer(column)
        starts = np.zeros(len(raw), bool)
        starts[:-1] = W.marked(raw, W.WHITE)[:-1] & W.marked(raw, _STARTS)[1:]
        return self.memory.look_up(raw, offsets, starts)


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def _tokenise(path: str, end_id: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, queued = TaskContext.get().partitionId(), {}
        for batch in steps(batches):
            ids, first = _encoder(path).encode(batch.column("text"))
            texts, places = [], []
            for queue, a, b in zip(zip(batch.column("queue").to_pylist(), batch.column("source").to_pylist()),
                                   first[:-1], first[1:]):
                texts.append(np.append(ids[a:b], np.uint32(end_id)).astype("<u4"))
                places.append(queued.get(queue, 0))
                queued[queue] = places[-1] + len(texts[-1])
            # two bytes are enough for the vocabularies in use; others keep four
            narrow = not len(ids) or max(int(ids.max()), end_id) < 1 << 16
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("queue"), batch.column("source"), pa.array([part] * len(texts), pa.int32()),
                 pa.array(places, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([narrow] * len(texts)),
                 pa.array([t.astype("<u2").tobytes() if narrow else t.tobytes() for t in texts], pa.binary())],
                ["id", "queue", "source", "part", "place", "doc_tokens", "narrow", "ids"])
    return tokenise


def _turns(turn: int):
    """Cut documents where their source's turns end; a source's turns are due at even distances from 0 to 1."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, source, place, total, size, narrow, data in zip(*(batch.column(c).to_pylist() for c in (
                    "id", "source", "place", "total", "doc_tokens", "narrow", "ids"))):
                width, phase = 2 if narrow else 4, source % 4096 / 4096
                for a, b in pairwise([0, *range(turn - place % turn, size, turn), size]):
                    due = ((place + a) // turn + phase) / -(-total // turn)
                    rows.append((doc, source, due, place + a, a, b - a, size, narrow, data[width * a:width * b]))
            for a in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[a:a + 20_000]), TURNS.types)], schema=TURNS)
    return cut


def _line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give turns their places in the shared queue, in the order in which they come."""
    part, place = TaskContext.get().partitionId(), 0
    for batch in batches:
        length = batch.column("length").to_numpy()
        ends = place + np.cumsum(length)
        place = int(ends[-1]) if len(ends) else place
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([0] * len(ends), pa.int32()), pa.array([part] * len(ends), pa.int32()),
             pa.array(ends - length), *(batch.column(c) for c in ("start", "length", "doc_tokens", "narrow", "ids"))],
            ["id", "queue", "part", "place", "start", "length", "doc_tokens", "narrow", "ids"])


def _interleaved(encoded: DataFrame, turn: int) -> DataFrame:
    """One queue in which many sources take turns, each in proportion to its tokens."""
    own = Window.partitionBy("source")
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
            .select("source", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("begin"),
                    F.sum("tokens").over(own).alias("total")))
    turns = (encoded.join(sums, ["source", "part"]).withColumn("place", F.col("place") + F.col("begin"))
             .select("id", "source", "place", "total", "doc_tokens", "narrow", "ids")
             .mapInArrow(_turns(turn), "id long, source long, due double, place long, start long, length long, "
                                       "doc_tokens long, narrow boolean, ids binary"))
    order = ["due", "source", "place"]
    return saved(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInArrow(_line_up, "id long, queue int, part int, place long, start long, length long, "
                                       "doc_tokens long, narrow boolean, ids binary"), "shared-queue")


class Mixture:
    """The order in which queues with given numbers of turns are served.

    Queues join one at a time: the last of ``k`` queues alternates with the
    merged order of those before it, in proportion to their turns. It is
    served whenever its deficit has grown to a whole turn.
    """

    def __init__(self, turns: list[int]):
        self.turns = turns
        self.sums = list(accumulate(turns))

    def slot(self, queue: int, turn: int) -> int:
        """Position in the merged order of a queue's turn, both from 0."""
        at = -(-(turn + 1) * self.sums[queue] // self.turns[queue])
        for k in range(queue + 1, len(self.turns)):
            at = (at - 1) * self.sums[k] // self.sums[k - 1] + 1
        return at - 1


class Periods:
    """The order in which queues are served by weight: a new :class:`Mixture` whenever one runs out.

    Queues of weight 0 are served after all others.
    """

    def __init__(self, turns: list[int], weights: list[float]):
        self.turns = turns
        ends = sorted({n / w for n, w in zip(turns, weights) if w})
        served = [[0] * len(turns), *([min(n, round(w * end)) for n, w in zip(turns, weights)] for end in ends), turns]
        self.served = list(zip(*served))
        self.mixtures = [Mixture([b - a for a, b in zip(*both)]) for both in pairwise(served)]
        self.begins = [sum(x) for x in served]

    def slot(self, queue: int, turn: int) -> int:
        """Position in the merged order of a queue's turn, both from 0."""
        k = bisect_right(self.served[queue], turn) - 1
        return self.begins[k] + self.mixtures[k].slot(queue, turn - self.served[queue][k])


def _weights(turns: dict[int, int], targets: dict[int, float]) -> list[float]:
    """Targets of all queues in order; those without one share what is left in proportion to their turns."""
    left, others = max(0.0, 1 - sum(targets.values())), sum(n for queue, n in turns.items() if queue not in targets)
    if left < 1e-9:
        left = 0.0
    return [targets[queue] if queue in targets else left * turns[queue] / others for queue in sorted(turns)]


def _cut(tokens: dict[int, int], window: int, turn: int, targets: dict[int, float]):
    """Cut documents where their queue's turns end, and place the pieces in windows."""
    queues = sorted(tokens)
    number = {queue: k for k, queue in enumerate(queues)}
    turns = {queue: -(-tokens[queue] // turn) for queue in queues}
    mixture = (Periods([turns[queue] for queue in queues], _weights(turns, targets)) if targets
               else Mixture([turns[queue] for queue in queues]))
    # a queue's last turn may be short; what follows it in its window moves up
    short = defaultdict(list)
    for k, queue in enumerate(queues):
        last = mixture.slot(k, mixture.turns[k] - 1)
        short[last * turn // window].append((last, -tokens[queue] % turn))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = lru_cache(4096)(mixture.slot)
        for batch in batches:
            rows = []
            for doc, queue, place, first, size, whole, narrow, data in zip(*(batch.column(c).to_pylist() for c in (
                    "id", "queue", "place", "start", "length", "doc_tokens", "narrow", "ids"))):
                ids = np.frombuffer(data, "<u2" if narrow else "<u4").astype("<u4").tobytes()
                start = 0
                while start < size:
                    own, into = divmod(place + start, turn)
                    stop = min(size, start + turn - into)
                    slot = slots(number[queue], own)
                    sequence, offset = divmod(slot * turn, window)
                    offset += into - sum(gap for last, gap in short.get(sequence, ()) if last < slot)
                    rows.append((doc, first + start, stop - start, ids[4 * start:4 * stop], whole, sequence, offset))
                    start = stop
            for a in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[a:a + 20_000]), PIECES.types)], schema=PIECES)
    return cut


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, turn: int = 256, queues: int = 256,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         targets: dict[str, float] | None = None) -> DataFrame:
    """Cut all documents into pieces and place them in windows of ``window`` tokens.

    Each document is encoded with the tokenizer file at the path
    ``tokenizer`` and closed with ``end_id``; a null or empty text is that id
    alone. A piece has its document's id, its ``start`` and ``length`` there,
    its ``ids`` as little-endian 32-bit numbers, the document's tokens, and
    its ``sequence_id`` and ``offset``. Pieces fill a window from 0 without
    gaps. Repeated rows are packed as often as they occur.

    A queue is served ``turn`` tokens at a time, which must divide the window.
    A smaller turn gives each window a finer mixture and cuts documents more
    often. The ``queues`` sources with the most text have a queue each. All
    others share one more, in which they take turns in proportion to their
    tokens. Rows without a source count as one source.

    ``targets`` gives sources the share of tokens that windows should have of
    them, 1 in total at most; each has a queue of its own. Other sources have
    what is left, in proportion to their tokens; without targets, that is
    every source's own share of all tokens. When a source runs out, the
    others fill its place in proportion to their shares, so all documents are
    packed once. Sources with a share of 0 come last.
    """
    targets = targets or {}
    if any(not share >= 0 for share in targets.values()) or sum(targets.values()) > 1 + 1e-9:
        raise ValueError("target shares must be 0 or more, and 1 in total at most")
    if window % turn:
        raise ValueError(f"a window of {window} tokens can't be filled by turns of {turn}")
    queues = max(queues, len(targets))
    source = F.col(source_col).cast("string")
    # every document has an end besides its text
    size = F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(1).cast("long"))
    largest = (docs.groupBy(source.alias("name")).agg(size.alias("size"))
               .orderBy(F.coalesce(F.col("name").isin(list(targets)), F.lit(False)).desc(), F.desc("size"), "name")
               .limit(queues + 1).collect())
    named = docs.sparkSession.createDataFrame(
        [(row["name"], k + 1) for k, row in enumerate(largest[:queues])], "name string, queue int")
    texts = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                         source.alias("source"))
             .join(F.broadcast(named), F.col("source").eqNullSafe(F.col("name")), "left")
             .select("id", "text", F.coalesce("queue", F.lit(0)).alias("queue"),
                     F.when(F.col("queue").isNull(), F.xxhash64("source")).otherwise(0).alias("source")))
    encoded = saved(texts.mapInArrow(_tokenise(tokenizer, end_id),
                                     "id long, queue int, source long, part int, place long, doc_tokens long, "
                                     "narrow boolean, ids binary"), "token-ids")
    queued = encoded.select("id", "queue", "part", "place", F.lit(0).cast("long").alias("start"),
                            F.col("doc_tokens").alias("length"), "doc_tokens", "narrow", "ids")
    if len(largest) > queues:
        queued = queued.where("queue > 0").unionByName(_interleaved(encoded.where("queue = 0"), turn))
    parts = saved(queued.groupBy("queue", "part").agg(F.sum("length").alias("tokens")), "token-counts")
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("queue", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("begin"))
    tokens = {row["queue"]: row["tokens"] for row in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    wanted = {k + 1: targets[row["name"]] for k, row in enumerate(largest[:queues]) if row["name"] in targets}
    return (queued.join(begins, ["queue", "part"])
            .select("id", "queue", (F.col("place") + F.col("begin")).alias("place"), "start", "length", "doc_tokens",
                    "narrow", "ids")
            .mapInArrow(_cut(tokens, window, turn, wanted), "id long, start long, length long, ids binary, "
                                                            "doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
