"""Word-pair language model with deleted interpolation.

The probability of a word is a mixture of three estimates: its relative
frequency after the word before it, its relative frequency anywhere, and an
equal share for every known word and the unknown one. How much each counts
depends on how often the previous word was seen. These weights are learned by
expectation-maximisation on a fold whose own counts are taken out first.

Neither the counts nor the vocabulary ever stand in one place. Documents are
put into blocks. Each block asks for the counts of the words and pairs it has,
a shard of the key space adds up the blocks' own counts and answers them all,
and the block scores its documents with the answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from plantpulse.llm import words as W
from plantpulse.llm.tables import saved, steps, text_buffer

UNSEEN, TUNING, TRAINING = 0, 1, 2
BLOCK_BYTES = 12 << 20
SHARD_BYTES = 24 << 20
BUCKETS = 40
_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)
BLOCKS = "block long, role int, bytes long, ids array<long>, texts array<string>"
ANSWERS = "block long, shard int, role int, counts binary, deleted binary, words long, tokens long"


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes first: sorted ones then compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather documents of one role in rows of about :data:`BLOCK_BYTES` of text."""
    waiting, number = {}, TaskContext.get().partitionId() << 32

    def row(role, parts, size):
        ids, texts = (pa.concat_arrays([p.column(c) for p in parts]) for c in ("id", "text"))
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, texts)]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([role], pa.int32()), pa.array([size]), *lists],
            ["block", "role", "bytes", "ids", "texts"])

    for batch in steps(batches, limit=BLOCK_BYTES):
        roles = batch.column("role").to_numpy()
        for role in np.unique(roles).tolist():
            part = batch.filter(pa.array(roles == role))
            parts, size = waiting.pop(role, ([], 0))
            own = len(text_buffer(part.column("text"))[0])
            if parts and size + own > BLOCK_BYTES:
                yield row(role, parts, size)
                parts, size, number = [], 0, number + 1
            waiting[role] = ([*parts, part], size + own)
    for role, (parts, size) in waiting.items():
        yield row(role, parts, size)
        number += 1


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens and of each with the one before it, and where each text's begin.

    Every text ends with an end token. Keys of single tokens are odd, those of pairs even.
    """
    words = W.find_words(*text_buffer(texts))
    first = words.first + np.arange(len(words.first))
    token = np.insert(words.hash, words.first[1:], _END)
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[first[:-1]] = _START
    pair = W.mix(before * W.MULTIPLIER[0] + token * W.MULTIPLIER[1])
    return token | np.uint64(1), pair & ~np.uint64(1), first


def _ask(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                token, pair, _ = token_keys(batch.column("texts")[i].values)
                keys, counts = np.unique(np.concatenate([token, pair]), return_counts=True)
                shard = (keys >> np.uint64(64 - bits)).astype(np.int32)
                shards, at = np.unique(shard, return_index=True)
                role = batch.column("role")[i].as_py()
                parts = [slice(a, b) for a, b in zip(at, [*at[1:], len(keys)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards), pa.array([batch.column("block")[i].as_py()] * len(parts)),
                     pa.array([role] * len(parts), pa.int32()), pa.array([_planes(keys[p]) for p in parts]),
                     pa.array([_planes(counts[p].astype(np.uint32)) if role else b"" for p in parts], pa.binary())],
                    ["shard", "block", "role", "keys", "counts"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Add up one shard's counts, and give each block those of its keys in its order."""
    roles = table["role"].to_pylist()
    asked = [_from_planes(k, np.uint64) for k in table["keys"].to_pylist()]
    counts = [_from_planes(c, np.uint32) if c else np.zeros(len(k), np.uint32)
              for c, k in zip(table["counts"].to_pylist(), asked)]
    keys, which = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(which, np.concatenate(counts), len(keys))
    tuning = np.concatenate([c if r == TUNING else np.zeros_like(c) for c, r in zip(counts, roles)])
    rest = total - np.bincount(which, tuning, len(keys))
    single = (keys & np.uint64(1)).astype(bool) & (total > 0)
    parts = np.split(which, np.cumsum([len(k) for k in asked])[:-1])
    rows = len(parts)
    shard = table["shard"][0].as_py()
    return pa.table({
        "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
        "shard": pa.array([shard] * (rows + 1), pa.int32()), "role": pa.array([*roles, None], pa.int32()),
        "counts": pa.array([*(_planes(total[p].astype(np.uint64)) for p in parts), None], pa.binary()),
        "deleted": pa.array([*(_planes(rest[p].astype(np.uint64)) if r == TUNING else None
                               for p, r in zip(parts, roles)), None], pa.binary()),
        "words": pa.array([None] * rows + [int(single.sum())], pa.int64()),
        "tokens": pa.array([None] * rows + [int(total[single].sum())], pa.int64())})


def _counts(block: pa.Table, answers: pa.Table, column: str):
    """Counts of each token, of its pair and of the context before it, and where texts begin."""
    token, pair, first = token_keys(block["texts"][0].values)
    answers = answers.sort_by("shard")
    count = np.concatenate([_from_planes(c, np.uint64) for c in answers[column].to_pylist()]).astype(np.float64)
    _, which = np.unique(np.concatenate([token, pair]), return_inverse=True)
    single, double = count[which[:len(token)]], count[which[len(token):]]
    context = np.empty_like(single)
    context[1:] = single[:-1]
    context[first[:-1]] = single[first[1:] - 1]  # as many texts start as end
    return single, double, context, first


def bucket(context: np.ndarray) -> np.ndarray:
    """Contexts are alike when seen about equally often: bucket k has counts from 2**k - 1."""
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def estimates(single, double, context, words: int, tokens: int) -> np.ndarray:
    """The three estimates that are mixed, one row for each."""
    return np.stack([np.full(len(single), 1 / (words + 1)), single / max(tokens, 1), double / np.maximum(context, 1)])


def learn_weights(buckets: np.ndarray, p: np.ndarray, weight: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each bucket by expectation-maximisation.

    ``p`` has the three estimates of each group of held-out tokens and
    ``weight`` their number. A few tokens of each kind are added to every
    bucket, so none loses an estimate altogether.
    """
    mixture = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        part = mixture[buckets].T * p
        part *= weight / part.sum(0)
        mixture = np.stack([np.bincount(buckets, x, BUCKETS) for x in part], 1) + [0.5, 0.5, 0.5]
        mixture /= mixture.sum(1, keepdims=True)
    return mixture


def score_texts(docs: DataFrame, role: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text: ``id_col``, ``role``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``role`` says what a row is used for: :data:`TRAINING` rows are counted,
    :data:`TUNING` rows too, and the mixture weights are learned on them,
    :data:`UNSEEN` rows are only scored. ASCII letters count without case. A
    null or empty text is an end token alone. ``base_score`` is the same
    sum for single words with 0.1 added to each count. Repeated rows count as
    often as they occur. Words are told apart by 64-bit hashes.

    A task holds one block or one shard, or one text if that is larger.
    """
    blocks = saved(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                               role.cast("int").alias("role")).mapInArrow(_block_rows, BLOCKS), "text-blocks", group_rows=1)
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    bits = max(5, (size // SHARD_BYTES).bit_length())
    asked = blocks.mapInArrow(_ask(bits), "shard int, block long, role int, keys binary, counts binary")
    answers = saved(asked.groupBy("shard").applyInArrow(_answer, ANSWERS), "word-counts", group_rows=64)
    words, tokens = (x or 0 for x in answers.agg(F.sum("words"), F.sum("tokens")).first())

    def summarise(key, block: pa.Table, answer: pa.Table) -> pa.Table:
        single, double, context, _ = _counts(block, answer, "deleted")
        p = estimates(single, double, context, words, tokens)
        steps_ = np.round(4 * np.log2(np.maximum(p[1:], 2.0**-60))).astype(np.int64)
        cells, weight = np.unique(np.stack([bucket(context), *steps_]), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "anywhere": cells[1], "after": cells[2], "weight": weight})

    tuning = F.col("role") == TUNING
    cells = (blocks.where(tuning).groupBy("block").cogroup(answers.where(tuning).groupBy("block"))
             .applyInArrow(summarise, "bucket long, anywhere long, after long, weight long")
             .groupBy("bucket", "anywhere", "after").agg(F.sum("weight").alias("weight")).toPandas())
    p = np.stack([np.full(len(cells), 1 / (words + 1)), *(np.where(cells[c] > -240, 2.0 ** (cells[c] / 4), 0)
                                                          for c in ("anywhere", "after"))])
    mixture = learn_weights(cells["bucket"].to_numpy(np.int64), p, cells["weight"].to_numpy(float))

    def score(key, block: pa.Table, answer: pa.Table) -> pa.Table:
        single, double, context, first = _counts(block, answer, "counts")
        p = (mixture[bucket(context)].T * estimates(single, double, context, words, tokens)).sum(0)
        base = np.log10((single + 0.1) / (tokens + 0.1 * (words + 1)))
        add = lambda x: np.add.reduceat(x, first[:-1])
        return pa.table({"id": block["ids"][0].values, "role": pa.array([block["role"][0].as_py()] * (len(first) - 1), pa.int32()),
                         "n_tokens": np.diff(first), "n_known": add((single > 0).astype(np.int64)),
                         "base_score": add(base), "score": add(np.log10(p))})

    scored = (blocks.groupBy("block").cogroup(answers.where("block is not null").groupBy("block"))
              .applyInArrow(score, "id long, role int, n_tokens long, n_known long, base_score double, score double"))
    return scored.select(F.col("id").alias(id_col), "role", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
