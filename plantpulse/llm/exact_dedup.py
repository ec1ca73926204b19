"""Exact duplicates by composable polynomial fingerprints, confirmed byte by byte.

A text is cut into chunks whose hashes are computed side by side and then
joined: the hash of a whole is the left part's hash, shifted by the length of
the right part, plus the right part's. Texts with equal fingerprints and
lengths are compared chunk by chunk with the one that stays, so no text is
ever taken for a copy on its fingerprint alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from plantpulse.llm.tables import saved, steps, text_buffer

#: Two moduli below 2**31; the pair of hashes forms one 62-bit fingerprint.
MODULI = np.array([2147483647, 2147483629])
BASES = np.array([1103515249, 1664525881])
CHUNK = 256
#: Bytes per row, and copies per group of rows, in the comparison of texts.
COMPARED_BYTES = 1 << 16
COPIES_PER_TASK = 512


def _powers(base: np.ndarray, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` for both moduli, by doubling."""
    out = np.ones((1, 2), np.int64)
    while len(out) < count:
        out = np.concatenate([out, out * (out[-1] * base % MODULI) % MODULI])
    return out[:count]


_WEIGHTS = _powers(BASES, CHUNK)[::-1].astype(np.float64)
_SHIFT = _powers(BASES, CHUNK)[-1] * BASES % MODULI


def join_hashes(left: np.ndarray, right: np.ndarray, right_bytes: int) -> np.ndarray:
    """Hash pair of two texts put together, from their hash pairs."""
    shift = [pow(int(b), right_bytes, int(m)) for b, m in zip(BASES, MODULI)]
    return (left * np.array(shift) + right) % MODULI


def hash_texts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash pair of each text. Chunks are aligned to a text's end, the first filled up with zeros."""
    sizes = np.diff(offsets)
    chunks = np.maximum(-(-sizes // CHUNK), 1)
    ends = np.cumsum(chunks)
    padded = np.zeros(int(ends[-1]) * CHUNK if len(ends) else 0, np.uint8)
    for start, stop, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), (ends * CHUNK).tolist()):
        padded[end - (stop - start):end] = raw[start:stop]
    # a chunk's sum stays below 2**53, so floating point is exact
    parts = [(padded[a:a + (CHUNK << 12)].reshape(-1, CHUNK).astype(np.float64) @ _WEIGHTS).astype(np.int64)
             for a in range(0, len(padded), CHUNK << 12)]
    if not parts:
        return np.zeros((0, 2), np.int64)
    behind = np.repeat(ends, chunks) - 1 - np.arange(ends[-1])
    shifted = np.concatenate(parts) % MODULI * _powers(_SHIFT, int(chunks.max()))[behind] % MODULI
    return np.add.reduceat(shifted, ends - chunks) % MODULI


@F.arrow_udf(LongType())
def fingerprint(column: pa.Array) -> pa.Array:
    """62-bit fingerprint of each text."""
    parts = [hash_texts(*text_buffer(s.column(0))) for s in steps([pa.RecordBatch.from_arrays([column], ["text"])])]
    pairs = np.concatenate(parts) if parts else np.zeros((0, 2), np.int64)
    return pa.array((pairs[:, 0] << 31) | pairs[:, 1])


def _chunks(text: Column) -> Column:
    """A text's bytes as ``(number, bytes)`` rows; an empty text has one."""
    data = text.cast("binary")
    last = F.floor((F.greatest(F.octet_length(data), F.lit(1)) - 1) / COMPARED_BYTES).cast("int")
    return F.posexplode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substring(data, i * COMPARED_BYTES + 1, F.lit(COMPARED_BYTES))))


def _groups(marked: DataFrame, keys: list[str]) -> DataFrame:
    return marked.groupBy(*keys).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))


def _differing(texts: DataFrame, marked: DataFrame, keys: list[str]) -> DataFrame:
    """Ids of rows whose text is not that of the row their group would keep."""
    groups = _groups(marked, keys).where("group_size > 1")
    members = (marked.join(groups, keys).select("id", "keep_id", "group_size")
               .where(F.col("id").isNotNull()).distinct())
    chunks = texts.join(members, "id").select(
        "id", "keep_id", "group_size", _chunks(F.col("text")).alias("number", "part"))
    # A large group is compared in several places: each gets the kept text.
    places = F.ceil(F.col("group_size") / COPIES_PER_TASK).cast("int")
    copies = chunks.where("id <> keep_id").withColumn("place", F.pmod(F.xxhash64("id"), places).cast("int"))
    kept = (chunks.where("id = keep_id")
            .select("keep_id", "number", F.col("part").alias("kept_part"),
                    F.explode(F.sequence(F.lit(0), places - 1)).alias("place")))
    return (copies.join(kept, ["keep_id", "number", "place"]).where("part <> kept_part").select("id").distinct())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fingerprint_of=fingerprint) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when all their bytes are; a null text counts as empty. Of
    equal texts the row with the largest id stays. Rows with the same id and
    text are copies of each other and are both marked as kept; a row without
    an id stays only if no equal text has one. Other input columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = saved(texts.select("id", fingerprint_of("text").alias("mark"), F.octet_length("text").alias("size"),
                                F.unhex(F.sha2("text", 256)).alias("sha")), "fingerprints")
    keys = ["mark", "size"]
    differing = saved(_differing(texts, marked, keys), "fingerprint-collisions")
    if not differing.isEmpty():
        # Different texts that share a fingerprint are told apart by their full text.
        other = texts.join(differing, "id").select("id", F.col("text").alias("other")).distinct()
        marked = marked.join(other, "id", "left").withColumn("other", F.coalesce("other", F.lit("")))
        keys = [*keys, "other"]
    groups = _groups(marked, keys).where("group_size > 1")
    return (marked.join(groups, keys, "left")
            .select(F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(F.coalesce("keep_id", "id")).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))
