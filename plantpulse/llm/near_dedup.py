"""Near-duplicate documents by minhash with tensored banding, confirmed on full texts.

A document's set holds the hashes of its distinct runs of words. Two small
families of bands, each band of a few minhashes, are computed, and every pair
of one band from either family is a table key. So ``2 * bands * rows``
minhashes serve ``bands ** 2`` tables. Documents that meet in a table are
candidates. The exact overlap of their sets decides whether they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm import words as W
from plantpulse.llm.components import connected_components
from plantpulse.llm.tables import saved, steps, text_buffer


#: Bits that tell how far two sets differ at least, a multiple of 64.
PARITY_BITS = 2048


@dataclass(frozen=True)
class Banding:
    """``bands`` bands of ``rows`` minhashes in either family.

    Two sets with similarity s meet with probability ``(1 - (1 - s**rows)**bands)**2``:
    0.9996 at 0.85 for the default.
    """

    bands: int = 9
    rows: int = 3


def word_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order, and where each text's begin.

    A text with fewer words than ``size`` has its whole sequence as its one shingle.
    """
    raw, offsets = text_buffer(column)
    words = W.find_words(raw, offsets)
    runs, at = W.shingles(words, size)
    row = words.row[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = words.counts[short] > k
            whole[has] += words.hash[words.first[short[has]] + k] * W.MULTIPLIER[k]
        runs = np.concatenate([runs, W.mix(whole ^ words.counts[short].astype(np.uint64))])
        row = np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        runs, row = runs[order], row[order]
    sizes = np.bincount(row, minlength=len(column))
    ends = np.cumsum(sizes)
    parts = [np.unique(runs[e - s:e]) for s, e in zip(sizes.tolist(), ends.tolist())]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return (np.concatenate(parts) if parts else runs), first


def signatures(sets: np.ndarray, first: np.ndarray, banding: Banding) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table keys, one bit per minhash (64 at most), and 32 bits of each band, of each non-empty set."""
    count = 2 * banding.bands * banding.rows
    factors = np.random.default_rng(9).integers(1, 1 << 63, (count, 2), dtype=np.uint64) | np.uint64(1)
    lows = np.empty((len(first) - 1, count), np.uint64)
    for k, (a, b) in enumerate(factors):
        lows[:, k] = np.minimum.reduceat((sets ^ b) * a, first[:-1])
    # the low bits of a product are weak: take the mark of a minimum from all its bits
    marks = W.mix(lows)
    bits = np.zeros(len(lows), np.uint64)
    for k in range(min(count, 64)):
        bits |= (marks[:, k] & np.uint64(1)) << np.uint64(k)
    family = marks.reshape(len(marks), 2, banding.bands, banding.rows)
    band = np.zeros(family.shape[:3], np.uint64)
    for k in range(banding.rows):
        band = W.mix(band + family[..., k])
    table = np.arange(banding.bands**2, dtype=np.uint64).reshape(banding.bands, -1)
    return W.mix(W.mix(band[:, 0, :, None] + table) + band[:, 1, None, :]).reshape(len(marks), -1), bits, (
        band.reshape(len(marks), -1) >> np.uint64(32)).astype(np.uint32)


def _describe(size: int, banding: Banding):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sets, first = word_sets(batch.column("text"), size)
            counts = np.diff(first)
            some = np.flatnonzero(counts)
            keys = np.zeros((len(counts), banding.bands**2), np.uint64)
            bits, marks = np.zeros(len(counts), np.uint64), np.zeros((2, len(counts)), np.uint64)
            bands = np.zeros((len(counts), 2 * banding.bands), np.uint32)
            if len(some):
                starts = np.append(first[some], len(sets))
                keys[some], bits[some], bands[some] = signatures(sets, starts, banding)
                for m, salt in zip(marks, (1, 2)):
                    m[some] = np.add.reduceat(W.mix(sets + np.uint64(salt)), starts[:-1])
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                     for x in (keys.view(np.int64), bands.view(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), *(pa.array(m.view(np.int64)) for m in (*marks, bits)), *lists],
                ["id", "n", "set_a", "set_b", "bits", "keys", "bands"])
    return describe


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(steps([batch], "text_a"), "text_b"):
                (a, a_first), (b, b_first) = (word_sets(part.column(c), size) for c in ("text_a", "text_b"))
                linked, similarity = np.zeros(part.num_rows, bool), np.zeros(part.num_rows)
                for i in range(part.num_rows):
                    x, y = a[a_first[i]:a_first[i + 1]], b[b_first[i]:b_first[i + 1]]
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                    linked[i] = shared > 0 and 100 * shared >= percent * (len(both) - shared)
                    similarity[i] = shared / max(len(both) - shared, 1)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(similarity), pa.array(linked)],
                                                 ["a", "b", "similarity", "linked"])
    return confirm


def _compared(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Each pair's similarity by its whole texts, and whether that links it."""
    return saved(pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                 .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(size, percent), "a long, b long, similarity double, linked boolean"),
                 "near-copy-links")


def _own_shingles(texts: DataFrame, size: int) -> DataFrame:
    """``(id, own)``: how many shingles of each text no other of these texts has."""

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, limit=1 << 20):
            sets, first = word_sets(batch.column("text"), size)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(first)))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), pa.array(sets.view(np.int64))], ["id", "shingle"])

    return (texts.mapInArrow(list_sets, "id long, shingle long")
            .groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("c")).where("c = 1")
            .groupBy("id").agg(F.count("*").alias("own")))


def parities(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set ``PARITY_BITS`` bits: whether an odd number of its elements fall on a bit.

    Elements that two sets share cancel out, so the bits in which the sets
    differ are never more than the elements that only one of them has.
    """
    sizes = np.diff(first)
    out = np.zeros((len(sizes), PARITY_BITS), bool)
    row = np.repeat(np.arange(len(sizes)), sizes)
    np.logical_xor.at(out, (row, (sets % np.uint64(PARITY_BITS)).astype(np.int64)), True)
    return np.packbits(out, axis=1).view(np.int64)


def _parities(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            bits = parities(*word_sets(batch.column("text"), size))
            ends = pa.array(np.arange(len(bits) + 1, dtype=np.int32) * bits.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(bits.ravel()))],
                                             ["id", "parity"])
    return describe


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, banding: Banding = Banding(),
                    most_bits: int = 18, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` percent of their union; ASCII letters are compared
    without case. ``component_id`` is the smallest id that links reach, and
    that document is kept. Texts without words, null ones included, have an
    empty set and are linked with nothing. Rows with equal sets, repeated rows
    included, are one member of the search. A row without an id follows the
    others with its set and is never kept beside them.

    Members of a table are first compared with the one there that meets most
    others: the original of a group of copies, as a rule. Members that are
    then still in different components are compared with each other, unless
    the shingles that they have to themselves, their distances from that one,
    or the parities of their sets rule a link out. So a group of copies costs about as many comparisons as it has members.

    Pairs whose signatures differ in more than ``most_bits`` of 54 bits are
    passed over; at 80 percent that many differ once in 100,000 pairs.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = saved(texts.mapInArrow(_describe(size, banding),
                                   "id long, n long, set_a long, set_b long, bits long, keys array<long>, "
                                   "bands array<int>"), "minhash")
    same = ["n", "set_a", "set_b"]
    sets = saved(found.where("n > 0").groupBy(*same).agg(F.min("id").alias("id")).where("id is not null"), "shingle-sets")
    members = saved(found.where("n > 0").join(sets.select("id"), "id").dropDuplicates(["id"]), "shingle-set-members")
    entries = members.select("id", F.posexplode("keys").alias("table", "key"))
    met = saved(entries.join(entries.groupBy("key").agg(F.count("*").alias("met")).where("met > 1"), "key"), "minhash-meetings")
    described = saved(met.groupBy("id").agg(F.sum("met").alias("meets")).join(members.select("id", "n", "bits"), "id"),
                      "near-copy-candidates")
    # The same plan at every size: the ids may be too many to send to every task.
    near = saved(texts.join(described.select("id").hint("merge"), "id").dropDuplicates(["id"]), "near-copy-texts")

    def alike(a: str, b: str):
        n_a, n_b = F.col(f"{a}n"), F.col(f"{b}n")
        return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
                & (F.bit_count(F.col(f"{a}bits").bitwiseXOR(F.col(f"{b}bits"))) <= most_bits))

    met = met.select("key", "table", "id").join(described, "id")
    heads = met.groupBy("key").agg(F.max(F.struct("meets", (-F.col("id")).alias("minus"), "n", "bits")).alias("head"))
    stars = (met.join(heads, "key").where((F.col("id") != -F.col("head.minus")) & alike("", "head."))
             .select(F.least("id", -F.col("head.minus")).alias("a"), F.greatest("id", -F.col("head.minus")).alias("b")).distinct())
    stars = saved(stars, "near-copy-pairs")
    tested = _compared(stars, near, size, percent)
    links = tested.where("linked").select("a", "b")
    roots = connected_components(links)

    placed = met.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    # how far each member is from the one that its table was compared with
    head = heads.select("key", (-F.col("head.minus")).alias("head_id"))
    left = (placed.join(mixed.select("key"), "key").join(head, "key")
            .withColumns({"a": F.least("id", "head_id"), "b": F.greatest("id", "head_id")}).join(tested, ["a", "b"], "left")
            .withColumn("far", F.when(F.col("id") == F.col("head_id"), 0.0).otherwise(1 - F.col("similarity")))
            .drop("a", "b", "similarity", "linked", "head_id"))
    left = saved(left, "near-copy-rest")
    remaining = near.join(left.select("id").distinct(), "id")
    own = _own_shingles(remaining, size)
    parity = remaining.mapInArrow(_parities(size), "id long, parity array<long>")
    left = saved(left.join(own, "id", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
                 .where(100 * F.col("common") >= percent * F.col("n")).join(members.select("id", "bands"), "id").join(parity, "id"),
                 "near-copy-rest")
    a, b, most = left.alias("a"), left.alias("b"), F.least("a.common", "b.common")

    def met_before(first: int, count):
        """Do the two agree on an earlier band of a family? Then another table has the pair."""
        return F.arrays_overlap(*(F.slice(f"{side}.bands", F.lit(first), count) for side in "ab"))

    # distances obey the triangle inequality, so two at very different distances from a third are no copies
    apart = F.coalesce(F.abs(F.col("a.far") - F.col("b.far")) > 1.000001 - percent / 100, F.lit(False))
    # linked sets differ in at most this share of the sum of their sizes
    differing = F.aggregate(F.zip_with("a.parity", "b.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, bits: total + bits)
    close = (100 + percent) * differing <= (100 - percent) * (F.col("a.n") + F.col("b.n"))
    table = F.col("a.table")
    again = (met_before(1, F.floor(table / banding.bands).cast("int"))
             | met_before(banding.bands + 1, table % banding.bands))
    rest = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))
                   & (F.col("a.root") != F.col("b.root")) & alike("a.", "b.")
                   & (100 * most >= percent * (F.col("a.n") + F.col("b.n") - most)) & ~again & ~apart & close)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().join(stars, ["a", "b"], "left_anti"))
    rest = saved(rest, "near-copy-pairs")
    if not rest.isEmpty():
        more = _compared(rest, near, size, percent).where("linked").select("a", "b")
        if not more.isEmpty():
            roots = connected_components(links.union(more))

    classes = sets.join(roots, "id", "left").select(*same, F.coalesce("root", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return (found.select("id", *same).join(classes, same, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))
