"""Spelling variants: words that differ by one letter, led back to their most frequent form.

Two words differ by one inserted, deleted or replaced letter exactly when the
letters they share at the start and at the end, added up, reach the longer
word's length less one. Words are laid out as rows of a padded matrix of code
points, and blocks of rows are compared with each other cell by cell.

Which blocks meet follows from where the odd letter can be: a word is cut into
a few segments, and everything outside one segment must be equal. A block has
the words that are equal there. So each pair meets in one block only, and the
words of a block can differ in a few letters at most, which keeps blocks small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm.tables import saved

#: Letters of most western European languages, in runs.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
#: Matrix cells that are compared at a time.
CELLS = 4_000_000
#: Words are cut into segments of two letters, long ones into this many segments.
SEGMENTS = 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: For a shorter word of ``size`` letters: each segment, and a hash of what lies outside it.
_BLOCKS = f"""flatten(transform(array(length(word) - 1, length(word)), size ->
    transform(sequence(0, least({SEGMENTS}, (size + 1) div 2) - 1), k -> struct(
        size, (k * size) div least({SEGMENTS}, (size + 1) div 2) as begin,
        ((k + 1) * size) div least({SEGMENTS}, (size + 1) div 2) as end))))"""
_OUTSIDE = "xxhash64(size, begin, left(word, begin), right(word, size - end))"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, word``: one row per run of letters in each text, A-Z in lower case.

    Null and empty texts have none.
    """
    word = F.explode(F.regexp_extract_all(text_col, F.lit(f"({LETTERS})"), F.lit(1))).alias("word")
    # lower() also changes letters beyond A-Z, and translate() is slow
    plain = F.when(F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(
        F.translate("word", _UPPER, _UPPER.lower()))
    return docs.select(id_col, word).select(id_col, plain.alias("word"))


def _matrix(words: list[str], sizes: np.ndarray) -> np.ndarray:
    """Code points of each word in a row, filled up with zeros."""
    out = np.zeros((len(words), int(sizes.max()) + 1), np.uint32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return out


def _shared(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many cells two rows have in common before the first that differs."""
    return (matrix[a] != matrix[b]).argmax(1)


def single_edits(words: list[str], sizes: np.ndarray, ends: np.ndarray, size: np.ndarray, begin: np.ndarray,
                 end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one block that differ by one letter, within the block's segment.

    ``ends`` has for each row where its block ends. The rows are compared with
    those one further on, then two, until no block reaches that far.
    """
    forward, backward = _matrix(words, sizes), _matrix([w[::-1] for w in words], sizes)
    left, right, rows, step = [], [], np.arange(len(words)), 1
    most = max(1, CELLS // forward.shape[1])
    while len(rows := rows[rows + step < ends[rows]]):
        for a in np.split(rows, range(most, len(rows), most)):
            b = a + step
            before = _shared(forward, a, b)
            near = before + _shared(backward, a, b) >= np.maximum(sizes[a], sizes[b]) - 1
            # a pair also meets elsewhere if it has another shorter word or segment
            place = np.minimum(before, size[a] - 1)
            near &= (np.minimum(sizes[a], sizes[b]) == size[a]) & (begin[a] <= place) & (place < end[a])
            left.append(a[near])
            right.append(b[near])
        step += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted blocks; the last one of a batch may go on in the next."""
    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        words = table["word"].to_pylist()
        numbers = {c: table[c].to_numpy() for c in ("block", "size", "begin", "end")}
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        bounds = np.flatnonzero(np.diff(numbers["block"], append=numbers["block"][-1] + 1)) + 1
        start = 0
        while start < len(words):
            # rows come in order of their size, so the last of a stretch is about the widest
            fits = (bounds - start) * (sizes[bounds - 1] + 1) <= CELLS
            stop = int(bounds[(bounds > start) & fits].max(initial=bounds[bounds > start][0]))
            own = slice(start, stop)
            a, b = single_edits(words[own], sizes[own], np.repeat(bounds, np.diff(bounds, prepend=0))[own] - start,
                                *(numbers[c][own] for c in ("size", "begin", "end")))
            word, n = table["word"].slice(start, stop - start), table["n"].slice(start, stop - start)
            for one, other in ((a, b), (b, a)):
                yield from pa.table({"word": word.take(one), "near": word.take(other), "near_n": n.take(other)}).to_batches()
            start = stop

    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        blocks = waiting["block"].to_numpy()
        done = int(np.flatnonzero(blocks != blocks[-1]).max(initial=-1)) + 1
        if done:
            yield from compare(waiting.slice(0, done))
            waiting = waiting.slice(done)
    if waiting is not None:
        yield from compare(waiting)


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct words ``(word, n)`` that differ by one letter."""
    blocks = (words.select("word", "n", F.explode(F.expr(_BLOCKS)).alias("b")).select("word", "n", "b.*")
              .where(F.col("size") >= least_letters).withColumn("block", F.expr(_OUTSIDE)))
    return (blocks.repartition("block").sortWithinPartitions("size", "block")
            .mapInArrow(_links, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms ``(word, form)`` to the last; each round doubles how far they reach."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not roots.where("moved").limit(1).count():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead words back to a more frequent spelling: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row per occurrence in column ``word``. Words of at least
    ``least_letters`` letters and ``least_count`` occurrences (``n``) take
    part. ``n_near`` of them differ from a word by one letter. Its ``form`` is
    the most frequent of these (of equal ones the first in code-point order)
    if it occurs at least ``ratio`` times as often, else null. ``root`` is the
    last form that a word leads to, or the word itself. Null words are left
    out, and an empty table gives no rows.
    """
    counted = saved(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counted, least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    formed = saved(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "word-forms")
    return (formed.join(_roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
