"""Intermediate tables and document columns shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from plantpulse.session import new_run_folder

#: Text that one step inside a task works on at a time.
STEP_BYTES = 8 << 20


def saved(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before.

    Readers load up to a whole row group at once. Tables with rows of
    megabytes therefore set ``group_rows``, the most rows of a group.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    writer = df.write.option("compression", "zstd")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder.

    Python workers on this machine import the package from where it is now,
    also when it is not installed.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remainder(column: str, modulus: int):
    """``crc32`` of an id's decimal text, modulo ``modulus``: a stable fold number."""
    return F.crc32(F.col(column).cast("string")) % modulus


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def steps(batches: Iterator[pa.RecordBatch], text: str = "text",
          limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that a piece holds about ``limit`` bytes of text.

    A longer single text stays whole in a piece of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                   learn=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, to fit a model on.

    The rows with the smallest id hashes are taken, so the sample is the same
    on every run and its size bounds what is broadcast. ``learn`` restricts the
    ids, for example to all folds but the held-out one.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    if learn is not None:
        known = known.where(learn)
    known = (known.select(id_col, F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64(id_col), id_col, "label").limit(rows))
    return (docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
            .join(F.broadcast(known), id_col).select("text", "label"))
