"""Turns the documents table into packed training windows, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns, for the next stage; the last returns windows.
Classifiers learn from the labels in ``data_dir`` and the full documents
table there, since the documents that reach a stage no longer show what
earlier stages removed. Rows without an id are judged by the filters but
never dropped as duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantpulse.llm.exact_dedup import exact_duplicates
from plantpulse.llm.near_dedup import Banding, near_duplicates
from plantpulse.llm.neighbour_quality import fit_quality_neighbours, neighbour_quality
from plantpulse.llm.packing import pack
from plantpulse.llm.quality_rules import fit_quality_trees, quality_rules
from plantpulse.llm.tables import read_table, saved


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the limits or the boosted trees reject."""
    trees = fit_quality_trees(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return quality_rules(docs, trees, prefix="rule_").where("rule_kept").select(docs.columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents most of whose labelled neighbours are of low quality."""
    model = fit_quality_neighbours(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return neighbour_quality(docs, model, score_col="neighbour_score").where("neighbour_score >= 0.5").select(docs.columns)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Rows that are equal in every column once; only ids that occur several times are compared."""
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    several = F.broadcast(repeated) if repeated.count() <= 100_000 else repeated
    return (docs.join(several, "doc_id", "left_anti")
            .unionByName(docs.join(several, "doc_id", "left_semi").dropDuplicates()).select(docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    docs = without_repeats(docs)
    copies = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that links at a similarity of 0.8 join."""
    copies = near_duplicates(docs, percent=80, banding=Banding(bands=11)).where(
        (F.col("n_shingles") > 0) & ~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token windows with the documents' mixture of sources."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
