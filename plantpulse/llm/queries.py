"""The text operators applied to whole tables, each with its production settings.

Every function takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from plantpulse.llm import (alignment, best_fit, chat_views, exact_dedup, interpolated_lm, license_scan, near_dedup, neighbour_quality,
                            packing, piece_encoding, quality_rules, toxicity)
from plantpulse.llm.tables import read_table, remainder


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    docs, fold = read_table(spark, data_dir, "documents"), remainder("doc_id", 4)
    model = neighbour_quality.fit_quality_neighbours(docs, read_table(spark, data_dir, "labels"), learn=fold != 2)
    return neighbour_quality.neighbour_quality(docs, model).select(
        "doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs, fold = read_table(spark, data_dir, "documents"), remainder("doc_id", 5)
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), learn=fold != 0)
    return toxicity.toxicity(docs, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    trees = quality_rules.fit_quality_trees(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.quality_rules(docs, trees).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", "kept", "rule_score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with its exact text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def packed_windows(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of 2048-token windows, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, data_dir, "documents"), path, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def fullest_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as possible, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = best_fit.fit_sequences(read_table(spark, data_dir, "documents"), path, end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of two tokenizers aligned in every document, and how usual their links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                  os.path.join(folder, "piece_bpe_32k.model"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and passages in every document."""
    docs = read_table(spark, data_dir, "documents")
    return license_scan.scan_licenses(docs, license_scan.build_index(docs)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the ids is held out, another tunes the weights."""
    fold = remainder("doc_id", 10)
    role = (F.when(fold == 0, interpolated_lm.UNSEEN).when(fold == 1, interpolated_lm.TUNING)
            .otherwise(interpolated_lm.TRAINING))
    return interpolated_lm.score_texts(read_table(spark, data_dir, "documents"), role).select(
        "doc_id", (F.col("role") == interpolated_lm.UNSEEN).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Subword ids of every document, and whether they decode to its text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode_texts(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "round_trip")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the side of each of its participants."""
    return chat_views.participant_views(read_table(spark, data_dir, "conversations"))
