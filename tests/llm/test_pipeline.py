"""Each stage of the corpus pipeline on odd rows, and registered settings of the operators on whole tables."""

import os
import zlib

import pytest

import corpus_pipeline as pipeline
from plantpulse.llm import queries
from plantpulse.llm.tables import read_table

WORDS = "the old miller walked down to the river and looked for his lost boat among the tall reeds near an empty house".split()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    """Documents made up for the test: a text and its near copy, exact copies, repeated rows, nulls and junk."""
    schema = read_table(spark, folder, "documents").schema
    base = " ".join(WORDS[(i * i + i // 7) % len(WORDS)] for i in range(400))
    texts = {1: base, 2: base + " today", 3: "### $$$ " * 200, 4: None, 5: "", 6: "one two three", 7: "one two three"}
    rows = [{"doc_id": i, "text": t, "lang": None, "source": None, "n_chars": 0} for i, t in texts.items()]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in [*rows, rows[0], rows[3]]], schema)


@pytest.mark.parametrize("name,stage", pipeline.STAGES[:-1], ids=[n for n, _ in pipeline.STAGES[:-1]])
def test_filters_return_some_of_their_rows(spark, folder, docs, name, stage):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_rules_reject_junk_and_short_texts(spark, folder, docs):
    kept = {r["doc_id"] for r in pipeline.apply_quality_rules(spark, docs, folder).collect()}
    assert not kept & {3, 4, 5, 6, 7}


def test_one_document_of_each_text_stays(spark, folder, docs):
    kept = pipeline.drop_exact_copies(spark, docs, folder)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 5, 7]
    near = pipeline.drop_near_copies(spark, kept, folder)
    assert sorted(r["doc_id"] for r in near.collect()) == [1, 3, 5, 7]


def test_all_documents_are_packed(spark, folder, docs):
    pieces = pipeline.pack_windows(spark, docs, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(range(1, 8))
    assert pipeline.pack_windows(spark, docs.limit(0), folder).count() == 0


def test_folds_and_thresholds(spark, folder):
    ids = {r["doc_id"] for r in read_table(spark, folder, "documents").select("doc_id").collect()}
    for score, modulus, rest, limit in ((queries.score_quality, 4, 2, 0.7), (queries.score_toxicity, 5, 0, 0.5)):
        rows = score(spark, folder).collect()
        assert {r["doc_id"] for r in rows} == ids and len(rows) == len(ids)
        for r in rows:
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % modulus == rest)
            assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= limit)
    for r in queries.text_probability(spark, folder).collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0)
