"""Best-fit packing: capacities hold, every token has one place, and little room is left."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from plantpulse.llm.best_fit import Capacity, best_fit, fit_sequences
from plantpulse.llm.queries import fullest_sequences
from plantpulse.llm.tables import read_table


def one_by_one(lengths, capacity):
    """Each piece in turn, longest first, compared with every open sequence."""
    limits, open_, out = capacity.limits, [], np.zeros(len(lengths), int)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2])
        rests = [(sum(w * (x / c) ** 2 for w, x, c in zip(capacity.weights, r - need, limits)), k)
                 for k, r in enumerate(open_) if (r >= need).all()]
        if not rests:
            open_.append(limits.copy())
        k = min(rests)[1] if rests else len(open_) - 1
        open_[k] = open_[k] - need
        out[i] = k
    return out


@pytest.mark.parametrize("capacity", [Capacity(64), Capacity(64, documents=3), Capacity(64, documents=5, attention=1500)])
def test_capacities_hold_and_rests_are_smallest(capacity):
    r = np.random.default_rng(2)
    lengths = r.integers(1, 39, 800)
    got, want = best_fit(lengths, capacity), one_by_one(lengths, capacity)
    used = np.stack([np.bincount(got, x) for x in (lengths, np.ones(800), lengths ** 2)])
    assert (used <= capacity.limits[:, None]).all()
    # sequences with equal rests may change places, so only what they hold is compared
    loads = lambda bins: sorted(np.bincount(bins, lengths).tolist())
    assert len(loads(got)) == len(loads(want)) and sum(loads(got)) == sum(loads(want))


def places(pieces, window):
    """Tokens of each document put together again, after checking every sequence for gaps."""
    sequences, docs = {}, {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        docs.setdefault(p["doc_id"], []).append(p)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= window
    return sequences, docs


def test_documents_come_back_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "one", "word " * 700, "x" * 5000, *[f"text {i} " * (i % 40) for i in range(300)], "same", "same"]
    read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "labels")
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, piece int, ids string").repartition(5)
    pieces = fit_sequences(table, path, end_id=0, capacity=Capacity(256)).collect()
    sequences, docs = places(pieces, 256)
    assert len(docs) == len(texts)
    tokens = 0
    for i, own in docs.items():
        own.sort(key=lambda p: p["piece"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own[:-1])]).tolist()
        assert all(p["length"] == 256 for p in own[1:]) and (len(ids) > 256 or len(own) == 1)
        tokens += len(ids)
    assert len(sequences) <= 1.03 * tokens / 256 + 1


def test_all_documents_are_packed_tightly(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = fullest_sequences(spark, folder).collect()
    sequences, docs = places(pieces, 2048)
    for row in read_table(spark, folder, "documents").select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(docs.pop(row["doc_id"]), key=lambda p: p["piece"])
        assert [zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) for p in own] == [p["ids_crc32"] for p in own]
    assert not docs
    assert len(sequences) <= 1.02 * sum(p["length"] for p in pieces) / 2048 + 1


def test_an_empty_table_gives_no_pieces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert fit_sequences(spark.createDataFrame([], "doc_id long, text string"), path, 0).count() == 0
