"""Aligned tokens against a comparison of every token with every other, on whole texts."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from plantpulse.llm import alignment
from plantpulse.llm.queries import aligned_tokens
from plantpulse.llm.tables import read_table

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_of():
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in own)}


def spans(ids, decoded):
    out, at = [], 0
    for i, token in zip(ids, decoded):
        out.append((i, at, at + len(token)))
        at += len(token)
    return out


def by_hand(texts):
    a, b = files()
    level, model = Tokenizer.from_file(a), sentencepiece.SentencePieceProcessor(model_file=b)
    level.encode_special_tokens = True
    table, sides = byte_of(), []
    for text in texts:
        left = level.encode(" " + (text or ""), add_special_tokens=False).ids
        right = model.encode(text or "")
        x = [bytes(table[c] for c in level.id_to_token(i)) for i in left]
        y = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
             for i in right]
        whole = (" " + (text or "")).encode()
        good = text and b"".join(x) == whole == b"".join(y)
        sides.append((spans(left, x), spans(right, y)) if good else ([], []))
    links = [[(i, j) for i, s, e in x for j, v, w in y if s < w and v < e] for x, y in sides]
    counts = Counter(pair for own in links for pair in set(own))
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(n, highest.get(i, 0))
    for (x, y), own in zip(sides, links):
        groups, start = [], 0
        for end in sorted({e for *_, e in x} & {e for *_, e in y}):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if start <= s < end) for side in (x, y)))
            start = end
        yield (len(x), len(y), len(groups), len(own), sum(counts[p] == highest[p[0]] for p in own), sum(counts[p] for p in own),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if x else "")


def test_odd_texts(spark, monkeypatch):
    texts = ["two words", "two  words \n\n here", None, "", " ", "   ", "▁ a", "a▁ b", "<|endoftext|> <s> x</s>", "日本語 naïve 🙂é",
             "\0 zero", "word " * 300, "two words", "x" * 900, " leading", "trailing ", "tab\tnew\r\nline", "ﬁ ½ Å"]
    monkeypatch.setattr(alignment, "STEP_BYTES", 40)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 400)
    read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "labels")
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair string, n_a int")
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokens(docs.repartition(3), *files()).select(COLUMNS).collect()}
    assert got == dict(enumerate(by_hand(texts)))
    assert alignment.align_tokens(docs.where("false"), *files()).count() == 0


@pytest.mark.parametrize("dataset", ["odd"])
def test_all_documents(spark, dataset):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    got = {r["doc_id"]: tuple(r) for r in aligned_tokens(spark, folder).select(COLUMNS).collect()}
    assert len(got) == len(docs)
    # comparing every token with every other takes the square of a text's length, so links of long texts are left out
    a, b = files()
    level, model = Tokenizer.from_file(a), sentencepiece.SentencePieceProcessor(model_file=b)
    for doc, text in docs:
        if got[doc][1]:
            assert got[doc][1] == len(level.encode(" " + text, add_special_tokens=False).ids)
            assert got[doc][2] == len(model.encode(text))
            assert got[doc][4] == got[doc][1] + got[doc][2] - got[doc][3]
        else:
            assert got[doc] == (doc, 0, 0, 0, 0, 0, 0, "") and (not text or "▁" in text)
