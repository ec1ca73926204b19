"""Words one letter apart, found in blocks, against a comparison of all words."""

import random
from collections import Counter

import pytest

from plantpulse.llm import spelling


def apart(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELLS", 300)
    r = random.Random(6)
    words = ["".join(r.choices("abé", k=r.randint(4, 8))) for _ in range(900)]
    words += [w for length in (40, 300) for w in ("x" * length, "x" * (length - 1) + "y", "x" * (length - 1)) for _ in range(3)]
    words += ["hello"] * 20 + ["hallo"] * 20 + ["hullo"] * 4 + ["bcdef", None, ""]
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, near string")
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    got = {x["word"]: tuple(x) for x in spelling.spelling_variants(table).collect()}
    assert got == {w: (w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    # of two equally frequent forms the first in order
    assert got["hullo"][1] == "hallo" and got["x" * 300][4] == 2


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Don't STOP Émile's ÀB3c"), (2, None), (3, "12 _")], "doc_id long, text string")
    assert [r["word"] for r in spelling.letter_runs(docs).collect()] == ["don", "t", "stop", "Émile", "s", "Àb", "c"]
    assert spelling.spelling_variants(spelling.letter_runs(docs.where("false"))).count() == 0
