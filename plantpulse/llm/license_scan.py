"""Licence texts and notices found by a positional index of their rarest words.

Short templates of licence passages are indexed by word and position. In each
document the rarest words that it shares with a template are looked up, and
each of their places proposes where the template would begin. Where two words
propose nearly the same place, enough of the template's words must follow in
order, whatever stands between them, and its mandatory phrases word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plantpulse.llm import words as W
from plantpulse.llm.tables import steps, text_buffer

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_FREE = "this {} is free software you can redistribute it and or modify it under the terms of the gnu "
_PUBLISHED = "as published by the free software foundation"

#: Passages by which licence texts are known, with the phrases that must be in them word for word.
#: BSD texts have the label ``bsd``, and those with a third clause also ``bsd-3-clause``.
TEMPLATES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction",
            ["permission is hereby granted free of charge", "without restriction"]),
    "apache": ("licensed under the apache license version 2 0 the license you may not use this file except in "
               "compliance with the license", ["apache license", "except in compliance with the license"]),
    "gpl": (_FREE.format("program") + "general public license " + _PUBLISHED,
            ["free software", "gnu general public license"]),
    "gpl-2": (_FREE.format("program") + f"general public license {_PUBLISHED} either version 2 of the license",
              ["gnu general public license", "version 2 of the license"]),
    "gpl-3": (_FREE.format("program") + f"general public license {_PUBLISHED} either version 3 of the license",
              ["gnu general public license", "version 3 of the license"]),
    "lgpl": (_FREE.format("library") + "lesser general public license " + _PUBLISHED,
             ["free software", "gnu lesser general public license"]),
    "agpl": (_FREE.format("program") + "affero general public license " + _PUBLISHED,
             ["free software", "gnu affero general public license"]),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met",
            ["redistribution and use in source and binary forms", "following conditions are met"]),
    "bsd-3-clause": ("neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission",
                     ["endorse or promote products derived from this software", "prior written permission"]),
    "mpl": ("this source code form is subject to the terms of the mozilla public license v 2 0",
            ["mozilla public license"]),
    "epl": ("this program and the accompanying materials are made available under the terms of the eclipse public license",
            ["eclipse public license"]),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", ["with or without fee is hereby granted"]),
    "boost": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
              "and accompanying documentation covered by this license", ["any person or organization obtaining a copy"]),
    "zlib": ("this software is provided as is without any express or implied warranty in no event will the authors be "
             "held liable for any damages arising from the use of this software",
             ["in no event will the authors be held liable"]),
    "cc-by": ("this work is licensed under a creative commons attribution 4 0 international license",
              ["creative commons attribution"]),
    "unlicense": ("this is free and unencumbered software released into the public domain",
                  ["unencumbered software", "public domain"]),
}


def word_hashes(text: str) -> np.ndarray:
    raw, offsets = text_buffer(pa.array([text]))
    return W.find_words(raw, offsets, W.NOT_ALPHANUMERIC).hash


def places(words: W.Words, phrase: np.ndarray) -> np.ndarray:
    """Numbers of the words at which a phrase begins, within one row each."""
    n = len(words.hash) - len(phrase) + 1
    at = np.flatnonzero(words.hash[:max(n, 0)] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[words.hash[at + k] == word]
    return at[words.row[at] == words.row[at + len(phrase) - 1]]


def line_marks(raw: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for words that begin or end a line as they do the next or previous one, such as ``REM`` or ``dnl``."""
    breaks = [k for k, (a, b) in enumerate(zip(end[:-1], start[1:]), 1) if np.isin(raw[a:b], (0x0A, 0x0D)).any()]
    marks = np.zeros(len(hashes), bool)
    for at in (np.array([0, *breaks]), np.array([*breaks, len(hashes)]) - 1):
        same = hashes[at[1:]] == hashes[at[:-1]]
        marks[at[1:][same]] = marks[at[:-1][same]] = True
    return marks


def in_order(text: list[int], here: list[int]) -> int:
    """The most words of a text that stand in the same order in another (longest common subsequence)."""
    bits = {}
    for k, word in enumerate(text):
        bits[word] = bits.get(word, 0) | 1 << k
    every = (1 << len(text)) - 1
    free = every
    for word in here:
        if word in bits:
            hit = free & bits[word]
            free = (free + hit | free - hit) & every
    return len(text) - free.bit_count()


def stands(phrase: np.ndarray, here: np.ndarray) -> bool:
    """Whether a phrase stands word for word among some words."""
    return phrase.tobytes() in {here[k:k + len(phrase)].tobytes() for k in np.flatnonzero(here == phrase[0])}


def agreed(row: np.ndarray, begin: np.ndarray, position: np.ndarray, slack: int) -> np.ndarray:
    """Proposals that another position of the template makes too, at most ``slack`` words away in the same row."""
    order = np.lexsort((begin, row))
    row, begin, position = row[order], begin[order], position[order]
    pair = (row[1:] == row[:-1]) & (begin[1:] - begin[:-1] <= slack) & (position[1:] != position[:-1])
    near = np.zeros(len(order), bool)
    near[1:] = pair
    near[:-1] |= pair
    return order[near]


@dataclass
class Template:
    """A passage: its words as numbers in the index, by position and from rare to common."""

    name: str
    text: np.ndarray
    rarest: np.ndarray
    required: list[np.ndarray]

    def places(self, spot: np.ndarray, word: np.ndarray, row: np.ndarray, looked_up: np.ndarray) -> np.ndarray:
        """``(row, begin)`` of the places on which two or more of the looked-up words agree.

        ``spot``, ``word`` and ``row`` describe the indexed words of some
        texts. Places that differ little are given once.
        """
        own = np.flatnonzero(looked_up[row, word])
        order = np.argsort(self.text, kind="stable")
        sorted_ = self.text[order]
        first = np.searchsorted(sorted_, word[own])
        count = np.searchsorted(sorted_, word[own], "right") - first
        position = order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        own = np.repeat(own, count)
        begin = spot[own] - position
        kept = agreed(row[own], begin, position, len(self.text))
        step = max(len(self.text) // 4, 1)
        return np.unique(np.stack([row[own][kept], begin[kept] // step * step]), axis=1)


@dataclass
class TemplateIndex:
    """Templates over the sorted hashes of all their words."""

    vocabulary: np.ndarray
    templates: list[Template]

    def matches(self, words: W.Words, raw: np.ndarray, least: float) -> list[tuple[int, str, float]]:
        """``(row, name, share)`` of the places where a template stands.

        A place reaches as far as the template is long to either side of where
        it was proposed, so that many words may be added within the passage.
        """
        spot, word = indexed_words(words, self.vocabulary)
        row, found = words.row[spot], []
        present = np.zeros((len(words.first) - 1, len(self.vocabulary)), bool)
        present[row, word] = True
        for t in self.templates:
            size, mandatory = len(t.text), np.unique(np.concatenate(t.required))
            rows = present[:, mandatory].all(axis=1)
            if not rows.any():
                continue
            # no more words than that can be missing, so at least two of those looked up stand in the passage
            lookups = math.ceil((1 - least) * size) + 2
            shared = present[:, t.rarest] & rows[:, None]
            looked_up = np.zeros_like(present)
            looked_up[:, t.rarest] = shared & (np.cumsum(shared, axis=1) <= lookups)
            at, begin = t.places(spot, word, row, looked_up)
            # the row may start or end within the passage
            a = np.maximum(begin - size, words.first[at])
            b = np.minimum(begin + 2 * size + size // 4, words.first[at + 1])
            for needed in mandatory:
                own = spot[word == needed]
                near = np.searchsorted(own, a) < np.searchsorted(own, b)
                a, b = a[near], b[near]
            text, phrases = self.vocabulary[t.text], [self.vocabulary[p] for p in t.required]
            whole = -1
            for a, b in zip(a.tolist(), b.tolist()):
                at, here = int(words.row[a]), words.hash[a:b]
                if at == whole:
                    continue
                share = in_order(text.tolist(), here.tolist()) / size
                if share >= least:
                    plain = here[~line_marks(raw, words.start[a:b], words.end[a:b], here)]
                    if all(stands(phrase, here) or stands(phrase, plain) for phrase in phrases):
                        found.append((at, t.name, share))
                        whole = at if share == 1 else -1
        return found


def indexed_words(words: W.Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are in a sorted vocabulary, and their numbers there."""
    at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    spot = np.flatnonzero(vocabulary[at] == words.hash)
    return spot, at[spot]


def build_index(docs: DataFrame, templates: dict = TEMPLATES, text_col: str = "text") -> TemplateIndex:
    """Index the templates; which of their words are rare is counted over all documents."""
    names = sorted(templates)
    texts = [word_hashes(templates[n][0]) for n in names]
    phrases = [[word_hashes(p) for p in templates[n][1]] for n in names]
    vocabulary = np.unique(np.concatenate([*texts, *(p for own in phrases for p in own)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary), np.int64)
        for batch in steps(batches):
            words = W.find_words(*text_buffer(batch.column("text")), W.NOT_ALPHANUMERIC)
            spot, word = indexed_words(words, vocabulary)
            present = np.zeros((batch.num_rows, len(vocabulary)), bool)
            present[words.row[spot], word] = True
            seen += present.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["word", "documents"])

    counted = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, documents long")
               .groupBy("word").agg(F.sum("documents").alias("documents")).collect())
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in counted:
        frequency[row["word"]] = row["documents"]
    number = lambda hashes: np.searchsorted(vocabulary, hashes)
    index = []
    for name, text, own in zip(names, texts, phrases):
        distinct = np.unique(number(text))
        rarest = distinct[np.argsort(frequency[distinct], kind="stable")]
        index.append(Template(name, number(text), rarest, [number(p) for p in own]))
    return TemplateIndex(vocabulary, index)


RESULT = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
          "base_labels:string,labels:string,score:double>")


def scan_licenses(docs: DataFrame, index: TemplateIndex, least: float = 0.6, text_col: str = "text") -> DataFrame:
    """Add what each text says about its licence to every row.

    ``n_words`` counts runs of letters, digits and non-ASCII characters;
    ASCII letters are compared without case. ``n_base`` counts the places of
    :data:`PHRASES`; ``first_word`` and ``last_word`` are the smallest and
    largest word number where one begins, null without any. ``base_labels``
    has their labels, ``labels`` also those of templates of which a share of
    ``least`` or more stands in order; both are sorted and joined by commas.
    Words may be added to a template's passage, but not within its mandatory
    phrases, where they can name another licence; marks that begin or end
    each line are no such words.
    ``score`` is 1 with a phrase, else the best template's share, else 0.
    Null and empty texts have no words. New columns replace input columns of
    the same name.
    """
    phrases = [(word_hashes(p), label) for p, label in PHRASES.items()]

    def scan(column: pa.Array) -> list[pa.Array]:
        raw, offsets = text_buffer(column)
        words, n = W.find_words(raw, offsets, W.NOT_ALPHANUMERIC), len(column)
        count, labels, score = np.zeros(n, np.int64), [set() for _ in range(n)], np.zeros(n)
        first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        for phrase, label in phrases:
            at = places(words, phrase)
            row, own = words.row[at], at - words.first[words.row[at]]
            count += np.bincount(row, minlength=n)
            np.minimum.at(first, row, own)
            np.maximum.at(last, row, own)
            for r in set(row.tolist()):
                labels[r].add(label)
        base = [",".join(sorted(x)) for x in labels]
        for r, label, share in index.matches(words, raw, least):
            labels[r].add(label)
            score[r] = max(score[r], share)
        score[count > 0] = 1
        return [pa.array(words.counts), pa.array(count), pa.array(first, mask=count == 0), pa.array(last, mask=count == 0),
                pa.array(base, pa.string()), pa.array([",".join(sorted(x)) for x in labels], pa.string()), pa.array(score)]

    @F.arrow_udf(RESULT)
    def find(column: pa.Array) -> pa.Array:
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        parts = [pa.StructArray.from_arrays(scan(s.column(0)), names)
                 for s in steps([pa.RecordBatch.from_arrays([column], ["text"])])]
        return pa.concat_arrays(parts) if parts else pa.StructArray.from_arrays(scan(column), names)

    found = docs.withColumn("__found", find(F.col(text_col)))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return found.withColumns({n: F.col(f"__found.{n}") for n in names}).drop("__found")
