"""License notices in documents: exact phrases, and text blocks that contain most of a known notice.

The block search is an exact set-similarity join between text blocks and notice templates. A block
matches a template when it holds at least ``threshold`` of the template's distinct words. Template
words are ordered by their document frequency in the whole corpus, rarest first, so that

* prefix filter: a block without any of a template's rarest words can't reach the threshold,
* length filter: a text with fewer words than the threshold asks for is skipped,
* positional filter: a block is dropped where too few template words stand in it to reach the threshold.

A block is any run of words twice as long as the template. Only blocks that start with a template word need
a look, and two pointers that move over the places of template words see all of them in one pass. An index from the rarest
words to the templates names the few templates that a text can match at all.

Some notices differ in one word only, and some hold all words of another. A matching block is ``decisive`` when it also
holds a word that similar notices lack, and the version that the label names, and isn't a longer notice that contains this one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import map_rows, plain_words

#: Phrase -> label, as words in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation"
)
_THIRD = ", either version 3 of the License"

#: (label, notice) pairs: customary wordings of public license notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                 "with the License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", _GNU.format("General")),
    ("lgpl", _GNU.format("Lesser General")),
    ("agpl", _GNU.format("Affero General")),
    ("gpl-3", _GNU.format("General") + _THIRD),
    ("lgpl", _GNU.format("Lesser General") + _THIRD),
    ("agpl", _GNU.format("Affero General") + _THIRD),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
]

#: Words for the licensed thing, which notices exchange freely.
GENERIC_WORDS = {b"program", b"library", b"software", b"work", b"file"}

#: Words that a version number follows.
VERSION_WORDS = {b"version", b"v", b"license", b"licence"}

SCHEMA = (
    "n_words long, phrases array<struct<label: string, first_word: long>>, "
    "blocks array<struct<label: string, first_word: long, last_word: long, containment: double, decisive: boolean>>"
)


class Template:
    """A notice as words in corpus order (rarest first) with the overlap the threshold asks for."""

    def __init__(self, label: str, notice: str, frequency: dict[bytes, int], threshold: float):
        words = plain_words(notice)
        self.label, self.length = label, len(words)
        self.order = {w: i for i, w in enumerate(sorted(set(words), key=lambda w: (frequency.get(w, 0), w)))}
        self.need = max(1, math.ceil(threshold * len(self.order) - 1e-9))
        self.prefix = frozenset(w for w, i in self.order.items() if i <= len(self.order) - self.need)
        self.versions = {w for w in plain_words(label) if w.isdigit() and w in self.order}
        #: for each similar notice, the words that it lacks
        self.own: list[set[bytes]] = []
        #: for each notice that holds all words of this one, the words that it adds
        self.added: list[set[bytes]] = []

    def set_apart(self, others: list[Template]) -> None:
        """Note what tells this notice from those whose full text would match it too."""
        for other in others:
            own, added = self.order.keys() - other.order.keys(), other.order.keys() - self.order.keys()
            if other.label == self.label or len(self.order) - len(own) < self.need:
                continue
            if own - GENERIC_WORDS:
                self.own.append(own - GENERIC_WORDS)
            elif added - GENERIC_WORDS:
                self.added.append(added - GENERIC_WORDS)

    def decisive(self, words: list[bytes]) -> bool:
        """Whether the words can't be a similar notice or another version; words may be split, as in "share alike"."""
        pairs = list(pairwise(words))
        held = {*words, *(a + b for a, b in pairs)}
        versions = {b for a, b in pairs if a in VERSION_WORDS} | {w[1:] for w in words if w[:1] == b"v"}
        named = self.versions <= versions and not any(held.isdisjoint(own) for own in self.own)
        return named and not any(added <= held for added in self.added)

    def blocks(self, words: list[bytes]) -> Iterator[tuple[str, int, int, float, bool]]:
        """(label, first word, last word, containment, decisive) of the matching stretches, overlapping blocks merged."""
        places = [(at, self.order[word]) for at, word in enumerate(words) if word in self.order]
        held = [0] * len(self.order)
        distinct, stop, last = 0, 0, None
        for start, (at, rank) in enumerate(places):
            while stop < len(places) and places[stop][0] < at + 2 * self.length:
                distinct += not held[places[stop][1]]
                held[places[stop][1]] += 1
                stop += 1
            if distinct >= self.need:
                end = places[stop - 1][0]
                found = (at, end, distinct / len(self.order), self.decisive(words[at : at + 2 * self.length]))
                if last and at <= last[1]:
                    last = (last[0], end, max(last[2], found[2]), last[3] or found[3])
                else:
                    if last:
                        yield self.label, *last
                    last = found
            held[rank] -= 1
            distinct -= not held[rank]
        if last:
            yield self.label, *last


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[str, int]]:
    """(label, index of the first word) of every place where a phrase's words stand in a row."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        key, at, counted, index = b" " + b" ".join(plain_words(phrase)) + b" ", -1, 0, 0
        while (at := line.find(key, at + 1)) >= 0:
            index += line.count(b" ", counted, at)
            counted = at
            found.append((label, index))
    return sorted(found, key=lambda x: (x[1], x[0]))


def notice_word_frequencies(docs: DataFrame, text_col: str, notices: list[tuple[str, str]]) -> dict[bytes, int]:
    """Number of documents that hold each word of the notices; one count per notice word reaches the driver."""
    vocabulary = frozenset(w for _, notice in notices for w in plain_words(notice))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts: dict[bytes, int] = defaultdict(int)
        for (text,) in rows:
            for word in vocabulary.intersection(plain_words(text)):
                counts[word] += 1
        yield from ((word.decode(), n) for word, n in counts.items())

    partial = map_rows(docs.select(text_col), run, "word string, n long")
    return {r.word.encode(): r.n for r in partial.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """Phrases and notice blocks of every document, with word positions counted from 0.

    Returns the id, ``n_words``, ``phrases`` and ``blocks``. Null and empty texts have no words and
    empty lists. Repeated rows and null ids each keep their row; other columns are ignored.
    """
    frequency = notice_word_frequencies(docs, text_col, notices)
    templates = [Template(label, notice, frequency, threshold) for label, notice in notices]
    for template in templates:
        template.set_apart(templates)
    rarest: dict[bytes, list[int]] = defaultdict(list)
    for number, template in enumerate(templates):
        for word in template.prefix:
            rarest[word].append(number)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            words = plain_words(text)
            named = [{"label": label, "first_word": at} for label, at in phrase_places(words, phrases)]
            possible = sorted({number for word in rarest.keys() & words for number in rarest[word]})
            blocks = [
                dict(zip(("label", "first_word", "last_word", "containment", "decisive"), block))
                for number in possible
                if len(words) >= templates[number].need
                for block in templates[number].blocks(words)
            ]
            yield key, len(words), named, blocks

    kept = docs.select(F.col(id_col), F.col(text_col))
    return map_rows(kept, run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {SCHEMA}")
