"""Licence notices in texts, found through a positional index of their rare words.

Some phrases name a licence wherever they stand.  Whole notices are found by
position: of each notice, the words that the fewest documents have go into an
index with their places in it.  A document's words found there each say where
the notice would have to begin, and where enough of them agree, the notice's
key phrases decide.  A few words more or less in between do no harm.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.words import spaced


@dataclass(frozen=True)
class Notice:
    """A licence notice, and the phrases that a text must have to count as one."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


#: Phrases that name a licence wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The notices by which files and documents are put under common licences.
NOTICES = [
    Notice("mit", "Released under the MIT License", ("under the mit license",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without limitation the"
        " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Notice("apache", "Licensed under the Apache License, Version 2.0", ("apache license version 2",)),
    Notice(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
        ("except in compliance with the license", "apache org licenses"),
    ),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license",)),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version.",
        ("redistribute it and or modify it", "gnu general public license"),
    ),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    Notice("agpl", "under the terms of the GNU Affero General Public License", ("gnu affero general public license",)),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met: Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
        ("redistribution and use in source and binary forms", "retain the above copyright notice"),
    ),
    Notice("bsd", "Licensed under the BSD License", ("under the bsd license",)),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("subject to the terms of the mozilla public license",),
    ),
    Notice("cc-by", "Licensed under CC BY 4.0", ("under cc by 4",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("under cc by sa",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("under cc by nc",)),
    Notice(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("creative commons attribution 4 0 international",),
    ),
    Notice(
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("creative commons attribution sharealike",),
    ),
    Notice(
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons attribution noncommercial",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software released into the public domain",),
    ),
]

#: Of each notice, so many of its rarest words are looked up, and this share of them must agree on where it begins.
RARE_WORDS = 8
AGREEING = 0.6

#: A licence that is only named counts so much; a whole notice counts 1.
NAMED_SCORE = 0.5


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return spaced(text).split()


def notice_words(notices: list[Notice] = NOTICES) -> set[bytes]:
    return {word for notice in notices for word in words_of(notice.text)}


def documents_holding(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How many rows of ``docs`` (text) hold each of a few ``words``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                holding.update(words.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(holding), "n": list(holding.values())}, columns=["word", "n"])

    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


class LicenceIndex:
    """Where the rare words of ``notices`` stand in them, and how the phrases of ``names`` begin.

    ``holding`` says how many documents hold a word; the fewer, the rarer.
    Words that it leaves out are the rarest.
    """

    def __init__(self, holding: Mapping[bytes, int], notices: list[Notice] = NOTICES, names: Mapping[str, str] = NAMES):
        self.labels = [notice.label for notice in notices]
        self.sizes = [len(words_of(notice.text)) for notice in notices]
        self.keys = [[b" " + b" ".join(words_of(phrase)) + b" " for phrase in notice.key_phrases] for notice in notices]
        self.names: dict[bytes, list[tuple[list[bytes], str]]] = {}
        for phrase, label in names.items():
            own = words_of(phrase)
            self.names.setdefault(own[0], []).append((own, label))
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        self.rare: list[int] = []
        for number, notice in enumerate(notices):
            own = words_of(notice.text)
            rarest = sorted(range(len(own)), key=lambda place: (holding.get(own[place], 0), own[place], place))[:RARE_WORDS]
            self.rare.append(len(rarest))
            for place in rarest:
                self.postings.setdefault(own[place], []).append((number, place))
        self.looked_up = self.postings.keys() | self.names.keys()

    def scan(self, text: str | None) -> dict:
        """What ``text`` says about licences; see ``SCAN`` for the fields."""
        words = words_of(text)
        starts, named = [], set()
        begins: dict[int, list[tuple[int, int]]] = {}
        for at in [i for i, word in enumerate(words) if word in self.looked_up]:
            for phrase, label in self.names.get(words[at], ()):
                if words[at : at + len(phrase)] == phrase:
                    starts.append(at)
                    named.add(label)
            for number, place in self.postings.get(words[at], ()):
                begins.setdefault(number, []).append((at - place, place))
        notices = [found for number, own in begins.items() for found in self._places(number, sorted(own), words)]
        score = max([found["agreeing"] for found in notices] + [NAMED_SCORE] * bool(named), default=0.0)
        return {
            "n_words": len(words), "n_base": len(starts), "first_word": starts[0] if starts else None,
            "last_word": starts[-1] if starts else None, "base_labels": ",".join(sorted(named)),
            "labels": ",".join(sorted(named | {found["label"] for found in notices})), "score": score,
            "notices": sorted(notices, key=lambda found: (found["first_word"], found["label"])),
        }

    def _places(self, number: int, begins: list[tuple[int, int]], words: list[bytes]) -> Iterator[dict]:
        """Where a notice stands: its rare words agree on its beginning, give or take a few words, and its key phrases follow."""
        slack = 1 + self.sizes[number] // 8
        low, free_from = 0, None
        held: Counter[int] = Counter()
        for high, (begin, place) in enumerate(begins):
            held[place] += 1
            while begins[low][0] < begin - slack:
                held[begins[low][1]] -= 1
                held += Counter()  # drops those that none of these say any more
                low += 1
            if len(held) < AGREEING * self.rare[number] or (free_from is not None and begin < free_from):
                continue
            following = begins[high + 1][0] if high + 1 < len(begins) else None
            if following is not None and following <= begins[low][0] + slack:
                continue  # more words may agree on the same place
            first, end = max(0, begins[low][0] - slack), begin + self.sizes[number] + slack
            around = b" " + b" ".join(words[first:end]) + b" "
            if all(key in around for key in self.keys[number]):
                free_from = begin + self.sizes[number]
                yield {"label": self.labels[number], "first_word": max(0, begins[low][0]), "agreeing": len(held) / self.rare[number]}


#: Fields of a scan: words; places that name a licence, the first and the last of them (from 0, null if none); licences
#: named, and those with a notice too (sorted, comma-joined); a score from 0 to 1; each notice with its first word and
#: the share of its rare words in place.
SCAN = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,"
    " notices array<struct<label: string, first_word: long, agreeing: double>>"
)


def licence_scan(docs: DataFrame, text: str = "text", notices: list[Notice] = NOTICES) -> Column:
    """What each text of ``docs`` says about licences, as a struct of the fields of ``SCAN``.

    Which words are rare is counted over all rows first.  A text that is null
    or has no words gives counts of 0, no labels and a score of 0.  Repeated
    rows give the same result each.
    """
    index = LicenceIndex(documents_holding(docs.select(F.col(text).alias("text")), notice_words(notices)), notices)

    @F.pandas_udf(SCAN)
    def scanned(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([index.scan(t) for t in batch])

    return scanned(F.col(text))
