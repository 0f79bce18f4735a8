"""Find licences in texts by an index of the templates' rarest words and their positions.

A word that few documents hold says most about where a licence may stand. Each rare word of a text
proposes the starts at which a template would have it in that place. Starts on which enough rare words
agree are compared word by word, and count only if the template's key phrase stands there in full.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short notices: a phrase and the licence that it names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Typical wording of licences: label, wording, and the phrase in it that must stand in full.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike", "creative commons attribution sharealike"),
]
#: A template is found where more than this share of it, by weight, stands in place.
LEAST_COVERED = 0.6
#: The index holds the rarest words of each template, up to this share of its weight. As it and LEAST_COVERED
#: add up to more than 1, no start that counts can do without them.
INDEXED = 0.7
Templates = list[tuple[str, str, str]]

#: A to Z become a to z, other ASCII characters but digits and letters become blanks.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters in lower case; null has none."""
    return (text or "").encode().translate(WORD_BYTES).split()


def vocabulary(templates: Templates) -> frozenset[bytes]:
    """All words of the notices and templates."""
    return frozenset(w for phrase in [*NOTICES, *(x for _, *wordings in templates for x in wordings)] for w in words_of(phrase))


class Template:
    """A licence's wording with its words' weights, and the postings of its rarest words."""

    def __init__(self, label: str, wording: str, key: str, weight: Callable[[bytes], float]) -> None:
        self.label, self.words, self.key = label, words_of(wording), tuple(words_of(key))
        self.weights = [weight(w) for w in self.words]
        self.total = sum(self.weights)
        self.postings: dict[bytes, list[int]] = {}
        indexed = 0.0
        for i in sorted(range(len(self.words)), key=lambda i: -self.weights[i]):
            if indexed < INDEXED * self.total:
                self.postings.setdefault(self.words[i], []).append(i)
                indexed += self.weights[i]
        #: What the rare words in place must weigh if all the others are in place too.
        self.needed = LEAST_COVERED * self.total - (self.total - indexed) - 1e-9

    def starts(self, places: dict[bytes, list[int]]) -> list[int]:
        """Starts on which enough rare words agree, from the places of each word."""
        agreed: dict[int, float] = defaultdict(float)
        for word, positions in self.postings.items():
            for i in positions:
                for place in places[word]:
                    agreed[place - i] += self.weights[i]
        return [start for start, weight in agreed.items() if weight >= self.needed]

    def covered(self, words: list[bytes], start: int) -> float:
        """The share of the template, by weight, that stands in place if it starts at ``start``."""
        cut = max(0, -start)  # words of the template that would stand before the text
        here = words[start + cut : max(0, start + len(self.words))]
        return sum(x for x, a, b in zip(self.weights[cut:], self.words[cut:], here, strict=False) if a == b) / self.total


class RareWordIndex:
    """Notices and templates by their rarest words, weighted by how few documents hold each word."""

    def __init__(self, documents: int, holding: dict[bytes, int], templates: Templates = TEMPLATES) -> None:
        self.weight = lambda word: math.log((documents + 1) / (holding.get(word, 0) + 1)) + 1e-3
        self.vocabulary = vocabulary(templates)
        self.notices = [(tuple(words_of(phrase)), label) for phrase, label in NOTICES.items()]
        self.templates = [Template(*template, self.weight) for template in templates]
        phrases = {phrase for phrase, _ in self.notices} | {t.key for t in self.templates}
        self.anchors = {phrase: max(range(len(phrase)), key=lambda i, p=phrase: self.weight(p[i])) for phrase in phrases}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """Where notices stand, with their labels, and how much of each licence's templates was found."""
        present = self.vocabulary.intersection(words)
        phrases = {phrase: anchor for phrase, anchor in self.anchors.items() if present.issuperset(phrase)}
        if not phrases:
            return [], {}
        templates = [t for t in self.templates if t.key in phrases]
        places: dict[bytes, list[int]] = {phrase[anchor]: [] for phrase, anchor in phrases.items()}
        places.update((word, []) for t in templates for word in t.postings)
        for place, word in enumerate(words):
            if word in places:
                places[word].append(place)
        found = {
            phrase: [p - anchor for p in places[phrase[anchor]] if p >= anchor and tuple(words[p - anchor : p - anchor + len(phrase)]) == phrase]
            for phrase, anchor in phrases.items()
        }
        notices = sorted((place, label) for phrase, label in self.notices for place in found.get(phrase, ()))
        covered: dict[str, float] = {}
        for template in templates:
            keys = found[template.key]
            for start in template.starts(places) if keys else ():
                first = bisect_left(keys, start)  # the key phrase must stand within the template
                if first < len(keys) and keys[first] <= start + len(template.words) - len(template.key):
                    share = template.covered(words, start)
                    if share > max(LEAST_COVERED, covered.get(template.label, 0)):
                        covered[template.label] = share
        return notices, covered


def scan_licenses(docs: DataFrame, templates: Templates = TEMPLATES) -> DataFrame:
    """Scan whole texts of ``docs`` (doc_id, text) for the short notices and ``templates``: label, wording
    of any length, and the key phrase in it that must stand in full.

    Returns for every row: doc_id, n_words, n_base (places of the short notices), first_word and
    last_word (the smallest and largest of those places, in words from 0, else null), base_labels
    (their licences), labels (with those that templates found) and score (1 for a notice, else
    the largest share of a template found, by weight). Null and empty texts have no words.
    """

    words_sought = vocabulary(templates)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                holding.update(words_sought.intersection(words_of(text.as_py())))
                holding[b""] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(holding, pa.binary()), "n": pa.array(holding.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(hold, "word binary, n long").groupBy("word").agg(F.sum("n"))
    holding = {bytes(word): n for word, n in counts.collect()}  # a row for each word of the templates at most
    documents = holding.pop(b"", 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RareWordIndex(documents, holding, templates)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                notices, covered = index.scan(words)
                base = sorted({label for _, label in notices})
                rows.append((len(words), len(notices), notices[0][0] if notices else None, notices[-1][0] if notices else None, ",".join(base), ",".join(sorted({*base, *covered})), 1.0 if notices else min(1.0, max(covered.values(), default=0.0))))
            if rows:
                types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True))], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in each document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
