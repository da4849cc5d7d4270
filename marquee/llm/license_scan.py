"""Find licence notices in texts by exact set similarity.

Texts are cut into overlapping blocks of words.  A block matches a template if
it contains the required share of the template's distinct words.  Words are
ordered from the globally rarest on; a match must share a word of the short
prefixes in that order, so only blocks with a rare licence word are looked at,
and of those the length and position filters drop most before the sets are
compared.  A match counts if its words also stand close together in the template's
order, and of overlapping matches the template that says more wins: share-alike
terms contain all words of plain attribution.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A-Z to a-z; every other ASCII character but digits and letters parts words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Phrases whose words must stand together, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences that licences ask to be copied, or that commonly refer to them.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("reserved", "All rights reserved; no part of this publication may be reproduced without prior written permission"),
]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def place_in_order(template: list[bytes], words: list[bytes], needed: int) -> tuple[int, int] | None:
    """Start and end of the shortest stretch of ``words`` with at least ``needed`` of the template's words in its order.

    It may be half as long again as the template.
    """
    width, best, own = len(template) * 3 // 2, None, set(template)
    for start in (i for i, word in enumerate(words) if word in own):
        # Most template words in order so far, for every part of the template.
        common = [0] * (len(template) + 1)
        for end, word in enumerate(words[start : start + width], start + 1):
            if word not in own:
                continue
            before = common
            common = [0]
            for i, wanted in enumerate(template):
                common.append(before[i] + 1 if wanted == word else max(before[i + 1], common[i]))
            if common[-1] >= needed:
                if best is None or end - start < best[1] - best[0]:
                    best = start, end
                break
    return best


class TemplateIndex:
    """Templates with their words in global order, rarest first, and an index of their prefixes."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[bytes, int], threshold: float):
        self.texts = [words_of(text.encode()) for _, text in templates]
        words = [sorted(set(text), key=lambda w: (frequency.get(w, 0), w)) for text in self.texts]
        everything = sorted({w for template in words for w in template}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(everything)}  # words of no template come last
        self.templates = [(label, frozenset(w), max(1, math.ceil(threshold * len(w) - 1e-9))) for (label, _), w in zip(templates, words)]
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for number, (template, (_, _, needed)) in enumerate(zip(words, self.templates)):
            for place, word in enumerate(template[: len(template) - needed + 1]):
                self.prefixes.setdefault(word, []).append((number, place))

    def matches(self, block: list[bytes]) -> Iterator[tuple[int, int, frozenset[bytes], str, float]]:
        """Start, end, words, label and containment of every template that the block matches."""
        distinct = set(block)
        known = sorted((w for w in distinct if w in self.rank), key=self.rank.__getitem__)
        met = set()
        for place, word in enumerate(known):
            for number, at in self.prefixes.get(word, ()):
                label, template, needed = self.templates[number]
                if number in met or len(distinct) < needed or place > len(distinct) - needed:
                    continue  # too short, or beyond the block's prefix
                if 1 + min(len(known) - place - 1, len(template) - at - 1) < needed:
                    continue  # too few words are left after this one
                met.add(number)
                shared, text = len(template & distinct), self.texts[number]
                stretch = shared >= needed and place_in_order(text, block, len(text) - len(template) + needed)
                if stretch:
                    yield *stretch, template, label, shared / len(template)


def strongest(matches: set[tuple]) -> Iterator[tuple[str, float]]:
    """Label and containment of the matches that no overlapping one with all their words and more outdoes."""
    for start, end, template, label, contained in matches:
        if not any(template < other and start < last and first < end for first, last, other, _, _ in matches):
            yield label, contained


def _places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    found = []
    for phrase, label in phrases:
        at = -1
        while True:
            try:
                at = words.index(phrase[-1], at + 1)
            except ValueError:
                break
            start = at - len(phrase) + 1
            if start >= 0 and words[start : at + 1] == phrase:
                found.append((start, label))
    return found


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES, threshold: float = 0.9, block: int = 40) -> DataFrame:
    """Licence phrases and notices in every document.

    ``documents`` has ``doc_id`` and ``text`` (null: empty); other columns are
    ignored.  Each template is looked for in blocks of ``block`` words, or of twice
    its own words if that is more.  They start every half block, so every notice
    lies whole in one; a template matches where a block has at least ``threshold``
    of its distinct words, close together and in order.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_phrases`` (places of ``phrases``),
    ``first_word`` and ``last_word`` (the first and last of these starts, else
    null), ``phrase_labels`` and ``labels`` (sorted arrays; the latter with those
    of templates) and ``score``, the highest containment found (one for a phrase).
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = frozenset(w for _, text in templates for w in words_of(text.encode()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                total.update(filter(vocabulary.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {bytes(r.word): r.n for r in counted.collect()}  # one row for each word of a template
    by_size: dict[int, list[tuple[str, str]]] = {}
    for label, text in templates:
        by_size.setdefault(max(block, 2 * len(words_of(text.encode()))), []).append((label, text))
    indexes = [(size, TemplateIndex(some, frequency, threshold)) for size, some in by_size.items()]
    parts = [(words_of(phrase.encode()), label) for phrase, label in phrases.items()]
    names = ["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                words = words_of(text.as_py())
                found = _places(words, parts)
                best = 1.0 if found else 0.0
                own = {label for _, label in found}
                labels = set(own)
                met = set()
                for size, index in indexes:
                    if index.prefixes.keys().isdisjoint(words):
                        continue
                    half = size // 2
                    near = {b for k, w in enumerate(words) if w in index.prefixes for b in (k // half - 1, k // half) if b >= 0}
                    for b in near:
                        met |= {(b * half + start, b * half + end, *match) for start, end, *match in index.matches(words[b * half : b * half + size])}
                for label, contained in strongest(met):
                    labels.add(label)
                    best = max(best, contained)
                starts = [start for start, _ in found]
                rows.append((len(words), len(found), min(starts, default=None), max(starts, default=None), sorted(own), sorted(labels), best))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(c), k) for c, k in zip(columns, kinds))], names)

    return texts.mapInArrow(scan, "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, labels array<string>, score double")
