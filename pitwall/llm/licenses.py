"""Licence notices inside documents, found by MinHash over overlapping windows of text.

Texts and notices are cut into shingles of five words, or as many as a shorter notice has. Windows as long as a notice slide over
the text by a quarter of their length, so one of them always covers most of a notice. Each
MinHash value is a band of its own; there are so many bands that a window with the least
similarity such a cover can have shares one with its notice in all but one of 10,000 cases.
What the bands retrieve is then verified: the share of the notice's shingles that are there. Where
notices of several licences fit a stretch, as those of the GNU licences do, the best one counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.common import documents_of

GNU_NOTICE = ("you can redistribute it and/or modify it under the terms of the GNU {} License as published by the "
              "Free Software Foundation, either version {} of the License, or (at your option) any later version")
# Customary notices by SPDX expression.
NOTICES = {
    "AGPL-3.0": [GNU_NOTICE.format("Affero General Public", 3)],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License"],
    "BSD-2-Clause OR BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, "
                                     "are permitted provided that the following conditions are met"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior "
                     "written permission"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to"],
    "GPL-2.0": [GNU_NOTICE.format("General Public", 2),
                "This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [GNU_NOTICE.format("General Public", 3),
                "This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "LGPL-2.1": [GNU_NOTICE.format("Lesser General Public", "2.1")],
    "LGPL-3.0": [GNU_NOTICE.format("Lesser General Public", 3)],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISSED = 1e-4

_WORD = re.compile(r"\w+")


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; of the whole sequence, if it is shorter."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:len(hashes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


Find = tuple[int, str, str, int, int, float]  # text number, licence, notice, start, end, containment


@dataclass
class Notice:
    license: str
    text: str
    shingles: np.ndarray


def band_count(step_share: float = 0.25) -> int:
    """Bands of one MinHash value each that miss a notice with probability ``MISSED`` at most."""
    shared = CONTAINMENT - step_share / 2
    similarity = shared / (2 - shared)
    return math.ceil(math.log(MISSED) / math.log(1 - similarity))


class Scanner:
    """Notices with shingles of ``size`` words, by window length."""

    def __init__(self, notices: list[tuple[str, str]], size: int):
        self.size = size
        self.notices = [Notice(name, text, np.unique(shingles(_WORD.findall(text.lower()), size))) for name, text in notices]
        odd = np.random.default_rng(7).integers(1, 1 << 63, band_count(), np.uint64)
        self.factors = odd | np.uint64(1)
        # Windows have power-of-two quarters; a notice uses the length next to its own.
        self.steps: dict[int, list[int]] = {}
        for i, notice in enumerate(self.notices):
            self.steps.setdefault(1 << max(0, round(math.log2(len(notice.shingles) / 4))), []).append(i)

    def candidates(self, text: np.ndarray) -> set[tuple[int, int]]:
        """``(notice, position)`` of windows that share a band with a notice."""
        found = set()
        for factor in self.factors:
            mixed = text * factor
            for step, members in self.steps.items():
                least = np.minimum.reduceat(mixed, np.arange(0, len(mixed), step))
                longest = max(len(self.notices[i].shingles) for i in members)
                width = min(len(least), max(1, round(longest / step)))
                windows = least[:len(least) - width + 1].copy()
                for i in range(1, width):
                    np.minimum(windows, least[i:len(windows) + i], out=windows)
                for i in members:
                    hits = np.flatnonzero(windows == (self.notices[i].shingles * factor).min())
                    found.update((i, int(hit) * step) for hit in hits)
        return found

    def verify(self, notice: Notice, text: np.ndarray) -> list[tuple[int, int, float]]:
        """``(first, last, containment)`` of the stretches of a text that hold the notice."""
        at = np.flatnonzero(np.isin(text, notice.shingles))
        gaps = np.flatnonzero(np.diff(at) > len(notice.shingles) + self.size) + 1
        out = []
        for run in np.split(at, gaps) if len(at) else []:
            share = len(np.unique(text[run])) / len(notice.shingles)
            if share >= CONTAINMENT:
                out.append((int(run[0]), int(run[-1]), share))
        return out

    def scan(self, texts: list[str]) -> Iterator[Find]:
        """The notices in a list of texts."""
        parts = [shingles(_WORD.findall(text.lower()), self.size) for text in texts]
        starts = np.cumsum([0, *map(len, parts)])
        if not starts[-1]:
            return
        pairs = set()
        for i, position in self.candidates(np.concatenate(parts)):
            # A window may begin in one text and hold the notice of a later one.
            last = position + 2 * len(self.notices[i].shingles) + 4
            first = int(np.searchsorted(starts, position, side="right")) - 1
            pairs.update((n, i) for n in range(first, int(np.searchsorted(starts, last, side="left")))
                         if n < len(texts))
        for n, i in sorted(pairs):
            notice = self.notices[i]
            for first, last, share in self.verify(notice, parts[n]):
                words = list(_WORD.finditer(texts[n]))
                end = min(last + self.size, len(words)) - 1
                yield n, notice.license, notice.text, words[first].start(), words[end].end(), share


def scanners(notices: dict[str, list[str]]) -> list[Scanner]:
    """One scanner for each length of shingle that the notices need."""
    by_size: dict[int, list[tuple[str, str]]] = {}
    for name, texts in notices.items():
        for text in texts:
            if words := _WORD.findall(text):
                by_size.setdefault(min(SHINGLE_WORDS, len(words)), []).append((name, text))
    return [Scanner(members, size) for size, members in by_size.items()]


def best_finds(finds: Iterable[Find]) -> list[Find]:
    """The finds without those that overlap a better one: more of the notice is there, or it is longer."""
    kept: dict[int, list[Find]] = {}
    for find in sorted(finds, key=lambda find: (-find[5], -len(find[2]), find)):
        rivals = kept.setdefault(find[0], [])
        if all(find[4] <= other[3] or other[4] <= find[3] for other in rivals):
            rivals.append(find)
    return sorted(find for finds in kept.values() for find in finds)


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``(doc_id, license, notice, start, end, containment)``: every licence notice in every text.

    ``start`` and ``end`` are character positions in the text. Upper and lower case and
    punctuation do not matter. Repeats of a notice right after one another are one find. Null
    texts, and texts shorter than a notice, hold none.
    """
    found_by = scanners(notices or NOTICES)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                some = batch.iloc[begin:begin + 256]
                texts = [text or "" for text in some["text"]]
                rows = best_finds(find for scanner in found_by for find in scanner.scan(texts))
                out = pd.DataFrame(rows, columns=["row", "license", "notice", "start", "end", "containment"])
                out["doc_id"] = some["doc_id"].astype("Int64").array[out["row"].to_numpy(int)]
                yield out.drop(columns="row")

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, license string, notice string, start int, end int, containment double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(documents_of(spark, folder))
