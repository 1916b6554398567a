"""License texts and notices in documents, found by fingerprints and placed by alignment.

Templates are whole license texts (the files in ``licenses/``), the headers that
their authors recommend for source files, and short notices.  Every template is
cut into parts of about ``PART`` words, and each part into runs of ``RUN``
words, of which winnowing keeps the smallest hash of each ``WINNOW``
neighbours.  The kept fingerprints form an inverted index from run to part and
place.  Where a document shares enough fingerprints with a part along one
diagonal, the part is aligned with the words around it, in a band that allows a
few inserted or missing words.  Parts that lie where the template would have
them are put together.  The result is the share of the template's words that
occur in order, and where they begin and end; a part of which less than half is
left counts as missing.

Where several templates match one place, the one with most words found there is
reported, and of equal ones the one that is covered best: a header of the LGPL
holds every word of the GPL's, but not the other way round.

Case and punctuation do not matter, and every document is searched as a whole.

Defined cases: a null or empty text has no match; a notice that occurs twice
is reported twice; repeated rows are scanned one by one; an empty table gives
an empty result; columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.llm.words import hash_words, mix64, slices

RUN = 3
WINNOW = 2
BAND = 6
MIN_COVERAGE = 0.8
PART = 48
MIN_PART = 0.5
# A part is aligned where it shares one fingerprint for so many of its words.
WORDS_PER_PRINT = 16

#: Notices that authors put on their work, recommended headers, and the openings of common license texts.
NOTICES: Mapping[str, str] = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "MIT notice": "Released under the MIT License",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MIT opening": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "BSD opening": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met"
    ),
    "GPL opening": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation"
    ),
    "GPL-2.0 header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version."
    ),
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version."
    ),
    "LGPL-2.1 header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at"
        " your option) any later version."
    ),
    "LGPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or (at"
        " your option) any later version."
    ),
    "AGPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or (at"
        " your option) any later version."
    ),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
        " required by applicable law or agreed to in writing, software distributed under the License is distributed on"
        " an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License."
    ),
}

SCHEMA = "doc_id long, license string, coverage double, start long, end long"


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Hash of the run of ``RUN`` words that begins at each word (the last ones are cut off)."""
    out = np.zeros(max(0, len(hashes) - RUN + 1), np.uint64)
    for step in range(RUN):
        out = mix64(out * np.uint64(31) + hashes[step : step + len(out)])
    return out


def winnow(runs: np.ndarray) -> list[int]:
    """Places of the runs kept: the smallest of every ``WINNOW`` neighbours."""
    kept = {i + int(np.argmin(runs[i : i + WINNOW])) for i in range(max(1, len(runs) - WINNOW + 1))}
    return sorted(kept) if len(runs) else []


def align(template: list[int], words: list[int], diagonal: int) -> tuple[int, int, int]:
    """Most template words found in order near ``diagonal``: how many, and their first and last place.

    ``diagonal`` is the place of the template's first word in ``words``; the
    alignment leaves it by at most ``BAND`` words.
    """
    width = 2 * BAND + 1
    # Best (matches, -first place, last place) per offset in the band.
    row = [(0, 0, -1)] * (width + 1)
    for i, word in enumerate(template):
        after = [(0, 0, -1)] * (width + 1)
        left = (0, 0, -1)
        for k in range(width):
            # Place j of the words; above it is offset k + 1 of the row before, left of it offset k - 1.
            j = diagonal + i + k - BAND
            best = max(row[k + 1], left)
            if 0 <= j < len(words) and words[j] == word:
                n, first, _ = row[k]
                best = max(best, (n + 1, first if n else -j, j))
            after[k] = left = best
        row = after
    n, first, last = max(row)
    return n, -first, last


def license_texts() -> dict[str, str]:
    """The whole license texts that come with the library, by name."""
    files = resources.files("idweave.llm").joinpath("licenses").iterdir()
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}


@dataclass(frozen=True)
class Match:
    """Words of a document, from ``start`` up to ``end``, that hold ``found`` words of a template."""

    found: int
    start: int
    end: int


class Index:
    """Fingerprints of all parts of the templates."""

    def __init__(self, templates: Mapping[str, str]) -> None:
        self.names = sorted(templates)
        hashed = hash_words(pa.array([templates[name] for name in self.names], pa.string()), plain=True)
        self.sizes = hashed.counts.tolist()
        self.parts: list[list[int]] = []
        self.template: list[int] = []
        self.offset: list[int] = []
        prints, parts, places = [], [], []
        for number, (low, high) in enumerate(zip(hashed.first[:-1], hashed.first[1:])):
            offset = 0
            for part in np.array_split(hashed.hashes[low:high], max(1, (high - low) // PART)):
                runs = _runs(part)
                kept = winnow(runs)
                prints += runs[kept].tolist()
                places += kept
                parts += [len(self.parts)] * len(kept)
                self.parts.append(part.tolist())
                self.template.append(number)
                self.offset.append(offset)
                offset += len(part)
        prints, parts, places = np.array(prints, np.uint64), np.array(parts, np.int64), np.array(places, np.int64)
        order = np.argsort(prints, kind="stable")
        self.prints, first = np.unique(prints[order], return_index=True)
        self.first = np.append(first, len(order))
        self.part_of, self.place_of = parts[order], places[order]
        self.needed = np.array([max(1, len(part) // WORDS_PER_PRINT) for part in self.parts], np.int64)

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document, part and diagonal wherever a document shares enough fingerprints with a part."""
        runs = _runs(hashes)
        if not len(runs) or not len(self.prints):
            return
        at = np.minimum(np.searchsorted(self.prints, runs), len(self.prints) - 1)
        hits = np.flatnonzero(self.prints[at] == runs)
        at = at[hits]
        n = self.first[at + 1] - self.first[at]
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[at], n)
        part, diagonal = self.part_of[entry], np.repeat(hits, n) - self.place_of[entry]
        doc = np.repeat(np.searchsorted(first, hits, side="right") - 1, n)
        order = np.lexsort((diagonal, part, doc))
        doc, part, diagonal = doc[order], part[order], diagonal[order]
        other = np.arange(len(order)) + self.needed[part] - 1
        inside = np.flatnonzero(other < len(order))
        other = other[inside]
        same = (doc[other] == doc[inside]) & (part[other] == part[inside])
        near = inside[same & (diagonal[other] - diagonal[inside] <= 2 * BAND)]
        last = (-1, -1, 0)
        for found in zip(doc[near].tolist(), part[near].tolist(), diagonal[near].tolist()):
            if found != last:
                yield found
            last = found

    def assemble(self, template: int, found: list[tuple[int, Match]], min_coverage: float) -> Iterator[Match]:
        """Occurrences of a template, put together from matches of its parts."""
        size = self.sizes[template]
        # Where the template would begin if nothing were missing before the part.
        placed = sorted((match.start - self.offset[part], part, match.found, match.start, match.end) for part, match in found)
        low = 0
        while low < len(placed):
            high, best = low, {}
            while high < len(placed) and placed[high][0] - placed[low][0] <= size // 2:
                _, part, n, start, end = placed[high]
                best[part] = max(best.get(part, (0, 0, 0)), (n, -start, end))
                high += 1
            total = sum(n for n, _, _ in best.values())
            if total >= min_coverage * size:
                yield Match(total, min(-start for _, start, _ in best.values()), max(end for _, _, end in best.values()))
            low = high


def scan_licenses(
    documents: DataFrame, templates: Mapping[str, str] | None = None, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """One row per text or notice: ``doc_id, license, coverage, start, end`` (code points, end exclusive).

    ``templates`` are texts by name; without them, ``NOTICES`` and :func:`license_texts` are looked for.
    """
    index = Index(NOTICES | license_texts() if templates is None else templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same notice stands in many documents.
        @lru_cache(maxsize=20_000)
        def aligned(part: int, near: bytes, diagonal: int) -> tuple[int, int, int]:
            return align(index.parts[part], np.frombuffer(near, np.uint64).tolist(), diagonal)

        for batch in batches:
            out: list[tuple] = []
            for low, high in slices(batch.column("text")):
                words = hash_words(batch.column("text").slice(low, high - low), plain=True)
                found: dict[tuple[int, int], list[tuple[int, Match]]] = defaultdict(list)
                for doc, part, diagonal in index.candidates(words.hashes, words.first):
                    size, template = len(index.parts[part]), index.template[part]
                    begin = max(int(words.first[doc]), diagonal - BAND)
                    near = words.hashes[begin : min(int(words.first[doc + 1]), diagonal + size + BAND)]
                    n, start, end = aligned(part, near.tobytes(), diagonal - begin)
                    if n >= (min_coverage if size == index.sizes[template] else MIN_PART) * size:
                        found[doc, template].append((part, Match(n, begin + start, begin + end + 1)))
                if not found:
                    continue
                whole: dict[int, list[tuple]] = defaultdict(list)
                for (doc, template), parts in found.items():
                    for match in index.assemble(template, parts, min_coverage):
                        coverage = match.found / index.sizes[template]
                        whole[doc].append((-match.found, -coverage, match.start, match.end, index.names[template]))
                points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                for doc, matches in whole.items():
                    first, base = int(words.first[doc]), points[words.offsets[doc]]
                    taken = np.zeros(int(words.first[doc + 1]) - first, dtype=bool)
                    for _, coverage, start, end, name in sorted(matches):
                        if 2 * taken[start - first : end - first].sum() < end - start:
                            taken[start - first : end - first] = True
                            span = points[words.starts[start]] - base, points[words.ends[end - 1]] - base
                            out.append((low + doc, name, -coverage, *map(int, span)))
            columns = list(zip(*out)) if out else [()] * 5
            kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), *map(pa.array, columns[1:], kinds)],
                names=["doc_id", "license", "coverage", "start", "end"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
