"""Licence statements: a classifier over word n-grams proposes families for windows of a text, and their templates confirm them.

The classifier knows families such as GPL; the version is read from the statement's own words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.llm import textarrays as ta

#: Common notices of public licences, by SPDX identifier or plain name.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "MIT": [
        "Released under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction.',
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "all-rights-reserved": ["All rights reserved."],
}
#: Names by which statements refer to a family.
NAMES = {
    "Apache": ["Apache License", "Apache Software License", "Apache 2.0"],
    "MIT": ["MIT License", "MIT Licence"],
    "GPL": ["GNU General Public License", "GNU GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL"],
    "BSD-3-Clause": ["BSD License", "BSD Licence"],
    "MPL": ["Mozilla Public License"],
    "CC-BY": ["CC BY", "Creative Commons Attribution"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-NC": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
}
UNKNOWN = "unknown"
FEATURES = 1 << 12
#: The classifier judges windows of so many words, one beginning at every third word of a paragraph.
WINDOW, STEP = 12, 3
#: A version stands in a statement or at most so many words after it.
VERSION_WORDS = 12
_VERSION = re.compile(r"\b(?:version|v\.?|licen[sc]e|apache|attribution|sharealike|noncommercial|by|sa|nc|gpl|lgpl|agpl)[\s-]*v?([0-9](?:\.[0-9])?)(?![0-9.]*[0-9])")
#: Part of a template's word pairs that a statement must hold.
LEAST_OVERLAP = 0.7
#: More words than any statement spans.
APART = 1 << 10
_MARK = np.isin(np.arange(256), [ord(c) for c in "*#/;%-!<>|"])
_STOP = np.isin(np.arange(256), [ord(c) for c in "\"'(),;:[]`"])
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_found = pa.schema([("doc_id", pa.int64()), ("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())])


def unmarked(piece: ta.Piece) -> ta.Piece:
    """The piece with spaces for comment marks: those before a line's first other character, and those that stand alone."""
    n = len(piece.data)
    place = np.arange(n)
    other = ~_MARK[piece.data] & ~_BLANK[piece.data]
    fresh = np.append(True, piece.data[:-1] == 10)[:n]
    fresh[piece.offsets[:-1][np.diff(piece.offsets) > 0]] = True
    leading = np.maximum.accumulate(np.where(other, place, -1)) < np.maximum.accumulate(np.where(fresh, place, 0))
    data = np.where(leading & _MARK[piece.data], np.uint8(32), piece.data)
    w = ta.words(ta.Piece(piece.first, data, piece.offsets))
    held = np.append(0, np.cumsum(other))
    for a, b in zip(*(x[held[w.end] == held[w.start]] for x in (w.start, w.end))):
        data[a:b] = 32
    return ta.Piece(piece.first, data, piece.offsets)


def unpunctuated(piece: ta.Piece) -> ta.Piece:
    """The piece with spaces for quotes, brackets, commas and the like, and for dots that end a word."""
    ends = np.append(_BLANK[piece.data[1:]] | _STOP[piece.data[1:]], True)[:len(piece.data)]
    ends[piece.offsets[1:][np.diff(piece.offsets) > 0] - 1] = True
    data = np.where(_STOP[piece.data] | (piece.data == ord(".")) & ends, np.uint8(32), piece.data)
    return ta.Piece(piece.first, data, piece.offsets)


def _hashes(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the words of each text."""
    out = []
    for piece in ta.pieces(pa.array(texts, pa.string())):
        w = ta.words(unpunctuated(piece))
        ends = np.searchsorted(w.text, np.arange(piece.count + 1))
        out += [w.hash[a:b] for a, b in zip(ends[:-1], ends[1:])]
    return out


def pairs(words: np.ndarray) -> np.ndarray:
    return ta.mix(words[:-1] * np.uint64(3) + words[1:])


def family_of(licence: str) -> str:
    """The identifier without its version."""
    return re.sub(r"-[0-9]\.[0-9]$", "", licence)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


class LicenceModel:
    """Multinomial logistic regression over hashed words and word pairs, with a class for everything else."""

    def __init__(self, texts: list[str], families: list[str], steps: int = 150, rate: float = 3.0):
        self.families = [*dict.fromkeys(map(family_of, TEMPLATES)), UNKNOWN]
        x = self.matrix(_hashes(texts))
        y = np.eye(len(self.families), dtype=np.float32)[[self.families.index(f) for f in families]]
        held = np.arange(len(x)) % 5 == 0
        seen, wanted = x[~held], y[~held]
        self.weights = np.zeros((FEATURES, len(self.families)), np.float32)
        balance = (1 / wanted.sum(0).clip(1))[wanted.argmax(1)][:, None] / np.float32(len(self.families))
        for _ in range(steps):
            self.weights -= rate * (seen.T @ ((self._softmax(seen @ self.weights) - wanted) * balance))
        # Temperature that makes the probabilities of held-out windows fit their outcomes best.
        scores = x[held] @ self.weights
        loss = {t: -np.log((self._softmax(scores * t) * y[held]).sum(1).clip(1e-12)).mean() for t in (0.5, 1, 2, 4, 8, 16)}
        self.sharpness = min(loss, key=loss.get)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    @staticmethod
    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(texts), FEATURES), np.float32)
        for row, words in zip(x, texts):
            np.add.at(row, _slots(np.concatenate([words, pairs(words)])), 1)
        return x / np.sqrt(x.sum(1, keepdims=True).clip(1))

    def predict(self, words: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest family and its probability for each window of words; ``start`` and ``end`` ascend."""
        best, chance = np.zeros(len(start), np.int64), np.zeros(len(start))
        zero = np.zeros((1, len(self.families)))
        for i in range(0, len(start), 1 << 14):
            part = slice(i, i + (1 << 14))
            a, b = start[part] - start[i], end[part] - start[i]
            held = words[start[i]:end[part][-1]]
            single, double = (np.concatenate([zero, np.cumsum(self.weights[_slots(h)], 0, np.float64)]) for h in (held, pairs(held)))
            score = (single[b] - single[a] + double[b - 1] - double[a]) / np.sqrt(2 * (b - a) - 1)[:, None]
            p = self._softmax(score * self.sharpness)
            best[part], chance[part] = p.argmax(1), p.max(1)
        return best, chance.round(6)


def samples(lines: list[str], each: int = 120, seed: int = 21) -> tuple[list[str], list[str]]:
    """Labelled windows: parts of notices and names among ordinary words, and ordinary words alone."""
    rng = np.random.default_rng(seed)
    plain = [w for line in lines for w in line.split()] or ["text"]
    texts, families = [], []
    for family in dict.fromkeys(map(family_of, TEMPLATES)):
        notices = [n for licence, held in TEMPLATES.items() if family_of(licence) == family for n in held] + NAMES.get(family, [])
        for i in range(each):
            words = notices[i % len(notices)].split()
            at = int(rng.integers(0, max(1, len(words) - WINDOW + 1)))
            words = words[at:at + WINDOW]
            around = [plain[j] for j in rng.integers(0, len(plain), int(rng.integers(0, WINDOW - len(words) + 1)))]
            cut = int(rng.integers(0, len(around) + 1))
            texts.append(" ".join(around[:cut] + words + around[cut:]))
            families.append(family)
    ordinary = [" ".join(plain[i:i + WINDOW]) for i in rng.integers(0, len(plain), 2000)]
    return texts + ordinary, families + [UNKNOWN] * len(ordinary)


def train(docs: DataFrame, sample: int = 1000) -> LicenceModel:
    """Learn from made notices and at most ``sample`` lines of the corpus that hold no notice, those with the lowest hashes."""
    line = docs.select(F.explode(F.split("text", "\n")).alias("line")).where(F.pmod(F.xxhash64("line"), F.lit(256)) == 0)
    ordinary = (line.where(F.length("line").between(1, 2000)).where(~F.lower("line").rlike("licen[sc]e|rights reserved|copyright"))
                .distinct().orderBy(F.xxhash64("line"), "line").limit(sample).collect())
    return LicenceModel(*samples([r.line for r in ordinary]))


def spans(at: np.ndarray, pair: np.ndarray, notice: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Where a text holds enough of a notice's word pairs close together: first and last pair, and the part held.

    ``at`` has the ascending places of the text's word pairs.  The tightest of the best windows counts.
    """
    reach = len(notice) + len(notice) // 4 + 2
    own = np.isin(pair, notice)
    at, pair = at[own], pair[own]
    starts = at[np.searchsorted(at, at + reach) - np.arange(len(at)) >= LEAST_OVERLAP * len(notice)]
    if not len(starts):
        return
    held, last = np.zeros(len(starts), np.int64), starts.copy()
    for p in notice:
        places = np.append(at[pair == p], at[-1] + reach)
        following = places[np.searchsorted(places, starts)]
        near = following < starts + reach
        held += near
        last = np.where(near, np.maximum(last, following), last)
    enough = held >= LEAST_OVERLAP * len(notice)
    starts, held, last = starts[enough], held[enough], last[enough]
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(starts, starts[i] + reach))
        best = i + int(np.lexsort((-starts[i:j], last[i:j], -held[i:j]))[0])
        yield int(starts[best]), int(last[best]), float(held[best] / len(notice))
        i = max(i + 1, int(np.searchsorted(starts, last[best], "right")))


def _confirming() -> dict[str, list[tuple[str, np.ndarray]]]:
    """For each family what its statements hold: names, and notices without one, each with the licence it stands for."""
    out: dict[str, list[tuple[str, np.ndarray]]] = {}
    for licence, notices in TEMPLATES.items():
        family = family_of(licence)
        names = NAMES.get(family, [])
        if family not in out:
            out[family] = [(family, pairs(h)) for h in _hashes(names)]
        nameless = [n for n in notices if not any(name.lower() in n.lower() for name in names)]
        out[family] += [(licence, np.unique(pairs(h))) for h in _hashes(nameless)]
    return out


def _scan(model: LicenceModel):
    templates = _confirming()
    known = {family: np.unique(np.concatenate([p for _, p in held])) for family, held in templates.items()}
    longest = {family: max(len(p) for _, p in held) for family, held in templates.items()}

    def statements(piece: ta.Piece, w: ta.Words, line: np.ndarray) -> Iterator[tuple[int, str, float, float]]:
        """First word, licence, probability and overlap of each statement."""
        # A blank line or another text ends a paragraph, and no statement goes on beyond it.
        ends = (line[1:] > line[:-1] + 1) | (w.text[1:] != w.text[:-1])
        n = len(w.hash)
        first = np.append(0, np.flatnonzero(ends) + 1)
        paragraph = np.append(0, np.cumsum(ends))
        last = np.append(first[1:], n)
        start = np.flatnonzero((np.arange(n) - first[paragraph]) % STEP == 0)
        end = np.minimum(start + WINDOW, last[paragraph[start]])
        best, chance = model.predict(w.hash, start, end)
        pair = pairs(w.hash)
        for number in np.unique(best):
            family = model.families[number]
            if family == UNKNOWN:
                continue
            of = best == number
            a, b, sure = start[of], end[of], chance[of]
            # Words near a proposed window, as far as a template may reach.
            near = np.zeros(n + 1, np.int64)
            np.add.at(near, np.maximum(a - 2 * longest[family], 0), 1)
            np.add.at(near, np.minimum(b + 2 * longest[family], n), -1)
            word = np.flatnonzero((np.cumsum(near)[:n - 1] > 0) & ~ends & np.isin(pair, known[family]))
            at = word + paragraph[word] * APART
            found = []
            for licence, notice in templates[family]:
                for x, y, overlap in spans(at, pair[word], notice):
                    x, y = word[np.searchsorted(at, [x, y])].tolist()
                    # The windows of this family that share words with the statement.
                    i, j = np.searchsorted(b, x, "right"), np.searchsorted(a, y + 2)
                    if i < j:
                        found.append((x, y + 2, licence, overlap, float(sure[i:j].max())))
            found.sort()
            stated = (-1, family)
            i = 0
            while i < len(found):
                # Notices of one family that overlap or begin in the same line are one statement.
                x, y = found[i][:2]
                j = i + 1
                while j < len(found) and w.text[found[j][0]] == w.text[x] and (found[j][0] < y or line[found[j][0]] == line[x]):
                    y = max(y, found[j][1])
                    j += 1
                licence = max((f[2] for f in found[i:j]), key=len)
                if any(family_of(t) == family != t for t in TEMPLATES):
                    to = min(y + VERSION_WORDS, int(last[paragraph[x]]), found[j][0] if j < len(found) else n)
                    version = _VERSION.search(piece.data[w.start[x]:w.end[to - 1]].tobytes().decode("utf-8", "replace").lower())
                    if version:
                        licence = f"{family}-{version[1]}" + ".0" * ("." not in version[1])
                    elif licence == family and stated[0] == w.text[x]:
                        licence = stated[1]
                    stated = (w.text[x], licence)
                yield x, licence, max(f[4] for f in found[i:j]), max(f[3] for f in found[i:j])
                i = j

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece in ta.pieces(batch.column(1)):
                clean = unpunctuated(unmarked(piece))
                w = ta.words(clean)
                if len(w.hash) < 2:
                    continue
                lines = np.flatnonzero(piece.data == 10)
                line = np.searchsorted(lines, w.start)
                for a, family, chance, overlap in statements(clean, w, line):
                    i = int(w.text[a])
                    rows.append((batch.column(0)[piece.first + i].as_py(), int(line[a] - np.searchsorted(lines, piece.offsets[i])), family, chance, overlap))
            yield pa.RecordBatch.from_pylist([dict(zip(_found.names, r)) for r in rows], _found)

    return scan


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each licence statement: doc_id, paragraph (its first line, from 0), family, probability and overlap.

    The classifier names a family for a window of words, and the words there must hold the
    family's name or most of one of its notices.  ``family`` includes the version that the
    statement gives, else the one that the text gave before, else none.  A statement may be
    wrapped over several lines, with or without comment marks, but does not go on after a
    blank line.  Null and empty texts have none; rows that repeat a document repeat its statements.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan(train(docs)), "doc_id long, paragraph long, family string, probability double, overlap double")
