"""Licenses in documents, by patience alignment with full license texts and usual notices."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that tell licenses apart, besides numbers.  A notice must have its own in place, and no other between them.
TELLING = set("""apache mit bsd isc zlib unlicense gnu general lesser library affero gpl lgpl agpl gfdl mozilla mpl eclipse epl artistic cc cc0 zero creative commons attribution nc sa nd noncommercial sharealike noderivatives
                 noderivs""".split())
_NUMBER = re.compile(r"v?\d+")
#: Names written in one word with their version, as in GPLv3.
_VERSIONED = re.compile(r"(?:[al]?gpl|gfdl|mpl|epl)v?\d+")
#: Words that may stand between the names of two licenses of one notice.
JOINING = {"and", "or", "the", "a", "under", "either", "both", "also", "license", "licenses", "licence", "licences"}
#: How a notice names a license.
LEADS = ("licensed under {}", "licensed under the {}", "released under the {}", "this work is licensed under the {}", "under the terms of the {}")
#: Names of each license in notices; a license without its version goes by the name of its family.
NAMES = {
    "Apache": ["Apache License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License, Version 2", "Apache 2.0"],
    "MIT": ["MIT License", "MIT"],
    "BSD": ["BSD License", "BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License", "ISC"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "MPL": ["Mozilla Public License", "MPL"],
    "EPL": ["Eclipse Public License", "EPL"],
    "Artistic-1.0": ["Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"],
}
for _id, _name, _versions in [("MPL", "Mozilla Public License", ("1.1", "2.0")), ("EPL", "Eclipse Public License", ("1.0", "2.0"))]:
    for _v in _versions:
        NAMES[f"{_id}-{_v}"] = [f"{_name}, version {_v}", f"{_name}, v. {_v}", f"{_name} v{_v}", f"{_id} {_v}"]
for _id, _name, _versions in [("GPL", "GNU General Public License", ("1", "2", "3")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
                              ("LGPL", "GNU Library General Public License", ("2",)), ("AGPL", "GNU Affero General Public License", ("3",)),
                              ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3"))]:
    NAMES.setdefault(_id, []).extend([_name, _id])
    for _v in _versions:
        NAMES[f"{_id}-{_v if '.' in _v else _v + '.0'}"] = [
            f"{_name}, version {_v}", f"{_name} v{_v}", f"{_id} version {_v}", f"{_id} {_v}", f"{_id} v{_v}", f"{_id}v{_v}",
            f"{_name} as published by the Free Software Foundation; either version {_v} of the License"]
for _terms, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NAMES[f"CC-{_terms}"] = [f"CC {_terms}", f"Creative Commons {_name} License"]
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_terms}-{_v}"] = [f"CC {_terms} {_v}", f"Creative Commons {_name} {_v} License", f"Creative Commons {_name} {_v} International License"]
        if "ND" in _terms:
            NAMES[f"CC-{_terms}-{_v}"].append(f"Creative Commons {_name.replace('NoDerivatives', 'NoDerivs')} {_v} License")
#: Usual wordings of license notices.
NOTICES = [
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((_id, _lead.format(_name)) for _id, _names in NAMES.items() for _name in _names for _lead in LEADS),
    *((_id, f"SPDX-License-Identifier: {_id}") for _id in NAMES),
]
#: Full texts of licenses, one file each.
TEXTS = Path(__file__).with_name("license_texts")
#: Words that a text's title or terms share with no license that lacks them.
TERMS = {"affero", "lesser", "sharealike", "noncommercial", "noderivatives"}
#: Share of the words of a notice or license text that must be found in order.
COVERAGE = 0.8
_WORD = re.compile(r"\w+")


def patience(text: list[str], notice: list[str], at: int = 0, to: int = 0) -> list[tuple[int, int]]:
    """Matching positions of two word lists, in order.

    Equal words at both ends match first.  Words that occur once on each side
    are anchors; their longest increasing subsequence is kept, and the gaps
    between anchors are aligned in the same way.
    """
    head = 0
    while head < min(len(text), len(notice)) and text[head] == notice[head]:
        head += 1
    tail = 0
    while tail < min(len(text), len(notice)) - head and text[-1 - tail] == notice[-1 - tail]:
        tail += 1
    found = [(at + i, to + i) for i in range(head)]
    a, b = text[head:len(text) - tail], notice[head:len(notice) - tail]
    ones = [{w for w, n in Counter(words).items() if n == 1} for words in (a, b)]
    place = {w: i for i, w in enumerate(b)}
    anchors = [(i, place[w]) for i, w in enumerate(a) if w in ones[0] and w in ones[1]]
    ends, tops, before = [], [], {}
    for anchor in anchors:
        pile = bisect_left(ends, anchor[1])
        before[anchor] = tops[pile - 1] if pile else None
        ends[pile:pile + 1], tops[pile:pile + 1] = [anchor[1]], [anchor]
    kept, anchor = [], tops[-1] if tops else None
    while anchor:
        kept.append(anchor)
        anchor = before[anchor]
    i = j = 0
    for x, y in [*reversed(kept), (len(a), len(b))] if kept else []:
        found += patience(a[i:x], b[j:y], at + head + i, to + head + j)
        if x < len(a):
            found.append((at + head + x, to + head + y))
        i, j = x + 1, y + 1
    return found + [(at + len(text) - k, to + len(notice) - k) for k in range(tail, 0, -1)]


def license_texts(folder: Path = TEXTS) -> list[tuple[str, str]]:
    """``(license, text)`` of each file; only the session's own process reads them."""
    return [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(folder.glob("*.txt"))]


def densest(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The run of pairs that remains without strays at its ends; four words in between outweigh a pair."""
    best, score, start, kept = 0.0, 0.0, 0, (0, 0)
    for k, (i, _) in enumerate(pairs):
        score -= (i - pairs[k - 1][0] - 1) / 4 if k else 0
        if score <= 0:
            score, start = 0.0, k
        score += 1
        if score > best:
            best, kept = score, (start, k + 1)
    return pairs[slice(*kept)]


class TextFinder:
    """Finds all places where a text covers enough of a full license text."""

    def __init__(self, texts: list[tuple[str, str]], coverage: float = COVERAGE):
        self.coverage = coverage
        self.texts = [(name, _WORD.findall(text.lower())) for name, text in texts]
        self.counts = counts = [Counter(words) for _, words in self.texts]
        self.row = {w: i for i, w in enumerate(sorted(set().union(*counts)))}
        self.uses = np.array([[c[w] for c in counts] for w in self.row], np.int32).reshape(len(self.row), len(counts))
        self.least = np.array([coverage * len(words) for _, words in self.texts])
        self.once = [{w: i for i, w in enumerate(words) if count[w] == 1} for (_, words), count in zip(self.texts, counts)]

    def candidates(self, words: list[str]) -> list[int]:
        """Texts of which enough words occur at all; no other can be covered."""
        known = [self.row[w] for w in self.row.keys() & set(words)]
        return np.flatnonzero((self.uses[known].sum(axis=0) >= self.least) & (len(words) >= self.least)).tolist()

    def find(self, words: list[str]) -> list[tuple[str, list[tuple[int, int]], float]]:
        """``(license, pairs, coverage)`` of each place, which may overlap."""
        found = []
        for n in self.candidates(words):
            name, full = self.texts[n]
            slack = len(full) // 4
            # Words that the license text has once show where it would start; places are grouped by that.
            starts: dict[int, list[int]] = {}
            for at, word in enumerate(words):
                if word in self.once[n]:
                    start = at - self.once[n][word]
                    starts.setdefault(start // slack, []).append(start)
            ends: list[tuple[int, int]] = []
            for group in sorted(starts.values(), key=len, reverse=True):
                middle = sorted(group)[len(group) // 2]
                if any(a - slack <= middle <= a + slack for a, _ in ends):
                    continue
                begin = max(0, middle - slack)
                near = words[begin:max(0, middle + len(full) + slack)]
                if (Counter(near) & self.counts[n]).total() < self.least[n]:
                    continue
                pairs = densest(patience(near, full, begin))
                # Words next to the ends may have been matched with strays.
                while pairs and min(pairs[0]) > 0 and words[pairs[0][0] - 1] == full[pairs[0][1] - 1]:
                    pairs.insert(0, (pairs[0][0] - 1, pairs[0][1] - 1))
                while pairs and pairs[-1][0] + 1 < len(words) and pairs[-1][1] + 1 < len(full) and words[pairs[-1][0] + 1] == full[pairs[-1][1] + 1]:
                    pairs.append((pairs[-1][0] + 1, pairs[-1][1] + 1))
                if len(pairs) < self.least[n]:
                    continue
                ends.append((pairs[0][0] - pairs[0][1], pairs[-1][0]))
                if TERMS.intersection(words[pairs[0][0]:pairs[-1][0]]) <= set(full):
                    found.append((name, pairs, len(pairs) / len(full)))
        return found


def is_telling(word: str) -> bool:
    return word in TELLING or any(p.fullmatch(word) for p in (_NUMBER, _VERSIONED))


class NoticeFinder:
    """Finds all places where a text covers enough of a license text or a known notice.

    A notice must have all words that tell its license from others.  Further
    licenses that a notice names, as in "MIT or Apache 2.0", are found by name.
    """

    def __init__(self, notices=NOTICES, coverage: float = COVERAGE, texts: list[tuple[str, str]] | None = None):
        self.coverage = coverage
        self.full = TextFinder(license_texts() if texts is None else texts, coverage)
        self.notices, self.own = [], {}
        for name, text in dict.fromkeys(notices):
            words = _WORD.findall(text.lower())
            marks = {i for i, w in enumerate(words) if is_telling(w)}
            self.notices.append((name, words, marks, {words[i] for i in marks}))
            self.own.setdefault(name, set()).update(words[i] for i in marks)
        self.names: dict[str, list[tuple[list[str], str]]] = {}
        for words, name in sorted(((_WORD.findall(n.lower()), name) for name, names in NAMES.items() for n in names), key=lambda x: (-len(x[0]), x)):
            self.names.setdefault(words[0], []).append((words, name))
        # A notice's telling words are all in the text, so one of them leads to it.  Without any, a text that
        # covers the notice holds at least one of any (1 - coverage) share of its words, plus one.
        common = Counter(w for _, words, _, _ in self.notices for w in set(words))
        self.seeds: dict[str, list[tuple[int, int]]] = {}
        for n, (_, words, marks, _) in enumerate(self.notices):
            if marks:
                chosen = [min(marks, key=lambda i: (words[i] not in TELLING, i))]
            else:
                chosen = sorted(range(len(words)), key=lambda i: (common[words[i]], -len(words[i]), i))[:int(len(words) * (1 - coverage) + 1e-9) + 1]
            for i in chosen:
                self.seeds.setdefault(words[i], []).append((n, i))

    def _tells(self, n: int, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether the pairs hold all telling words of notice ``n``, with no other license's between the pairs."""
        name, _, marks, _ = self.notices[n]
        between = words[pairs[0][0]:pairs[-1][0]] if marks else ()
        return sum(j in marks for _, j in pairs) == len(marks) and all(w in self.own[name] or not is_telling(w) for w in between)

    def _joined(self, words: list[str], at: int) -> tuple[str, int, int] | None:
        """``(license, first, last)`` of the license named next after word ``at``, if only joining words stand between."""
        first, joined = at + 1, False
        while first < len(words) and words[first] in JOINING:
            joined |= words[first] in ("and", "or")
            first += 1
        for name, license in self.names.get(words[first], ()) if joined and first < len(words) else ():
            if words[first:first + len(name)] == name:
                return license, first, first + len(name) - 1
        return None

    def find(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """``(license, start, end, coverage)`` in code points, in order; the best of overlapping places."""
        lowered = (text or "").lower()
        words = _WORD.findall(lowered)
        if self.seeds.keys().isdisjoint(words) and not self.full.candidates(words):
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in places]
        tried, found = set(), []
        for name, pairs, share in self.full.find(words):
            # Words in between count as missing, so that a text is not taken for a shorter one that it contains.
            start, end = pairs[0][0], pairs[-1][0]
            found.append((share, len(pairs), len(pairs) / share - 2 * len(pairs) + end + 1 - start - len(pairs), places[start][0], places[end][1], name))
        for at, word in enumerate(words):
            for n, i in self.seeds.get(word, ()):
                name, notice, _, telling = self.notices[n]
                slack = max(2, len(notice) // 4)
                start, end = max(0, at - i - slack), at + len(notice) - i + slack
                if (n, at - i) in tried or not telling.issubset(near := words[start:end]) or sum(w in near for w in notice) < self.coverage * len(notice):
                    continue
                tried.add((n, at - i))
                pairs = patience(words[start:at], notice[:i], start) + [(at, i)] + patience(words[at + 1:end], notice[i + 1:], at + 1, i + 1)
                if len(pairs) >= self.coverage * len(notice) and self._tells(n, words, pairs):
                    found.append((len(pairs) / len(notice), len(pairs), len(notice) - 2 * len(pairs), places[pairs[0][0]][0], places[pairs[-1][0]][1], name))
        kept: list[tuple[str, int, int, float]] = []
        # Best: most words in place, less those that are missing.
        for share, _, _, start, end, name in sorted(found, key=lambda f: (f[2], -f[1], f[3:])):
            if all(end <= a or b <= start for _, a, b, _ in kept):
                kept.append((name, start, end, share))
        last_word = {end: i for i, (_, end) in enumerate(places)}
        for _, _, end, _ in [*kept]:
            more = self._joined(words, last_word[end])
            while more:
                name, start, end = more[0], places[more[1]][0], places[more[2]][1]
                if any(a < end and start < b for _, a, b, _ in kept):
                    break
                kept.append((name, start, end, 1.0))
                more = self._joined(words, more[2])
        return sorted(kept, key=lambda k: k[1])


def find_licenses(docs: DataFrame, notices=NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """One row per document: ``doc_id, licenses`` (distinct names) and ``notices`` (places with their coverage).

    A place is a license's full text or a notice that names the license; its
    coverage is the share of that wording's words found in order.

    Null and empty texts, and texts without a notice, have empty lists.  Rows
    that repeat a ``doc_id`` are each searched; other columns are not read.
    """
    finder = NoticeFinder(notices, coverage)
    place = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finder.find(t.as_py()) for t in batch.column(1)]
            names = pa.array([sorted({f[0] for f in places}) for places in found], pa.list_(pa.string()))
            rows = [[dict(zip(("license", "start", "end", "coverage"), f)) for f in places] for places in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(rows, pa.list_(place))], ["doc_id", "licenses", "notices"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, licenses array<string>, notices array<struct<license:string,start:int,end:int,coverage:double>>")
