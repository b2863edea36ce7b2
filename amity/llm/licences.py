"""Finding licence notices and licence texts by the words they share with templates.

A line, a paragraph or a whole text matches a template if the Dice coefficient
of their word bigrams is high enough.  The coefficient cannot exceed what the
two sizes allow, so most templates are ruled out by counting words.  Notices and
licence texts inside longer text are found in word windows of template size.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIKENESS = 0.8
_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by the Free Software Foundation, "
        "either version {3} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
#: Standard notices and short licence texts, by licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", _GNU.format("program", ";", "General Public License", "2")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", _GNU.format("library", ";", "Lesser General Public License", "2.1")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", _GNU.format("library", ":", "Lesser General Public License", "3")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", _GNU.format("program", ":", "Affero General Public License", "3")],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "BSD": ["Licensed under the BSD License.", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC0-1.0": ["Licensed under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "Unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain.",
                  "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
}
#: The notices, and the full texts of the licences in the folder beside this file.
TEMPLATES = NOTICES | {path.stem: [*NOTICES.get(path.stem, []), path.read_text(encoding="utf-8")]
                       for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
_WORD = re.compile(r"[^\W_]+")
_PARAGRAPH = re.compile(r"\n[^\S\n]*\n")


def bigrams(text: str) -> set[tuple[str, str]]:
    """Pairs of neighbouring words, lower-cased, with the ends of the text as words too."""
    found = ["", *_WORD.findall(text.lower()), ""]
    return set(zip(found, found[1:]))


def dice(one: set, other: set) -> float:
    return 2 * len(one & other) / (len(one) + len(other))


class Templates:
    """Templates in order of size."""

    def __init__(self, templates: dict[str, list[str]], likeness: float):
        self.known = sorted(((bigrams(t), name) for name, texts in templates.items() for t in texts), key=lambda x: (len(x[0]), x[1]))
        self.sizes = [len(pairs) for pairs, _ in self.known]
        self.likeness = likeness
        #: 2 * smaller / (smaller + larger) must reach the likeness.
        self.ratio = likeness / (2 - likeness)
        #: Templates by their inner bigrams, for windows: these have no ends.
        self.inner = [({pair for pair in pairs if all(pair)}, name) for pairs, name in self.known]
        self.holders: dict[tuple[str, str], list[int]] = defaultdict(list)
        for number, (pairs, _) in enumerate(self.inner):
            for pair in pairs:
                self.holders[pair].append(number)

    def match(self, text: str) -> tuple[str, float] | None:
        # Repeated words make fewer bigrams than words, so only the lower bound can be told from the length.
        if len(text) < 2 * self.ratio * (self.sizes[0] - 2):
            return None
        pairs = bigrams(text)
        size = len(pairs)
        fits = self.known[bisect_left(self.sizes, size * self.ratio):bisect_right(self.sizes, size / self.ratio)]
        best = max(((dice(pairs, own), name) for own, name in fits), default=(0.0, ""))
        return (best[1], best[0]) if best[0] >= self.likeness else None

    def scan(self, text: str) -> list[dict]:
        found = {}
        for start, end in _units(text):
            if hit := self.match(text[start:end]):
                found[start, end] = {"licence": hit[0], "likeness": hit[1], "start": start, "end": end}
        units = list(found)
        for licence, likeness, start, end in self.windows(text):
            if not any(low <= start and end <= high for low, high in units):
                found[start, end] = {"licence": licence, "likeness": likeness, "start": start, "end": end}
        return [found[span] for span in sorted(found)]

    def windows(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, likeness, start, end) of word windows like a template; of overlapping ones the one that shares most."""
        words = [(m.group().lower(), m.start(), m.end()) for m in _WORD.finditer(text)]
        pairs = [(a[0], b[0]) for a, b in zip(words, words[1:])]
        places: dict[int, list[int]] = defaultdict(list)
        for at, pair in enumerate(pairs):
            for number in self.holders.get(pair, ()):
                places[number].append(at)
        hits = []
        for number, held in places.items():
            own, name = self.inner[number]
            if len(held) < self.ratio * len(own):
                continue
            at = np.array(held)
            last = np.searchsorted(at, at + len(own))
            shared, free = last - np.arange(len(at)), 0
            for first in np.flatnonzero(shared >= self.ratio * len(own)).tolist():
                # The fullest window of those that overlap with this one.
                if first >= free:
                    best = first + int(shared[first:last[first]].argmax())
                    low, high = held[best], held[last[best] - 1] + 1
                    window = set(pairs[low:high])
                    if (likeness := dice(window, own)) >= self.likeness:
                        hits.append((len(window & own), likeness, name, low, high))
                        free = int(last[best])
        taken: list[tuple[int, int]] = []
        found = []
        for _, likeness, name, low, high in sorted(hits, reverse=True):
            if all(high < a or b < low for a, b in taken):
                taken.append((low, high))
                found.append((name, likeness, words[low][1], words[high][2]))
        return found


def _units(text: str) -> Iterator[tuple[int, int]]:
    """Spans of each line, of each paragraph of several lines, and of the whole text."""
    spans, at = set(), 0
    for line in text.split("\n"):
        spans.add((at, at + len(line)))
        at += len(line) + 1
    at = 0
    for gap in _PARAGRAPH.finditer(text):
        spans.add((at, gap.start()))
        at = gap.end()
    yield from spans | {(at, len(text)), (0, len(text))}


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """The input with ``found_licences``: licence, likeness, start and end (code points) of each match.

    Every row is returned; null and empty texts have no match.  Between equally
    likely licences the later name wins.
    """
    @F.pandas_udf("array<struct<licence:string,likeness:double,start:long,end:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Templates(templates, likeness)
        for texts in batches:
            yield texts.map(lambda text: known.scan(text or ""))

    return docs.withColumn("found_licences", scan(F.coalesce("text", F.lit(""))))
