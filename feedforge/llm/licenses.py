"""Licence scans: passages compared with licence templates by word bigrams.

The score is the Dice coefficient of the two sets of bigrams.  A passage may begin and end
at any word.  To reach the least score it must share most of a template's bigrams, so it
holds at least one of any few of them; only text around these anchors is compared.
SPDX lines name their licences outright.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

MIN_SCORE = 0.8

# Names that statements such as "licensed under the ..." give to licences.
NAMES = (
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License 2.0"),
    *((f"{short}-{version}", f"GNU {name}General Public License{joint}{number}")
      for short, name, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")), ("AGPL", "Affero ", ("3.0",)))
      for version in versions for joint in (", version ", " v") for number in (version.removesuffix(".0"),)),
)
_GNU_NOTICE = """{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public
    License as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."""

# The heading of a licence's full text, by which the text is found.
_GNU_HEADING = """GNU {0}GENERAL PUBLIC LICENSE Version {1} Copyright (C) {2} Free Software Foundation, Inc. {3}
    Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."""
_BOSTON = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"

# Licence statements and notices by SPDX identifier ("proprietary": none granted).
TEMPLATES = (
    *((licence, f"{verb} the {name}.") for licence, name in NAMES
      for verb in ("Licensed under", "Released under", "Distributed under the terms of")),
    ("GPL-2.0", _GNU_NOTICE.format("This program", ";", "", ";", "2")),
    ("LGPL-2.1", _GNU_NOTICE.format("This library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format("This program", ":", "Lesser ", ",", "3")),
    ("AGPL-3.0", _GNU_NOTICE.format("This program", ":", "Affero ", ",", "3")),
    ("GPL-2.0", _GNU_HEADING.format("", "2, June 1991", "1989, 1991", _BOSTON)),
    ("GPL-3.0", _GNU_HEADING.format("", "3, 29 June 2007", "2007", "<https://fsf.org/>")),
    ("LGPL-2.1", _GNU_HEADING.format("LESSER ", "2.1, February 1999", "1991, 1999", _BOSTON)),
    ("LGPL-3.0", _GNU_HEADING.format("LESSER ", "3, 29 June 2007", "2007", "<https://fsf.org/>")),
    ("AGPL-3.0", _GNU_HEADING.format("AFFERO ", "3, 19 November 2007", "2007", "<https://fsf.org/>")),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity
        that creates, contributes to the creation of, or owns Covered Software."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior written
        permission."""),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
)

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_CLOSING = re.compile(r"""[.!?;:"')\]]*(?=\s|\Z)""")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]*)", re.IGNORECASE)
# One identifier of an SPDX expression; an exception belongs to the licence before it.
_IDENTIFIER = re.compile(r"(?<![A-Za-z0-9.+-])(?!(?:AND|OR|WITH)\b)([A-Za-z0-9][A-Za-z0-9.-]*?)(?:-only|-or-later|\+)?(?![A-Za-z0-9.+-])(?:\s+WITH\s+[\w.-]+)?")

Bigram = tuple[str, str]


def bigrams(words: list[str]) -> set[Bigram]:
    """Neighbouring words, with a mark before the first and after the last."""
    return set(zip(["", *words], [*words, ""])) if words else set()


def dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


@lru_cache(maxsize=8)
def _prepared(templates: tuple[tuple[str, str], ...], min_score: float) -> tuple[list, dict[Bigram, list[int]]]:
    """Each template's licence, bigrams, least shared bigrams and longest passage in
    words; and the templates that each anchor stands for."""
    prepared, anchors = [], {}
    for number, (name, text) in enumerate(dict.fromkeys(templates)):
        words = _WORD.findall(text.lower())
        own = bigrams(words)
        need = math.ceil(min_score / (2 - min_score) * len(own) - 1e-9)
        prepared.append((name, own, need, int(len(words) * (2 - min_score) / min_score) + 2))
        # A match lacks fewer bigrams than these, so it holds one; long words are rare ones.
        inner = sorted((pair for pair in own if "" not in pair), key=lambda pair: (-len(pair[0]) - len(pair[1]), pair))
        for pair in inner[:len(own) - need + 1]:
            anchors.setdefault(pair, []).append(number)
    return prepared, anchors


def _matches(words: list[str], template: set[Bigram], need: int, longest: int, min_score: float) -> Iterator[tuple[float, int, int]]:
    """Score, first word and end of all passages of ``words`` that match one template."""
    inside = [pair in template for pair in zip(words, [*words[1:], ""])]
    before = [0, *accumulate(inside)]
    for first, word in enumerate(words):
        stop = min(len(words), first + longest)
        # The marks before and after a passage may be shared besides its pairs.
        if not (inside[first] or ("", word) in template) or before[stop] - before[first] + 2 < need:
            continue
        own, shared, last = set(), 0, ""
        for place in range(first, stop):
            pair = last, words[place]
            if pair not in own:
                own.add(pair)
                shared += pair in template
            last = words[place]
            both = shared + ((last, "") in template)
            if both >= need and 2 * both >= min_score * (len(own) + 1 + len(template)):
                yield 2 * both / (len(own) + 1 + len(template)), first, place + 1


def find_licences(text: str | None, templates=TEMPLATES, min_score: float = MIN_SCORE) -> Iterator[tuple[str, int, int, float]]:
    """Licence, start, end and score of each passage that matches a template or is named
    in an SPDX line; of overlapping passages, the best and then longest."""
    if not text:
        return
    prepared, anchors = _prepared(templates, min_score)
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    found = []
    if "spdx-license-identifier" in lower:
        for line in _SPDX.finditer(text):
            start = line.start()
            for licence in _IDENTIFIER.finditer(text, line.start(1), line.end(1)):
                found.append((-1.0, start - licence.end(), start, licence.end(), licence[1]))
                start = licence.end()
    words = _WORD.findall(lower)
    near: dict[int, list[int]] = {}
    for place, pair in enumerate(zip(words, words[1:])):
        if pair in anchors:
            for number in anchors[pair]:
                near.setdefault(number, []).append(place)
    spans = [word.span() for word in _WORD.finditer(lower)] if near else []
    for number, places in near.items():
        name, template, need, longest = prepared[number]
        begin = places[0]
        for place, following in zip(places, [*places[1:], len(words) + 2 * longest]):
            if following - place < 2 * longest:
                continue
            low = max(0, begin - longest)
            for score, first, end in _matches(words[low:place + longest + 1], template, need, longest, min_score):
                start, end = spans[low + first][0], spans[low + end - 1][1]
                closing = _CLOSING.match(lower, end)
                end = closing.end() if closing else end
                found.append((-score, start - end, start, end, name))
            begin = following
    taken: list[tuple[int, int]] = []
    for score, _, start, end, name in sorted(found):
        place = bisect(taken, (start, end))
        if (not place or taken[place - 1][1] <= start) and (place == len(taken) or taken[place][0] >= end):
            taken.insert(place, (start, end))
            yield name, start, end, -score


def licence_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     templates=TEMPLATES, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``licence``, ``start``, ``end`` and ``score`` of each licence passage.

    Texts without one, null and empty texts give no row; repeated rows each get theirs.
    """
    @F.arrow_udf("array<struct<licence:string,start:long,end:long,score:double>>")
    def run(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("licence", "start", "end", "score"), f))
                 for f in sorted(find_licences(text.as_py(), templates, min_score), key=lambda f: f[1])] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()),
                                                  ("end", pa.int64()), ("score", pa.float64())])))

    return (docs.select(F.col(id_column).alias("doc_id"), run(F.col(text_column)).alias("found"))
            .select("doc_id", F.inline("found")))
