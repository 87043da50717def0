"""Licence scans by sentences: known sentences first, then rules over their order.

A text is split into sentences, each is normalised, and known ones get an identifier.  A
sentence may run over several lines.  Rules are tried in order on the identifiers' sequence;
a rule that matches neighbours uses them up, so a longer or stricter rule stands before those
that it contains.  Sentences that speak of licences but are unknown are reported too.

Defined results: a null or empty text has no licence; a repeated licence is reported once.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from habitmart.llm.tables import texts_of, with_arrow_columns

#: Normalised sentences and their identifiers.
SENTENCES = {
    "released under the mit license": "mit-named",
    "licensed under the mit license": "mit-named",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "licensed under the apache license version 2.0": "apache-2-named",
    "licensed under the apache license version 2.0 the license": "apache-2-named",
    "you may not use this file except in compliance with the license": "in-compliance",
    "you may obtain a copy of the license at": "copy-at",
    "this work is licensed under the gnu general public license version 3": "gpl-3-named",
    "this work is licensed under the gnu general public license version 2": "gpl-2-named",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl-3-or-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl-2-or-later",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of anyone nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mpl-2-named",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2.1 of the license or at your option any later version": "lgpl-2.1-or-later",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version": "lgpl-3-or-later",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "licensed under cc by nc 4.0": "cc-by-nc-4-named",
    "licensed under cc by 4.0": "cc-by-4-named",
    "licensed under cc by sa 4.0": "cc-by-sa-4-named",
    "licensed under cc0 1.0": "cc0-named",
    "all rights reserved": "reserved",
}
#: Licences that an ``SPDX-License-Identifier`` line may name; each such line is a known sentence.
SPDX = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "EUPL-1.2", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
]
#: Licences and the neighbouring identifiers that show them, in the order they are tried.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2-named", "in-compliance", "copy-at")),
    ("Apache-2.0", ("apache-2-named",)),
    ("MIT", ("mit-named",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-or-later", ("gpl-3-or-later",)),
    ("GPL-2.0-or-later", ("gpl-2-or-later",)),
    ("GPL-3.0-only", ("gpl-3-named",)),
    ("GPL-2.0-only", ("gpl-2-named",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-or-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-or-later",)),
    ("Unlicense", ("unlicense-grant",)),
    ("MPL-2.0", ("mpl-2-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-named",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-named",)),
    ("CC-BY-4.0", ("cc-by-4-named",)),
    ("CC0-1.0", ("cc0-named",)),
    ("all-rights-reserved", ("reserved",)),
    *((licence, (f"spdx-{licence}",)) for licence in SPDX),
]
#: Where a sentence ends: closing punctuation before white space, or a line break.
BREAK = re.compile(r"[.!?:;]+(?=\s|$)|\n")
NO_WORD = re.compile(r"[^\w.]+|(?<!\d)\.|\.(?!\d)|_")
#: The holder's name in the BSD licences, which differs from text to text.
HOLDER = re.compile(r"^neither the names? of .{1,200}? nor the names of (?:its|the|their) contributors")


def normalised(sentence: str) -> str:
    """Lower case words with one space between them; dots stay inside numbers."""
    return " ".join(NO_WORD.sub(" ", sentence.lower()).split())


SENTENCES |= {normalised(f"SPDX-License-Identifier: {licence}"): f"spdx-{licence}" for licence in SPDX}
LONGEST = max(map(len, SENTENCES)) + 200
#: Every known sentence begins with one of these words; a piece of text without them is skipped.
SPEAKS_OF_LICENCES = re.compile(r"licen[cs]e|copyright|rights reserved|public domain", re.I)
STARTS = re.compile(r"\b(?:" + "|".join(sorted({" ".join(s.split()[:2]) for s in SENTENCES})).replace(" ", r"[\W_]+") + r")\b", re.I)


def _opening(sentence: str) -> str:
    return " ".join(sentence.split(" ", 3)[:3])


OPENINGS = {_opening(s) for s in SENTENCES}
#: Sentences that name a licence count with whatever follows in the same sentence.
NAMED = [s for s, i in SENTENCES.items() if i.endswith("-named")]


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """Identifier, start and end of every known sentence; the longest one from each start."""
    stops = [stop.span() for stop in BREAK.finditer(text)] + [(len(text), len(text))]
    found, upto = [], 0
    for start in STARTS.finditer(text):
        if start.start() < upto or _opening(normalised(text[start.start(): start.start() + 200])) not in OPENINGS:
            continue
        best, at, said = None, start.start(), ""
        for i in range(bisect_left(stops, (at, 0)), len(stops)):
            if len(said) > LONGEST:
                break
            end, following = stops[i]
            said = f"{said} {normalised(text[at:min(end, at + 4 * LONGEST)])}".strip()
            at = following
            if said.startswith("neither"):
                said = HOLDER.sub("neither the name of anyone nor the names of its contributors", said)
            named = said if said in SENTENCES else max((s for s in NAMED if said.startswith(s + " ")), key=len, default=None) if not best else None
            if named:
                best = (SENTENCES[named], start.start(), end)
        if best:
            found.append(best)
            upto = best[2]
    return found


def licences_of(identifiers: list[str]) -> list[str]:
    """The licences that the rules find in the sequence, in the order of their places."""
    left: list[str | None] = list(identifiers)
    found: dict[int, str] = {}
    for licence, rule in RULES:
        n = len(rule)
        for i in range(len(left) - n + 1):
            if tuple(left[i:i + n]) == rule:
                found[i] = licence
                left[i:i + n] = [None] * n
    return list(dict.fromkeys(found[i] for i in sorted(found)))


def unknown_sentences(text: str, known: list[tuple[str, int, int]]) -> list[str]:
    """Whole sentences that speak of licences and overlap no known one, each once."""
    found: dict[str, None] = {}
    start, behind = 0, 0  # of the sentence; known ones that end before it
    while start < len(text):
        stop = BREAK.search(text, start)
        end = stop.start() if stop else len(text)
        while behind < len(known) and known[behind][2] <= start:
            behind += 1
        if (behind == len(known) or known[behind][1] >= end) and SPEAKS_OF_LICENCES.search(text, start, end):
            found[text[start:end].strip()] = None
        start = stop.end() if stop else len(text)
    return list(found)


def scan_licences(frame: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``licences``, ``licence_sentences`` (identifier, start, end) and ``unknown_sentences``."""
    column = frame.columns.index(text)
    sentence = T.StructType([T.StructField("sentence", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    fields = [
        T.StructField("licences", T.ArrayType(T.StringType())),
        T.StructField("licence_sentences", T.ArrayType(sentence)),
        T.StructField("unknown_sentences", T.ArrayType(T.StringType())),
    ]
    spans = pa.list_(pa.struct([("sentence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = texts_of(batch.column(column))
        known = [known_sentences(t) for t in texts]
        return [
            pa.array([licences_of([s for s, _, _ in k]) for k in known], pa.list_(pa.string())),
            pa.array([[{"sentence": s, "start": a, "end": b} for s, a, b in k] for k in known], spans),
            pa.array([unknown_sentences(t, k) for t, k in zip(texts, known)], pa.list_(pa.string())),
        ]

    return with_arrow_columns(frame, fields, compute)
