"""License notices in documents, found by conditional compression.

A block of text that repeats a template adds almost nothing to it: compressed with
the template as a raw dictionary it shrinks to a few bytes. Sentences that mention
licences, copyright or permission are candidates, alone or with the text right after
them. Each distinct candidate is compressed alone and with every template. The
templates are ranked by how much smaller the block gets, and the best ones are
confirmed by comparing the wording: at least ``similarity`` of the words must be the
template's, in order, its version numbers and names must be there, and no word that tells
licences apart, such as NonCommercial or Lesser, may be added or missing.

Templates are short notices as they stand in texts and source files; further ones can
be passed. Null texts have no notices. Every row is judged on its own, so repeated rows
give repeated results. Further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import sliced

_GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
        ("AGPL-3.0", "Affero ", "3"))
_GNU_TERMS = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")
_BSD_2 = (f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
          "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
          "disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = (" All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                    "This product includes software developed by the organization.")
_BSD_NAMES = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_CC = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_CC_VERSIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))

_STATED = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.") for name, kind, version in _GNU),
    *((name, f"{_GNU_TERMS}{kind}General Public License as published by the Free Software Foundation, either version {version} of the "
             "License, or (at your option) any later version.") for name, kind, version in _GNU),
    *((name, f"{_GNU_TERMS}{kind}General Public License version {version} as published by the Free Software Foundation.")
      for name, kind, version in _GNU),
    *((name, f"Licensed under the {name.split('-')[0]} v{version}.") for name, _, version in _GNU),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSD", _BSD),
    ("BSD", "Licensed under the BSD License."),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", "Licensed under the 2-Clause BSD License."),
    ("BSD-3-Clause", _BSD_2 + _BSD_NAMES),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License."),
    ("BSD-4-Clause", _BSD_2 + _BSD_ADVERTISING + _BSD_NAMES),
    ("0BSD", _ISC),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
             "and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *((f"CC-{short}-{version}", text) for short, long in _CC for version, area in _CC_VERSIONS for text in (
        f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {long} {version} {area} License.")),
    ("LicenseRef-Public-Domain", "This work is dedicated to the public domain."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
#: Usual notices by SPDX name; a name may have several. ``BSD`` is for notices that leave the number of clauses open.
NOTICES = (*_STATED, *((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(n for n, _ in _STATED)
                       if name != "BSD" and not name.startswith("LicenseRef")))
_CANDIDATE = (r"licen[sc]|copyright|permission|permitted|public domain|rights (?:are )?reserved|free software|redistribut|"
              r"source code form|accompanying materials|extent possible under law")
_MENTION = re.compile(_CANDIDATE, re.IGNORECASE)
_SENTENCE = re.compile(r"[^\s](?:[^\n.!?]|[.!?](?!\s))*[.!?]?")
_BETWEEN = re.compile(r"[\W_]*")
_WORD = re.compile(r"non[-\s]commercial|share[-\s]alike|no[-\s]deriv\w*|[al]?gpl(?=v\d)|(?:v(?=\d))?([^\W_]+(?:\.[^\W_]+)*)", re.IGNORECASE)
#: Words without which a notice is another one or none.
_NAMES = frozenset("mit apache gnu gpl lgpl agpl lesser library affero mozilla eclipse boost bsd 0bsd isc zlib unlicense unencumbered mpl epl bsl "
                   "cc cc0 creative attribution domain waived all reserved".split())
#: Words that make another licence of a notice, or none, wherever they are added or missing.
_APART = frozenset("noncommercial sharealike noderivatives lesser affero not".split())
_SAME = {"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives", "noderivs": "noderivatives", "noderivative": "noderivatives"}


def _words(text: str) -> tuple[list[str], list[int]]:
    """(words, where each ends); version 2.0, v2.0 and 2 are the same, and so are NC, non-commercial and NonCommercial."""
    found = list(_WORD.finditer(text))
    words = (re.sub(r"[-\s]", "", m[1] or m[0]).lower().removesuffix(".0") for m in found)
    return [_SAME.get(w, w) for w in words], [m.end() for m in found]


@lru_cache(maxsize=1)
def _templates(notices: tuple) -> list:
    """(name, words, names and numbers among them, compressor) of each notice."""
    out = []
    for name, text in notices:
        words, _ = _words(text)
        # the dictionary goes through the same normal form as the blocks
        raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        out.append((name, words, {w for w in words if w[0].isdigit() or w in _NAMES}, zstandard.ZstdCompressor(level=19, dict_data=raw)))
    return out


def _closest(wanted: list[str], words: list[str]) -> tuple[float, list]:
    """(similarity, matching blocks) of the part of ``words`` that is most like ``wanted``; a notice may stand inside a longer text."""
    matches = [m for m in SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks() if m.size]
    best = (0.0, [])
    for i in range(len(matches)):
        common = 0
        for j in range(i, len(matches)):
            common += matches[j].size
            share = 2 * common / (len(wanted) + matches[j].b + matches[j].size - matches[i].b)
            if share > best[0]:
                best = (share, matches[i : j + 1])
    return best


def best_notice(block: str, notices: tuple = NOTICES, similarity: float = 0.8, opening: int | None = None) -> dict | None:
    """The notice that a block states, or None: license, reduction, similarity, the words added and missing, and where it ends.

    Of several notices it is the first. With ``opening`` it must begin within so many characters.
    """
    words, ends = _words(block)
    if not words:
        return None
    text = " ".join(words).encode()
    alone = len(zstandard.ZstdCompressor(level=19).compress(text))
    there = set(words)
    ranked = sorted(((1 - len(t[3].compress(text)) / alone, -k) for k, t in enumerate(_templates(notices)) if t[2] <= there), reverse=True)
    found = []
    for reduction, k in ranked:
        name, wanted, needed, _ = _templates(notices)[-k]
        share, matches = _closest(wanted, words)
        if share < similarity:
            continue
        first, last = matches[0].b, matches[-1].b + matches[-1].size
        inside = {i for m in matches for i in range(m.b, m.b + m.size)}
        kept = {i for m in matches for i in range(m.a, m.a + m.size)}
        added = [words[i] for i in range(first, last) if i not in inside]
        missing = [w for i, w in enumerate(wanted) if i not in kept]
        if opening is not None and ends[first] > opening:
            continue
        if needed <= set(words[first:last]) and _APART.isdisjoint(added + missing) and "not" not in words[max(0, first - matches[0].a - 1) : first]:
            found.append((len(kept) - len(added) - len(missing), reduction, -k, first, last,
                          {"license": name, "reduction": reduction, "similarity": share, "added": added, "missing": missing,
                           "end": ends[last - 1]}))
    best = None
    while found:
        best = max(found)  # a longer notice may begin with the words of a shorter one
        found = [f for f in found if f[4] <= best[3]]
    return best and best[5]


def license_notices(docs: DataFrame, notices: tuple = NOTICES, similarity: float = 0.8) -> DataFrame:
    """A row for each notice found in ``docs`` (doc_id, text), with the code point at which its sentence starts.

    After a notice the search goes on with the next word, so what is left of a sentence counts as one.
    """
    longest = max(len(text) for _, text in notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, int], dict | None] = {}

        def judged(block: str, opening: int) -> dict | None:
            if (block, opening) not in known:
                if len(known) > 20_000:
                    known.clear()
                known[block, opening] = best_notice(block, notices, similarity, opening=opening)
            return known[block, opening]

        for batch in sliced(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                at = 0
                while sentence := _SENTENCE.search(text, at):
                    start, at = sentence.span()
                    if not _MENTION.search(sentence[0]):
                        continue
                    # a notice may go on over several lines or sentences, surely one without an end mark
                    blocks = (sentence[0], text[start : at + longest + longest // 8])
                    for block in blocks if sentence[0][-1] in ".!?" else blocks[::-1]:
                        if found := judged(block, len(sentence[0])):
                            end = start + found["end"]
                            rows.append({"doc_id": doc_id, "start": start, "notice": text[start : max(at, end)]} | found)
                            at = _BETWEEN.match(text, end).end()
                            break
            yield pa.RecordBatch.from_pylist(rows, _FOUND)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.where(F.col("text").rlike(f"(?i){_CANDIDATE}")).mapInArrow(
        run, "doc_id long, start long, notice string, license string, reduction double, similarity double, added array<string>, "
             "missing array<string>")


_FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("notice", pa.string()), ("license", pa.string()),
                    ("reduction", pa.float64()), ("similarity", pa.float64()), ("added", pa.list_(pa.string())), ("missing", pa.list_(pa.string()))])
