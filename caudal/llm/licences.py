"""Licence notices in documents, recognised by how well each known wording compresses a text.

Lines that mention a licence, alone or with the lines around them, are compressed as they are and with every
known notice as a raw dictionary.  The notice that saves most names the licence, provided that the exact wording
agrees: between the first and the last word that both have, they may differ only in words that say nothing about the
terms.  So a notice of which a telling word is missing needs no compression.  Sentences that refuse a licence ("not
released under ...") name none.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from caudal.llm.texts import text_slices

# Wordings by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "GNU AGPL v3",
                 "under the terms of the GNU Affero General Public License as published by the "
                 "Free Software Foundation, either version 3 of the License"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache-2.0",
                   "Apache License Version 2.0, January 2004"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Released under CC0 1.0", "Creative Commons Zero 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "GNU GPL v2", "licensed under GPLv2",
                "under the terms of the GNU General Public License as published by the "
                "Free Software Foundation, either version 2 of the License"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "GNU GPL v3", "licensed under GPLv3",
                "under the terms of the GNU General Public License as published by the "
                "Free Software Foundation, either version 3 of the License"],
    "ISC": ["ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "GNU LGPL v3",
                 "under the terms of the GNU Lesser General Public License as published by the "
                 "Free Software Foundation, either version 3 of the License"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["The Unlicense", "This is free and unencumbered software released into the public domain"],
}
# Identifiers in file headers and package data.  The two- and three-clause licences count as BSD.
IDENTIFIERS = {"BSD-2-Clause": "BSD", "BSD-3-Clause": "BSD", **{name: name for name in NOTICES if name != "BSD"}}
# Words that do not change which licence a notice means.
PLAIN = frozenset("a and are as by granted in is it its licence license licensed of or published released subject "
                  "terms the this to under v version work spdx identifier".split()) - {"by"}
CANDIDATE = (r"(?i)licen[cs]e|creative\W+commons|\bCC0?\b|\bA?L?GPL\b|redistribution\W+and\W+use"
             r"|permission\W+is\W+hereby|is\W+hereby\W+granted|unencumbered\W+software")
# Before and after a notice, within its sentence.
REFUSED = re.compile(r"\b(?:not(?!\s+only)|never|cannot|neither|nor|no\s+longer|refuse[sd]?|rejects?|\w+n['\u2019]t)\b"
                     r"[^.!?;]*$")
DENIED = re.compile(r"\W*(?:does|do|is|are|was|were|will|can)(?:\s*not|n['\u2019]t)\b")
# Lines over which a notice may be wrapped.
WRAPPED = 6
# Of longer lines, so many characters on each side of every mention of a licence are compared.
AROUND = 400
TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Match:
    licence: str
    notice: str
    saved: float
    # Where the notice begins in the text compared.
    start: int


def wordings() -> list[tuple[str, str]]:
    """(licence, known wording) of all notices and identifiers."""
    return ([(licence, notice) for licence, notices in NOTICES.items() for notice in notices]
            + [(licence, f"SPDX-License-Identifier: {name}") for name, licence in IDENTIFIERS.items()])


@cache
def _compressors() -> list[tuple[str, str, list[str], zstandard.ZstdCompressor]]:
    return [(licence, notice, TOKEN.findall(notice.lower()), zstandard.ZstdCompressor(
        level=19, dict_data=zstandard.ZstdCompressionDict(notice.lower().encode(), zstandard.DICT_TYPE_RAWCONTENT),
        write_content_size=False)) for licence, notice in wordings()]


@cache
def _plain_compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=19, write_content_size=False)


def agreement(notice: list[str], block: list[str]) -> tuple[int, int] | None:
    """The first and last word in ``block`` of the notice, if it holds the notice's words in order, but for plain ones."""
    blocks = [b for b in SequenceMatcher(None, notice, block, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return None
    missing = set(notice[:blocks[0].a]) | set(notice[blocks[-1].a + blocks[-1].size:])
    for left, right in zip(blocks, blocks[1:], strict=False):
        missing |= set(notice[left.a + left.size:right.a]) | set(block[left.b + left.size:right.b])
    if missing <= PLAIN and any(set(notice[b.a:b.a + b.size]) - PLAIN for b in blocks):
        return blocks[0].b, blocks[-1].b + blocks[-1].size - 1
    return None


def recognise(line: str) -> Match | None:
    """The licence that a line grants, if any."""
    # Only A-Z change, so places stay.
    lower = line.encode().lower().decode()
    tokens = list(TOKEN.finditer(lower))
    words = [t.group() for t in tokens]
    known = PLAIN.union(words)
    possible = [row for row in _compressors() if known.issuperset(row[2])]
    if not possible:
        return None
    text = lower.encode()
    alone = len(_plain_compressor().compress(text))
    ranked = sorted(((1 - len(packer.compress(text)) / alone, licence, notice, wording)
                     for licence, notice, wording, packer in possible), key=lambda r: (-r[0], r[1], r[2]))
    for saved, licence, notice, wording in ranked:
        if saved > 0 and (place := agreement(wording, words)):
            first, last = tokens[place[0]], tokens[place[1]]
            if not REFUSED.search(lower[:first.start()]) and not DENIED.match(lower, last.end()):
                return Match(licence, notice, saved, first.start())
    return None


def surroundings(text: str, start: int, stop: int) -> tuple[int, int]:
    """The range of whole words around a mention; it may go on in the next line."""
    low, high = max(0, start - AROUND), min(len(text), stop + AROUND)
    if low:
        low = text.find(" ", low, start) + 1 or low
    if high < len(text):
        high = max(stop, text.rfind(" ", stop, high))
    return low, high


def notices(text: str, candidate: re.Pattern[str], known: dict[str, Match | None]) -> list[tuple[int, str, Match]]:
    """(first line from 0, lines, match) of the notices in a text; ``known`` keeps what was recognised before."""

    def look(block: str) -> Match | None:
        if block not in known:
            known[block] = recognise(block)
        return known[block]

    lines = text.split("\n")
    starts = [0, *accumulate(len(line) + 1 for line in lines)]
    mentions: dict[int, list[re.Match[str]]] = {}
    for m in candidate.finditer(text):
        mentions.setdefault(bisect_right(starts, m.start()) - 1, []).append(m)
    long = {k for k in mentions if len(lines[k]) > 2 * AROUND}
    places = [k for k in mentions if k not in long]
    found = [(k, lines[k], match) for k in places if (match := look(lines[k]))]
    for k in long:
        seen = set()
        for m in mentions[k]:
            start, stop = surroundings(text, m.start(), m.end())
            match = look(text[start:stop])
            place = match and (match.licence, start + match.start)
            if match and place not in seen:
                found.append((k, text[start:stop], match))
                seen.add(place)
    # Notices do not go on over lines without words or over other notices.
    closed = {k for k, line in enumerate(lines) if not TOKEN.search(line.lower())} | {k for k, _, _ in found} | long
    for k in places:
        if k in closed:
            continue
        low, high = k, k + 1
        while low and low - 1 not in closed and k - low < WRAPPED - 1:
            low -= 1
        while high < len(lines) and high not in closed and high - k < WRAPPED:
            high += 1
        for size, start in ((n, a) for n in range(2, WRAPPED + 1) for a in range(k, k - n, -1)):
            if low <= start and start + size <= high:
                block = "\n".join(lines[start:start + size])
                if match := look(block):
                    found.append((start, block, match))
                    closed.update(range(start, start + size))
                    break
    return sorted(found, key=lambda f: f[0])


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per notice in ``docs`` (doc_id, text) that grants a known licence, on one line or wrapped.

    Columns: doc_id, line (its first, from 1), licence (SPDX identifier), notice (the known wording), saved (share of
    the compressed size) and text.  Null and empty texts have no lines; repeated rows give repeated rows.
    """

    @arrow_udf("array<struct<line:int,licence:string,notice:string,saved:double,text:string>>")
    def found(texts: pa.Array) -> pa.Array:
        candidate, known, rows = re.compile(CANDIDATE), {}, []
        for part in text_slices(texts):
            for text in part:
                rows.append([{"line": k + 1, "licence": match.licence, "notice": match.notice, "saved": match.saved,
                              "text": block} for k, block, match in notices(text, candidate, known)])
        return pa.array(rows, pa.list_(pa.struct([("line", pa.int32()), ("licence", pa.string()),
                                                  ("notice", pa.string()), ("saved", pa.float64()),
                                                  ("text", pa.string())])))

    return (docs.where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", F.explode(found.asNondeterministic()("text")).alias("found"))
            .select("doc_id", "found.*"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
