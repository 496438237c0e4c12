"""Licences recognised by their sentences.

A text is cut into sentences and these are normalised to lower-case words. Known
licence sentences map to identifiers. Runs of identifiers are then matched
against rules, the more specific ones first, which say what sequence of
sentences makes which licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rentlake.llm.text_batches import annotate

# Names in running text, normalised, and the SPDX identifiers they stand for.
NAMES = {
    "mit license": "MIT", "x11 license": "X11", "isc license": "ISC", "zlib license": "Zlib",
    "apache license version 2 0": "Apache-2.0", "apache license 2 0": "Apache-2.0", "apache 2 0 license": "Apache-2.0",
    "apache license version 1 1": "Apache-1.1", "boost software license version 1 0": "BSL-1.0",
    "bsd 2 clause license": "BSD-2-Clause", "simplified bsd license": "BSD-2-Clause",
    "bsd 3 clause license": "BSD-3-Clause", "new bsd license": "BSD-3-Clause", "bsd license": "BSD-3-Clause",
    "gnu general public license version 2": "GPL-2.0-only", "gnu gpl version 2": "GPL-2.0-only", "gplv2": "GPL-2.0-only",
    "gnu general public license version 3": "GPL-3.0-only", "gnu gpl version 3": "GPL-3.0-only", "gplv3": "GPL-3.0-only",
    "gnu lesser general public license version 2 1": "LGPL-2.1-only", "gnu lesser general public license version 3": "LGPL-3.0-only",
    "gnu affero general public license version 3": "AGPL-3.0-only", "mozilla public license version 2 0": "MPL-2.0",
    "eclipse public license version 2 0": "EPL-2.0", "unlicense": "Unlicense", "cc0 1 0": "CC0-1.0",
    "cc by 3 0": "CC-BY-3.0", "cc by 4 0": "CC-BY-4.0", "cc by sa 3 0": "CC-BY-SA-3.0", "cc by sa 4 0": "CC-BY-SA-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0", "cc by nc sa 4 0": "CC-BY-NC-SA-4.0", "cc by nd 4 0": "CC-BY-ND-4.0",
    "cc by nc nd 4 0": "CC-BY-NC-ND-4.0",
    "creative commons attribution 4 0 international license": "CC-BY-4.0",
    "creative commons attribution sharealike 4 0 international license": "CC-BY-SA-4.0",
    "creative commons attribution noncommercial 4 0 international license": "CC-BY-NC-4.0",
}
# How a sentence says that something is under a named licence.
_REFERENCE = re.compile(r"(?:.* )?(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(.+?)(?: the license)?")
_TAG = re.compile(r"(?:.* )?spdx license identifier ([a-z0-9 +]+)")

# Sentences of licence texts and notices, normalised, and their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-as-is",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
}
# Sequences of sentences and the licence they make. The first rule that fits at a place wins.
RULES = [
    (("mit-grant", "mit-notice", "mit-as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-grant",), "MIT"),
    (("isc-grant",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("name:Apache-2.0", "apache-compliance", "apache-copy"), "Apache-2.0"),
    (("name:Apache-2.0", "apache-compliance"), "Apache-2.0"),
    (("gpl2-later",), "GPL-2.0-or-later"),
    (("gpl3-later",), "GPL-3.0-or-later"),
    (("mpl2-notice",), "MPL-2.0"),
    (("unlicense-grant",), "Unlicense"),
    *(((f"name:{licence}",), licence) for licence in dict.fromkeys(NAMES.values())),
]

# A clause number belongs to the sentence behind it, and the full stop of "v. 2.0" ends none.
# What introduces a list of conditions is a sentence.
_SENTENCE = re.compile(r"(?:\(?(?:[0-9]{1,2}|[a-z])[.)][ \t]+)?\S.*?(?:(?<!\s[vV])[.!?]+(?=\s|$)|(?:(?<=conditions)|(?<=\smet)):(?=\s)"
                       r"|(?=\n\s*(?:\n|[*\-]+\s|\(?[0-9]{1,2}[.)]\s))|$(?!\n))", re.S)
_LINE_START = re.compile(r"^[^\S\n]*(/\*+|\*+/|\*+|//+!?|#+|--+|;+|%+|<!--|-->|dnl|rem)?(?=\s|$)", re.M | re.I)
_SIGNAL = re.compile(r"licen[sc]e|permi(?:ssion|tted)|redistribut|warrant|copyright|public domain|cc by|cc-by|spdx|gplv", re.I)
_COPYRIGHT = re.compile(r"copyright |all rights reserved")

LICENCE = T.StructType([T.StructField("licence", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def normalised(sentence: str) -> str:
    return " ".join(re.findall(r"[a-z0-9+]+", sentence.lower()))


def sentence_id(sentence: str) -> str | None:
    """The identifier of a normalised sentence, or None if it isn't known."""
    if known := SENTENCES.get(re.sub(r"^(?:[0-9]+|[a-z]) ", "", sentence)):
        return known
    if match := _REFERENCE.fullmatch(sentence):
        for name in (match[1], f"{match[1]} license"):
            if name in NAMES:
                return f"name:{NAMES[name]}"
    if match := _TAG.fullmatch(sentence):
        return next((f"name:{licence}" for licence in set(NAMES.values()) if normalised(licence) == match[1]), None)
    return None


def without_comment_marks(text: str) -> str:
    """The text with blanks for the marks that begin the lines of a comment.

    An asterisk is such a mark if the line before has one too; else it begins a list item.
    """
    parts, at, last_line, starred = [], 0, -1, False
    for match in _LINE_START.finditer(text):
        mark = match[1]
        if not mark:
            continue
        follows = starred and text.count("\n", last_line, match.start()) == 1
        if mark.strip("*") or follows:
            parts += [text[at:match.start(1)], " " * len(mark)]
            at = match.end(1)
        last_line, starred = match.start(), "*" in mark
    return "".join([*parts, text[at:]])


def _sentences(text: str) -> Iterator[tuple[str | None, int, int]]:
    """Identifier, start and end of each sentence; of one without, those of its parts between semicolons, or of their lines."""
    for match in _SENTENCE.finditer(text):
        if not _SIGNAL.search(match[0]):
            yield None, match.start(), match.end()
            continue
        words = normalised(match[0])
        if _COPYRIGHT.match(words):
            continue  # a copyright line may stand anywhere in a licence
        if found := sentence_id(words):
            yield found, match.start(), match.end()
            continue
        for part in re.finditer(r"[^\s;][^;]*;?", match[0]):
            found, start = sentence_id(normalised(part[0])), match.start() + part.start()
            if found or "\n" not in part[0]:
                yield found, start, start + len(part[0])
                continue
            for line in re.finditer(r"[^\n]+", part[0]):
                yield sentence_id(normalised(line[0])), start + line.start(), start + line.end()


def licences(text: str) -> list[tuple[str, int, int]]:
    """The licences in a text with their places, in order."""
    if not _SIGNAL.search(text):
        return []
    sentences, found, at = list(_sentences(without_comment_marks(text))), [], 0
    ids = tuple(s[0] for s in sentences)
    while at < len(ids):
        rule = ids[at] and next((rule for rule in RULES if ids[at:at + len(rule[0])] == rule[0]), None)
        if rule:
            last = at + len(rule[0]) - 1
            found.append((rule[1], sentences[at][1], sentences[last][2]))
            at = last
        at += 1
    return found


def find_licences(docs: DataFrame, text: str = "text", name: str = "licences", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with an array of the licences in each whole text.

    Starts and exclusive ends count code points. NULL and empty texts have none; a
    licence that is named several times is listed as often.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(LICENCE.names, one, strict=True)) for one in licences(t)] for t in texts.to_pylist()], kind)

    return annotate(docs, text, name, T.ArrayType(LICENCE), scan, keep)
