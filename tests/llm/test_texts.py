"""Operators that judge, search or tokenise single texts."""

from __future__ import annotations

import base64
import gzip
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from rentlake.llm.byte_pair_encoding import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from rentlake.llm.decontamination import find_test_passages
from rentlake.llm.licences import find_licences, licences
from rentlake.llm.quality_rules import MEASURES, RULES, good_documents, order_rules, rejected_by, text_of
from rentlake.llm.toxicity import fit, fit_on_labels, score_toxicity
from tests.conftest import data_root

# Texts made up for these tests.
TEXTS = [None, "", " ", "\n", "a", "Ünï çödé 🎉 text\r\nwith   runs\tof space", "word " * 5000, "a" * 3000, "同じ行\n同じ行\nother",
         "one two three one two three", "| # * |\n| # * |\n", "x y z", "it's 12345 o'clock<|endoftext|>", "x y z"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 1, None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, item int, decoded string")


def test_token_ids_equal_those_of_tiktoken_and_decode_to_the_text(docs):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(docs, ranks)
    for row in decode_ids(encoded, ranks).collect():
        ids = [int.from_bytes(row.token_ids[i:i + 4], "little") for i in range(0, len(row.token_ids), 4)]
        assert ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert encode_texts(docs.limit(0), ranks).collect() == []


def brute_measures(text: str) -> dict[str, int]:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})}


def test_quality_measures_equal_plain_counts(docs):
    found = docs.select("text", *[MEASURES[m](text_of("text")).alias(m) for m in brute_measures("")]).collect()
    for row in found:
        expected = brute_measures(row.text or "")
        assert {m: row[m] for m in expected} == expected


def test_the_order_of_quality_rules_never_changes_which_texts_stay(spark, docs):
    good = " ".join(f"word{i}" for i in range(80))
    table = docs.union(spark.createDataFrame([(99, good, "x", 1, None)], docs.schema))
    assert [r.doc_id for r in good_documents(table).collect()] == [99]
    assert set(order_rules(table)) == set(RULES)
    for rules in (RULES, RULES[::-1]):
        verdict = rejected_by(rules, lambda m: MEASURES[m](text_of("text")))
        assert [r.doc_id for r in table.where(verdict.isNull()).collect()] == [99]
    assert good_documents(table.limit(0)).collect() == []


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_test_passages_equal_a_plain_search(spark):
    long = " ".join(f"w{i % 37}" for i in range(60))
    tests = [("a", long), ("b", "Short item"), ("c", ""), ("d", None), (None, "nameless words"), ("b", "short ITEM"), ("e", "zz " * 20)]
    texts = [None, "", "a short, item!", long[5:90], "x " + long + " y", "zz " * 12, "zz " * 14, "nameless words", "item short"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, TEST_PASSAGES int")
    benchmark = spark.createDataFrame(tests, "item_id string, text string")
    for row in find_test_passages(docs, benchmark, keep=["doc_id", "text"]).collect():
        words, hits, items = words_of(row.text), set(), set()
        for item, test in tests:
            needle = words_of(test)
            width = min(13, len(needle))
            windows = {tuple(needle[i:i + width]) for i in range(len(needle) - width + 1)} if needle else set()
            at = [i for i in range(len(words) - width + 1) if tuple(words[i:i + width]) in windows]
            hits |= {i + k for i in at for k in range(width)}
            items |= {item} if at and item else set()
        assert (row.test_passages.n_words, row.test_passages.hit_words, row.test_passages.items) == (len(words), sorted(hits), sorted(items))
    empty = find_test_passages(docs, benchmark.limit(0)).collect()
    assert len(empty) == len(texts) and not any(r.test_passages.items for r in empty)


def test_licences_by_name_and_by_sentences(spark):
    texts = [None, "", "Nothing here.", "Released under the MIT License. Bye.", "SPDX-License-Identifier: Apache-2.0",
             "Words. This work is licensed under CC BY-SA 4.0."]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [x.licence for x in r.licences] for r in rows} == {
        0: [], 1: [], 2: [], 3: ["MIT"], 4: ["Apache-2.0"], 5: ["CC-BY-SA-4.0"]}


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
later version.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


@pytest.mark.parametrize("licence", NOTICES)
def test_licences_by_their_official_wording(licence):
    notice = NOTICES[licence]
    starred = "/*\n" + "".join(f" * {line}\n" for line in notice.split("\n")) + " */\nint x;"
    hashed = "".join(f"# {line}\n" for line in notice.split("\n")) + "x = 1"
    listed = re.sub(r"(?m)^[1-3]\. ", "* ", notice)
    for text in (notice, starred, hashed, listed, " ".join(notice.split())):
        found = licences(text)
        assert [name for name, _, _ in found] == [licence]
        assert text[found[0][1]:].startswith(notice[:10])


def test_toxicity_separates_held_out_documents(spark):
    # The largest tables, as the smaller ones hold out fewer than ten toxic documents.
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    model = fit_on_labels(docs, labels.where("doc_id % 4 != 2"))
    scored = score_toxicity(docs.where("doc_id % 4 = 2"), model).join(labels, "doc_id").select("toxicity", "toxic").collect()
    toxic, ordinary = ([r.toxicity for r in scored if r.toxic == label] for label in (1, 0))
    wins = sum((t > o) + 0.5 * (t == o) for t in toxic for o in ordinary)
    assert wins / (len(toxic) * len(ordinary)) > 0.8


def test_toxicity_scores_follow_the_share_of_toxic_labels_not_the_sample(spark):
    # Made-up texts that labels say nothing about: one in eleven is called toxic.
    chance = random.Random(3)
    rows = [(i, " ".join(chance.choices(["mild", "plain", "words", "here", "there"], k=20)), int(i % 11 == 0)) for i in range(660)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_on_labels(table.select("doc_id", "text"), table.select("doc_id", "toxic"), per_class=60)
    scores = [model.score(text) for _, text, _ in rows]
    assert 0.05 < sum(scores) / len(scores) < 0.15


def test_toxicity_of_odd_texts_and_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.toxicity for r in score_toxicity(docs, fit_on_labels(docs, labels)).collect()} == {0.5}
    model = fit(["grim foul words here"] * 9, ["mild kind words there"] * 9)
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(docs, model).collect())
