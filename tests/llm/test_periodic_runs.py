"""Runs of repeating words against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from rentlake.llm.jobs import repeating_documents
from rentlake.llm.periodic_runs import find_runs, without_runs


def runs_of(words: list, repeats: int = 4, least: int = 6) -> list[tuple]:
    """All runs, from the longest matches at every distance."""
    found, n = {}, len(words)
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, repeats * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("repeats,least", [(4, 6), (3, 3), (5, 20)])
def test_runs_in_random_words(repeats, least):
    chance = random.Random(3)
    for size in [0, 1, 2, 5, 6, 7, 30, 200, 400]:
        for letters in (1, 2, 3):
            words = [chance.randrange(letters) for _ in range(size)]
            for _ in range(size // 40):
                a, p = chance.randrange(size), chance.randint(1, 30)
                b = min(size, a + chance.randint(1, 8) * p)
                words[a:b] = [words[a + i % p] if a + i % p < size else 0 for i in range(b - a)]
            found = find_runs(np.array(words, np.uint64), repeats, least)
            assert [tuple(r) for r in found.tolist()] == runs_of(words, repeats, least)


def made_up_texts() -> list[tuple]:
    chance = random.Random(5)
    texts = [" ".join(chance.choices("ab", k=chance.randint(0, 60))) for _ in range(60)]
    texts += ["a A a A a A a A", "A  a\ta\na\ra\x0ba\x0ca", "x y " * 9, "é " * 7, None, "", " \n", "no repeats in here", "a a a", "b b b",
              "one " * 40_000, "in two parts " * 3 + "and then " * 20 + "in two parts " * 5, "ha ha ha ha ha ha", "ha ha ha ha ha ha"]
    texts += [" ".join(str(i % 7001) for i in range(30_000))]
    return [(i, text, 1, "x", "y", None) for i, text in enumerate(texts)] + [(None, "a a a a a a a", 1, "x", "y", None)]


def test_runs_and_what_is_left_of_the_text(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, repetition string, longest string, runs int")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text, *_ in rows:
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else [(0, 30_000, 7001)] if len(words) == 30_000 else runs_of(words)
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        expected.append((i, len(runs), *longest, runs and 1000 * longest[1] // longest[2] or None,
                         digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)), digest(" ".join(w for j, w in enumerate(words) if j not in gone))))
    assert sorted(map(tuple, repeating_documents(docs).collect()), key=repr) == sorted(expected, key=repr)
    assert without_runs(docs.limit(0)).collect() == []
    assert without_runs(docs).columns == ["doc_id", "text", "n", "longest", "runs", "repetition"]
