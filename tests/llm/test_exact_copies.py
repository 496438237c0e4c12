"""Exact copies and their index against plain dictionaries."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from rentlake.llm.cuckoo import CuckooIndex
from rentlake.llm.exact_copies import exact_copies, text_digests, text_groups
from rentlake.llm.jobs import documents_with_copies


def digest(text: str | None) -> bytes:
    return hashlib.sha256((text or "").translate({c: c + 32 for c in range(65, 91)}).encode()).digest()


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for i, text in rows:
        groups[digest(text)].append(i)
    found = []
    for i, text in rows:
        group = groups[digest(text)]
        keep = max((x for x in group if x is not None), default=None)
        found.append((i, keep, len(group), i == keep, digest(text)))
    return sorted(found, key=repr)


def test_copies_are_found_whatever_the_case_of_ascii_letters(spark):
    long = "word " * 300_000
    rows = [(1, "Some Text"), (2, "some text"), (3, "some text "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, long), (9, long.upper()),
            (9, long), (None, "SOME text"), (None, "no id"), (None, "No id"), (-4, "\x00a"), (-5, "\x00A")]
    docs = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], "doc_id long, text string, digest string, n int, id int")
    found = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in exact_copies(docs).collect()]
    assert sorted(found, key=repr) == expected(rows)
    assert exact_copies(docs.limit(0)).collect() == []


def test_an_index_takes_further_texts_and_forgets_withdrawn_ones(spark):
    def digests(rows):
        return text_digests(spark.createDataFrame(rows, "doc_id long, text string"))

    known = text_groups(digests([(i, f"text {i % 50}") for i in range(500)]))
    withdrawn = digests([(0, "text 7"), (0, "text 7"), (0, "never seen")])
    groups = text_groups(digests([(1000, "text 7"), (1001, "Text 8"), (1002, "new")]), known, withdrawn)
    found = {bytes(r.digest): (r.latest, r.n) for r in groups.collect()}
    wanted = {digest(f"text {i}"): (450 + i, 10) for i in range(50)}
    assert found == wanted | {digest("text 7"): (1000, 1), digest("text 8"): (1001, 11), digest("new"): (1002, 1)}


def test_the_filter_grows_and_loses_nothing():
    random = np.random.Generator(np.random.PCG64(1))
    digests = random.integers(0, 2**63, (60_000, 4), np.uint64)
    digests[:2000, 1:] = digests[0, 1:]  # the same tag
    digests[2000:3000, 0] = digests[2000, 0]  # the same buckets
    index = CuckooIndex(4)
    order = random.permutation(np.repeat(np.arange(60_000), 2))
    for part in np.array_split(order, 40):
        index.add(digests[part], part, np.ones(len(part), np.int64))
    assert len(index) == 60_000
    index.remove(digests[:30_000])
    index.add(digests[:1], np.array([5]), np.array([7]))
    kept, latest, count = index.groups()
    found = {k.tobytes(): (a, b) for k, a, b in zip(kept, latest, count, strict=True)}
    assert found == {digests[i].tobytes(): (i, 2) for i in range(30_000, 60_000)} | {digests[0].tobytes(): (5, 7)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_documents_with_copies(spark, small_dir, odd_dir, which):
    path = small_dir if which == "small" else odd_dir
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept, bytes.fromhex(r.text_sha256)) for r in documents_with_copies(spark, path).collect()]
    assert sorted(found, key=repr) == expected(rows)
