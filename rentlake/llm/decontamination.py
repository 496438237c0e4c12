"""Benchmark decontamination by Wu-Manber search for windows of test words.

A window is a run of consecutive words of a benchmark text. All windows are
searched for at once: a shift table over blocks of two words says how far the
search may jump ahead, a hash of a window's last and first blocks selects the
few windows that may end at a place, and a direct comparison of all words
confirms them. Many places of many documents are searched side by side in
numpy arrays.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text_batches import ALPHANUMERIC_WORDS, annotate, mixed, word_codes

# Benchmark characters searched for in one pass; a larger benchmark takes several passes.
BLOCK_CHARACTERS = 5_000_000

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])

_TABLE_BITS = np.uint64(20)
_STRIDE = 256  # places that one cursor searches


def _block(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + second)


@dataclass
class WindowSearch:
    """Shift table and hash buckets for windows of one length."""

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    windows: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, windows: np.ndarray, items: np.ndarray) -> WindowSearch:
        """``windows`` has a row of word codes for each window, ``items`` the number of its text."""
        length = windows.shape[1]
        shifts = np.full(2 ** int(_TABLE_BITS), max(1, length - 1), np.int64)
        for end in range(min(1, length - 1), length):
            blocks = _block(windows[:, max(0, end - 1)], windows[:, end])
            np.minimum.at(shifts, blocks >> (np.uint64(64) - _TABLE_BITS), length - 1 - end)
        keys = cls._keys(windows[:, 0], windows[:, min(1, length - 1)], windows[:, max(0, length - 2)], windows[:, -1])
        order = np.argsort(keys, kind="stable")
        return cls(length, shifts, keys[order], windows[order], items[order])

    @staticmethod
    def _keys(first, second, last_but_one, last) -> np.ndarray:
        return _block(_block(first, second), _block(last_but_one, last))

    def find(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences within single documents, and the window numbers."""
        m = self.length
        firsts, stops = offsets[:-1] + m - 1, offsets[1:]
        cursors = np.maximum(0, -(-(stops - firsts) // _STRIDE))
        document = np.repeat(np.arange(len(firsts)), cursors)
        part = np.arange(len(document)) - np.repeat(np.cumsum(cursors) - cursors, cursors)
        at = firsts[document] + part * _STRIDE
        stop = np.minimum(at + _STRIDE, stops[document])
        places, numbers = [], []
        while len(at):
            shift = self.shifts[_block(codes[np.maximum(at - 1, 0)] if m > 1 else codes[at], codes[at])
                                >> (np.uint64(64) - _TABLE_BITS)]
            candidate = at[shift == 0]
            if len(candidate):
                found, number = self._confirmed(codes, candidate - m + 1)
                places.append(found)
                numbers.append(number)
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not places:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(places), np.concatenate(numbers)

    def _confirmed(self, codes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        m = self.length
        keys = self._keys(codes[start], codes[start + min(1, m - 1)], codes[start + max(0, m - 2)], codes[start + m - 1])
        low, high = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        counts = high - low
        row = np.repeat(np.arange(len(start)), counts)
        number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts - low, counts)
        same = (codes[start[row][:, None] + np.arange(m)] == self.windows[number]).all(1)
        return start[row[same]], number[same]


def window_searches(texts: list[str], items: list[str | None], window: int) -> list[WindowSearch]:
    """One search for full windows and one for each length of the texts that are shorter."""
    codes, offsets = word_codes(pa.array(texts, pa.string()), ALPHANUMERIC_WORDS)
    lengths = np.minimum(np.diff(offsets), window)
    names = np.array([*items, None], object)[:-1]
    searches = []
    for m in sorted(set(lengths.tolist()) - {0}):
        text = np.flatnonzero(lengths == m)
        counts = np.diff(offsets)[text] - m + 1
        starts = np.repeat(offsets[text] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        searches.append(WindowSearch.build(codes[starts[:, None] + np.arange(m)], names[np.repeat(text, counts)]))
    return searches


def _search(texts: pa.Array, searches: list[WindowSearch]) -> pa.Array:
    codes, offsets = word_codes(texts, ALPHANUMERIC_WORDS)
    edges = np.zeros(len(codes) + 1, np.int64)
    found: list[set] = [set() for _ in range(len(texts))]
    for search in searches:
        start, number = search.find(codes, offsets)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + search.length, -1)
        for row, item in zip(np.searchsorted(offsets, start, side="right") - 1, search.items[number], strict=True):
            found[row].add(item)
    hit = np.cumsum(edges[:-1]) > 0
    words = [np.flatnonzero(hit[a:b]) if items else [] for a, b, items in zip(offsets[:-1], offsets[1:], found, strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets), pa.int64()), pa.array(words, pa.list_(pa.int64())),
         pa.array([sorted(x for x in items if x is not None) for items in found], pa.list_(pa.string()))],
        names=HITS.names)


def find_test_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "test_passages",
                       keep: list[str] | None = None, window: int = 13,
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the words of each whole text that lie in any window of the benchmark.

    The new column has ``n_words``, ``hit_words`` (the numbers of the words found)
    and ``items`` (the sorted ids of benchmark texts with a window there). A
    benchmark text of fewer than ``window`` words is one window; one without words
    is none. Words are runs of letters, digits and characters beyond ASCII, with
    A-Z taken as a-z. NULL texts have no words. A NULL item id marks words but
    isn't listed; of repeated items each counts once.

    The benchmark is searched for in blocks of about ``BLOCK_CHARACTERS``, each of
    which fits a broadcast, so its size is free.
    """
    tests = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text"))
    characters = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARACTERS
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != name.lower()]
    parts = [f"{name} {i}" for i in range(blocks)]
    found = docs
    for i, part in enumerate(parts):
        rows = tests.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).dropna(subset="text").collect()
        searches = docs.sparkSession.sparkContext.broadcast(
            window_searches([r.text for r in rows], [r.item for r in rows], window))
        still_needed = [text] if text not in columns and part != parts[-1] else []
        found = annotate(found, text, part, HITS, lambda texts, s=searches: _search(texts, s.value),
                         [*columns, *still_needed, *parts[:i]])

    def joined(field: str) -> Column:
        return F.array_sort(reduce(F.array_union, [F.col(f"`{p}`")[field] for p in parts]))

    return found.select(*[F.col(f"`{c}`") for c in columns], F.struct(
        F.col(f"`{parts[0]}`")["n_words"].alias("n_words"), joined("hit_words").alias("hit_words"),
        joined("items").alias("items")).alias(name))
