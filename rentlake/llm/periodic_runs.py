"""Stretches of texts in which a passage repeats over and over, found by seeds and extension.

A run of words with period q and ``repeats`` times that length matches itself,
shifted by q words, over at least (``repeats`` - 1) * q words. So k-grams find all
runs with periods from k / (``repeats`` - 1) to k: one of them lies in that overlap,
and its next occurrence in the text is exactly q words on, since k is no less
than the period. A few sizes of k-grams cover all periods. Only next occurrences
are paired, so a word repeated very often costs no more than any other.

A pair is a seed. It is extended along its diagonal, that is, at its distance,
for as long as the words match. Seeds that the last extension at this distance
has already covered are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rentlake.llm.text_batches import CASED_WORDS, annotate, mixed, text_bytes, word_codes

REPETITION = T.StructType([
    T.StructField("runs", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())]))),
    T.StructField("text", T.StringType()),
])


def _seeds(words: np.ndarray, growth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size of k-gram: k, and the places and lags of those that come again k / growth to k words on."""
    size, grams = 1, words
    places = np.arange(len(words))
    while len(places) > 1:
        # A k-gram is made of ``growth`` shorter ones, end to end.
        longer = np.zeros(max(0, len(grams) - size * (growth - 1)), np.uint64)
        for i in range(growth):
            longer = mixed(longer * np.uint64(3) + grams[i * size:i * size + len(longer)])
        size, grams = size * growth, longer
        places = places[places < len(grams)]
        places = places[np.argsort(grams[places], kind="stable")]
        same = grams[places[1:]] == grams[places[:-1]]
        lags = places[1:] - places[:-1]
        near = same & (lags > size // growth) | same & (size == growth)
        near &= lags <= size
        yield size, places[:-1][near], lags[near]
        # Longer k-grams can only come again where this one does.
        again = np.zeros(len(places), bool)
        again[1:] |= same
        again[:-1] |= same
        places = np.sort(places[again])


def _matching(words: np.ndarray, start: int, lag: int) -> int:
    """How many words from ``start`` on equal the words ``lag`` further on."""
    done, step = 0, 64
    while start + lag + done < len(words):
        ahead = words[start + lag + done:start + lag + done + step]
        differ = ahead != words[start + done:start + done + len(ahead)]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + len(ahead), 2 * step
    return done


def find_runs(words: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in word codes, by start and then period."""
    runs = []
    for _, places, lags in _seeds(words, repeats - 1):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        at = 0
        covered, covered_lag = -1, 0
        while at < len(places):
            start, lag = int(places[at]), int(lags[at])
            if lag != covered_lag or start >= covered:
                matching = _matching(words, start, lag)
                covered, covered_lag = start + matching, lag
                if matching + lag >= max(least, repeats * lag):
                    runs.append((start, matching + lag, lag))
            # On to the first seed at this lag that isn't covered, or else to the next lag.
            end = int(np.searchsorted(lags, lag, side="right"))
            at += int(np.searchsorted(places[at:end], covered))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _repetitions(texts: pa.Array, repeats: int, least: int) -> pa.Array:
    codes, offsets = word_codes(texts, CASED_WORDS)
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    # Words of different texts never match, so all texts are searched as one.
    runs = find_runs(mixed(codes + mixed(text_of + np.uint64(1))), repeats, least)
    start, length, period = runs.T
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    first_run = np.searchsorted(start, offsets)
    data, ends = text_bytes(texts)
    rest = []
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        words = data[a:b].tobytes().split()
        if first_run[i] < first_run[i + 1]:
            words = [words[j] for j in np.flatnonzero(kept[offsets[i]:offsets[i + 1]])]
        rest.append(b" ".join(words))
    own = start - offsets[np.searchsorted(offsets, start, side="right") - 1]
    rows = pa.StructArray.from_arrays([pa.array(own), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(first_run.astype(np.int32), rows), pa.array(rest, pa.binary()).cast(pa.string())], names=REPETITION.names)


def without_runs(docs: DataFrame, text: str = "text", name: str = "repetition", keep: list[str] | None = None, repeats: int = 4,
                 least: int = 6) -> DataFrame:
    """``docs`` with a column ``name`` that holds the ``runs`` of each text and the ``text`` without their repeats.

    Words are runs of anything but white space and count from 0; case matters. A run
    is a longest stretch of words with a smallest period q, at least ``repeats`` * q
    and at least ``least`` words long. ``runs`` has its start, length and period, by
    start and then period. What follows the first q words of any run is left out of
    the new text, whose words are joined by single spaces. Texts without words,
    empty or NULL, have no runs and become empty. ``repeats`` is 3 or more, and ``least``
    at least as much. ``keep`` lists the columns to carry along, all by default.
    """
    return annotate(docs, text, name, REPETITION, lambda t: _repetitions(t, repeats, least), keep)
