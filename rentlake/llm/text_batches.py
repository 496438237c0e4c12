"""Column-wise work on texts: Arrow batches in bounded slices, and hashed words.

Operators that need Python see a text column as Arrow arrays of a few
megabytes, so memory follows the longest single text and never the batch size
of the session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2_000_000

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _word_bytes(is_word: Callable[[int], bool]) -> np.ndarray:
    """The value of each byte in a word code, 0 for separators; A-Z count as a-z."""
    values = np.where([is_word(b) for b in range(256)], _BYTE_VALUES, np.uint64(0))
    values[65:91] = values[97:123]
    return values


# Words are runs of anything but space and the control characters tab to carriage return.
SPACED_WORDS = _word_bytes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# The same words, with A-Z told apart from a-z.
CASED_WORDS = SPACED_WORDS.copy()
CASED_WORDS[65:91] = _BYTE_VALUES[65:91]
# Words are runs of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC_WORDS = _word_bytes(lambda b: b >= 0x80 or chr(b).isalnum())


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` text bytes each, but at least one row."""
    ends = np.asarray(text_bytes(texts)[1])
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def annotate(df: DataFrame, text: str, name: str, result_type: T.DataType,
             compute: Callable[[pa.Array], pa.Array], keep: list[str] | None = None) -> DataFrame:
    """``df`` with the column ``name`` that ``compute`` makes from the text column.

    ``compute`` gets a slice of texts, NULL given as the empty text, and returns
    as many values of ``result_type``. ``keep`` lists the columns to carry along
    (all by default). A column already called ``name`` is replaced.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() != name.lower()]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(name))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(name, result_type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
            for start, stop in slices(texts):
                found = compute(texts.slice(start, stop - start))
                rest = [c.slice(start, stop - start) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, found], names=schema.names)

    return source.mapInArrow(run, schema)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a base modulo 2**64, extended when a longer text comes."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * len(self.values)), self.base, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values


_POWERS, _INVERSE_POWERS = _Powers(_BASE), _Powers(_BASE_INVERSE)


def word_codes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of the texts, and each text's offset among them.

    A code is a polynomial hash of the word's lower-cased bytes, taken from one
    running sum over the slice, so no word is handled on its own. Words that
    differ share a code with a chance of about 2**-57.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    values = word_bytes[data]
    inside = np.zeros(n + 1, bool)
    inside[:n] = values != 0
    starts, ends = inside[:n].copy(), inside[:n].copy()
    starts[1:] &= ~inside[:n - 1]
    ends &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    values *= _POWERS.upto(n)[:n]
    sums = np.cumsum(values, dtype=np.uint64)
    codes = sums[last]
    codes[first > 0] -= sums[first[first > 0] - 1]
    codes *= _INVERSE_POWERS.upto(n)[first]
    return mixed(codes), np.searchsorted(first, offsets)


def shingle_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit code for each run of ``width`` words; fewer words make one run of them all."""
    if len(codes) == 0:
        return codes
    width = min(width, len(codes))
    out = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        out = mixed(out + codes[i:len(codes) - width + 1 + i] * np.uint64(_BASE))
    return out
