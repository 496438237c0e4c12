"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

A text is split by a pattern and every piece is encoded on its own. Pieces that
a task has not met before are encoded together: they are sorted into buckets by
length, each bucket is a padded matrix with one piece a row, and in each round
every row merges its leftmost pair of minimum rank. Ranks of pairs come from a
hash table in numpy arrays; after a round the rows close up, and rows without a
pair left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rentlake.llm.text_batches import annotate

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NO_RANK = np.int64(2**62)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Encoded pieces that a task remembers; beyond it starts afresh, which changes no result.
REMEMBERED_PIECES = 100_000


class PairRanks:
    """A hash table from pairs of token ids to the id of the merged token.

    Keys lie in one open-addressed array; a lookup probes for all pairs at once
    and goes on only with those that met another key.
    """

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        bits = max(4, int(2 * max(1, len(pairs)) - 1).bit_length() + 1)
        self.shift, self.mask = np.uint64(64 - bits), np.int64(2**bits - 1)
        self.keys, self.values = np.full(2**bits, -1, np.int64), np.full(2**bits, _NO_RANK, np.int64)
        slots, left = self._slots(pairs), np.arange(len(pairs))
        while len(left):
            free = self.keys[slots[left]] < 0
            self.keys[slots[left[free]]] = pairs[left[free]]  # of several keys for a slot, the last one stays
            placed = self.keys[slots[left]] == pairs[left]
            self.values[slots[left[placed]]] = merged[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & self.mask

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * _MULTIPLIER) >> self.shift).astype(np.int64)

    def ranks(self, pairs: np.ndarray) -> np.ndarray:
        slots = self._slots(pairs)
        found = self.keys[slots]
        out = np.where(found == pairs, self.values[slots], _NO_RANK)
        left = np.flatnonzero((found != pairs) & (found >= 0))
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            found = self.keys[slots[left]]
            hit = found == pairs[left]
            out[left[hit]] = self.values[slots[left[hit]]]
            left = left[~hit & (found >= 0)]
        return out


class BytePairCodec:
    """Encodes and decodes texts by ``ranks``, which maps byte strings to token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = {i: token for token, i in ranks.items()}
        self.bytes_to_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        found = [(a << 32 | b, i) for token, i in ranks.items() for k in range(1, len(token))
                 if (a := ranks.get(token[:k])) is not None and (b := ranks.get(token[k:])) is not None]
        self.pairs = PairRanks(*np.array(found, np.int64).reshape(-1, 2).T)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before, in matrices of pieces of similar length."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                buckets.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for bits, bucket in buckets.items():
            step = max(1, 2**16 >> bits)
            for i in range(0, len(bucket), step):
                part = bucket[i:i + step]
                for (piece, _), ids in zip(part, self.merge([raw for _, raw in part]), strict=True):
                    self.known[piece] = ids

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge each piece's pairs in order of rank, all pieces side by side."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, np.int64)
        ids[np.arange(width) < lengths[:, None]] = self.bytes_to_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        ranks = self._pair_ranks(ids)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NO_RANK
            if done.any():
                for k in np.flatnonzero(done):
                    out[rows[k]] = ids[k, :lengths[rows[k]]].astype("<u4").tobytes()
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
                width = int(lengths[rows].max())
                ids, ranks = ids[:, :width], ranks[:, :max(1, width - 1)]
            if width > 256 and (closed := self._merge_everywhere(ids, ranks, best)) is not None:
                ids = closed
                ranks = self._pair_ranks(ids)
                lengths[rows] = (ids >= 0).sum(1)
            else:
                ids, ranks = self._merge_leftmost(ids, ranks, at, best)
                lengths[rows] -= 1
        return out

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; -1 stands for the end of a piece."""
        return np.where(right < 0, _NO_RANK, self.pairs.ranks(left << 32 | right & 0xFFFFFFFF))

    def _pair_ranks(self, ids: np.ndarray) -> np.ndarray:
        if ids.shape[1] < 2:
            return np.full((len(ids), 1), _NO_RANK)
        return self._ranks_of(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)

    def _merge_leftmost(self, ids, ranks, at, best):
        """Put each row's merged token at ``at``, close the gap, and rank the token's new pairs."""
        n, width = ids.shape
        if width == 2:
            return best[:, None], np.full((n, 1), _NO_RANK)
        columns = np.arange(width - 1)
        ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
        ids[np.arange(n), at] = best
        ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] > at[:, None]), 1)
        for place in (at - 1, at):
            row = np.flatnonzero((place >= 0) & (place < width - 2))
            column = place[row]
            ranks[row, column] = self._ranks_of(ids[row, column], ids[row, column + 1])
        return ids, ranks

    def _merge_everywhere(self, ids, ranks, best):
        """Merge every place of each row's best pair, which saves very long pieces most rounds.

        The result is that of merging the leftmost place again and again, unless
        a merge opens a pair of lower rank; then this returns None.
        """
        n, width = ids.shape
        merged = np.zeros((n, width), bool)
        merged[:, :width - 1] = ranks == best[:, None]
        position = np.arange(width)
        run_start = np.maximum.accumulate(np.where(merged, -1, position), 1)
        merged &= (position - run_start) % 2 == 1  # of overlapping places: the first, the third, ...
        row, column = np.nonzero(merged)
        after = np.where(column + 2 < width, ids[row, np.minimum(column + 2, width - 1)], -1)
        ids = np.where(merged, best[:, None], ids)
        kept = ids >= 0
        kept[:, 1:] &= ~merged[:, :-1]
        closed = np.full((n, int(kept.sum(1).max())), -1, np.int64)
        closed[np.arange(closed.shape[1]) < kept.sum(1)[:, None]] = ids[kept]
        opened = np.minimum.reduceat(self._ranks_of(best[row], after), np.searchsorted(row, np.arange(n)))
        return closed if (np.minimum(opened, self._pair_ranks(closed).min(1)) >= best).all() else None


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a local file with a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}


_CODECS: dict[str, BytePairCodec] = {}


def _on_executors(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> Callable[[], BytePairCodec]:
    """A function that gives a task its codec, which the Python process keeps for later tasks."""
    shared, key = docs.sparkSession.sparkContext.broadcast(BytePairCodec(ranks, pattern)), uuid.uuid4().hex

    def codec() -> BytePairCodec:
        if key not in _CODECS:
            _CODECS.clear()
            _CODECS[key] = shared.value
        return _CODECS[key]

    return codec


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", name: str = "token_ids",
                 keep: list[str] | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with each whole text's token ids, packed as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. Strings of special tokens are encoded as
    ordinary text. ``ranks`` must have all 256 single bytes; it is broadcast, so
    its size is that of a vocabulary. ``keep`` lists the columns to carry along.
    A column already called ``name`` is replaced.
    """
    codec = _on_executors(docs, ranks, pattern)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(codec().encode(texts.to_pylist()), pa.binary())

    return annotate(docs, text, name, T.BinaryType(), encode, keep)


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", name: str = "decoded",
               keep: list[str] | None = None) -> DataFrame:
    """``tokens`` with the bytes that each row's packed token ids stand for; NULL ids give no bytes."""
    codec = _on_executors(tokens, ranks, SPLIT_PATTERN)

    def decode(packed: pa.Array) -> pa.Array:
        return pa.array(map(codec().decode, packed.to_pylist()), pa.binary())

    return annotate(tokens, ids, name, T.BinaryType(), decode, keep)
