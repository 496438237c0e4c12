"""Toxic texts recognised by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on the
stretches of toxic text that are typical of it. A text is cut into windows of a
few words. Each window is compressed with the ordinary dictionary alone and
again with both; when the toxic dictionary makes it much shorter, the window
resembles toxic text. How many windows pass which saving is turned into a
probability by a logistic regression on labelled texts of their own.
"""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text_batches import annotate

WINDOW_WORDS = 8
# Bytes that the toxic dictionary must save for a window to count, from slight to strong likeness.
SAVINGS = np.array([2, 3, 4, 6])
ORDINARY_BYTES, TOXIC_BYTES = 20_000, 1_000

# Word beginnings are typical of toxic text when this share of toxic texts has them,
# and at least this many times the share of ordinary texts.
TYPICAL_SHARE, TYPICAL_RATIO = 0.02, 10
_BEGINNINGS = range(5, 14)  # in bytes, with the space before the word


def words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def windows(tokens: list[bytes]) -> list[bytes]:
    return [b" " + b" ".join(tokens[i:i + WINDOW_WORDS]) for i in range(0, len(tokens), WINDOW_WORDS)]


def _beginnings(word: bytes) -> list[bytes]:
    spaced = b" " + word
    return [spaced[:n] for n in _BEGINNINGS if n <= len(spaced)]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """The content of a trained dictionary; samples too few to train on are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size + 1000, samples, level=3).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class ToxicityModel:
    """The two dictionaries and the calibration; scores texts from 0 (ordinary) to 1 (toxic)."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(SAVINGS) + 3))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def _compress(self):
        """One compressor with ordinary text, one with toxic text behind it."""
        if "_compressors" not in self.__dict__:
            parameters = zstandard.ZstdCompressionParameters(
                window_log=17, hash_log=16, chain_log=16, search_log=6, min_match=5, target_length=64,
                strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_dict_id=False)
            made = []
            for content in (self.ordinary, self.ordinary + self.toxic):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=parameters)
                made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=parameters).compress)
            self._compressors = made
        return self._compressors

    def features(self, text: str) -> np.ndarray:
        """Shares of windows by bytes saved, the greatest saving, and how many windows save anything much."""
        alone, both = self._compress()
        lead = self.ordinary[:64]  # known to both: without it zstandard stores short windows uncompressed
        saved = np.array([len(alone(lead + w)) - len(both(lead + w)) for w in windows(words(text))] or [0])
        return np.array([1.0, *(saved[:, None] >= SAVINGS).mean(0) * 10, min(saved.max(), 12) / 4,
                         np.log1p((saved >= SAVINGS[1]).sum())])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """A model with both dictionaries that isn't calibrated yet."""
    bad, good = [words(t) for t in toxic], [words(t) for t in ordinary]
    in_bad, in_good = (Counter(b for text in texts for b in {b for w in set(text) for b in _beginnings(w)}) for texts in (bad, good))
    typical = {b for b, n in in_bad.items() if n >= max(2, TYPICAL_SHARE * len(bad))
               and n / len(bad) >= TYPICAL_RATIO * (in_good[b] + 0.5) / max(1, len(good))}
    # Of each typical word the longest beginning that is typical.
    stretches = [[max(found, key=len) for w in text if (found := typical.intersection(_beginnings(w)))] for text in bad]
    samples = [b"".join(s[i:i + WINDOW_WORDS]) for s in stretches for i in range(0, len(s), WINDOW_WORDS)]
    plain = [w for text in good for w in windows(text)]
    random.Random(1).shuffle(plain)
    return ToxicityModel(_dictionary(plain[:60_000], ORDINARY_BYTES), _dictionary(samples, TOXIC_BYTES))


def fit(toxic: list[str], ordinary: list[str], odds: float | None = None) -> ToxicityModel:
    """A model from labelled texts: two of three train the dictionaries, the others calibrate the scores.

    ``odds`` is the number of toxic texts to one ordinary text where the model will
    be used, if the given texts are a sample with another mix.
    """
    learnt, held = [[t for i, t in enumerate(texts) if i % 3 != 2] for texts in (toxic, ordinary)], [toxic[2::3], ordinary[2::3]]
    model = train_dictionaries(*learnt)
    x = np.array([model.features(t) for texts in held for t in texts]).reshape(-1, len(model.weights))
    y = np.repeat([1.0, 0.0], [len(texts) for texts in held])
    for _ in range(30 if all(held) else 0):  # Newton's method, with a slight pull towards zero
        p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * model.weights
        model.weights = model.weights + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(x.shape[1]), slope)
    if all(held) and odds:
        model.weights[0] += np.log(odds * len(ordinary) / len(toxic))
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                  per_class: int = 3000, longest: int = 20_000) -> ToxicityModel:
    """A model from up to ``per_class`` toxic and as many ordinary texts of at most ``longest`` characters.

    ``labels`` has the ids to learn from with 0 or 1; rows without a label are left
    out. The sample is the same for every run. Scores follow the mix of all
    labelled texts of that length, however many of each kind are in the sample.
    Without labels of both kinds no text can be told apart, and every score is 0.5.
    """
    texts_by_id = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).where(F.length("text") <= longest)
    known = (labels.where(F.col(f"`{label}`").isin(0, 1))
             .select(F.col(f"`{id}`").alias("labelled"), (F.col(f"`{label}`") == 1).alias("is_toxic")))
    counts = {r.is_toxic: r["count"] for r in
              texts_by_id.select(F.col("id").alias("labelled"))
              .join(known.distinct(), "labelled").groupBy("is_toxic").count().collect()}
    texts = {}
    for value in (1, 0):
        ids = (labels.where(F.col(f"`{label}`") == value).select(F.col(f"`{id}`").alias("sampled")).distinct()
               .orderBy(F.xxhash64("sampled"), "sampled").limit(per_class))
        found = texts_by_id.join(F.broadcast(ids), F.col("id") == F.col("sampled")).select("sampled", "text")  # at most per_class ids
        texts[value] = [r.text for r in sorted(found.collect())]
    return fit(texts[1], texts[0], counts[True] / counts[False] if len(counts) == 2 else None)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; NULL is scored as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in texts.to_pylist()], pa.float64())

    return annotate(docs, text, name, T.DoubleType(), score, keep)
