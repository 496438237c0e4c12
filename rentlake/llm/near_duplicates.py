"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``similarity``. Documents with equal sets are put in one
class first. Each class then gets a MinHash signature from two permutations of
a fixed range: one spreads the shingles over the range, and the other, shifted
circularly by 0, 1, 2, ... places, gives the coordinates of the signature.
Classes that agree in all coordinates of a band are candidates.

Candidates aren't paired all with all. In each bucket the classes are compared
with the bucket's smallest one, over full shingle sets. Buckets in which this
leaves several groups are settled by an exact set-similarity join of their
documents, which pairs only documents of different groups: a further link
within a group would change nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.components import component_labels
from rentlake.llm.scratch import written
from rentlake.llm.set_join import by_rarity, candidate_pairs
from rentlake.llm.text_batches import SPACED_WORDS, annotate, mixed, shingle_codes, slices, word_codes

RANGE = 2**20
BANDS, ROWS = 40, 5

SKETCH = T.StructType([
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_key", T.BinaryType()),
    T.StructField("buckets", T.ArrayType(T.LongType())),
])


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The spreading permutation, and every window of the other one: row i holds its shifts by i."""
    random = np.random.Generator(np.random.PCG64(5))
    spread = random.permutation(RANGE)
    shifted = random.permutation(RANGE).astype(np.uint32)
    circle = np.concatenate([shifted, shifted[:BANDS * ROWS]])
    return spread, np.lib.stride_tricks.sliding_window_view(circle, BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of shingle codes."""
    spread, shifts = _permutations()
    places = spread[shingles >> np.uint64(44)]
    lowest = np.full(BANDS * ROWS, RANGE, np.uint32)
    for i in range(0, len(places), 2048):
        np.minimum(lowest, shifts[places[i:i + 2048]].min(0), out=lowest)
    return lowest


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted set of shingle codes."""
    codes, offsets = word_codes(texts, SPACED_WORDS)
    return [np.unique(shingle_codes(codes[a:b], width)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _sketches(texts: pa.Array, width: int) -> pa.Array:
    sets = shingle_sets(texts, width)
    band = np.arange(BANDS, dtype=np.uint64)
    signatures = np.array([signature(s) for s in sets], np.uint64).reshape(len(sets), BANDS, ROWS)
    buckets = np.broadcast_to(band, (len(sets), BANDS))
    for i in range(ROWS):
        buckets = mixed(buckets * np.uint64(RANGE) + signatures[:, :, i])
    return pa.StructArray.from_arrays(
        [pa.array([len(s) for s in sets], pa.int64()),
         pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
         pa.array(list(buckets.view(np.int64)), pa.list_(pa.int64()))], names=SKETCH.names)


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose texts are similar enough, by their full shingle sets."""
    both = (pairs.join(texts.withColumnsRenamed({"id": "b", "text": "b_text"}), "b")
            .join(texts.withColumnsRenamed({"id": "a", "text": "a_text"}), "a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, stop in slices(whole.column("b_text")):
                batch = whole.slice(start, stop - start)
                # Rows come sorted by a: each of its texts is taken apart once.
                ids = batch.column("a").to_numpy()
                firsts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
                ones = shingle_sets(batch.column("a_text").take(pa.array(firsts)), width)
                which = np.searchsorted(firsts, np.arange(len(ids)), side="right") - 1
                similar = []
                for one, other in zip(which, shingle_sets(batch.column("b_text"), width), strict=True):
                    common = len(np.intersect1d(ones[one], other, assume_unique=True))
                    similar.append(100 * common >= percent * (len(ones[one]) + len(other) - common))
                yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are runs of anything but white space, with A-Z taken as a-z. A shingle
    is ``width`` consecutive words; a text with fewer words is one shingle. The
    component is the smallest id reachable over links, and the document with that
    id is kept. Texts without words, NULL texts and rows without an id link with
    nothing and are kept. Ids are whole numbers and should be unique; rows that
    share one are each judged by their own text.

    A pair at the least similarity is missed as a candidate with a chance of
    about one in ten million.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    sketches = written(annotate(texts, "text", "sketch", SKETCH, lambda t: _sketches(t, width), ["id"])
                       .select("id", "sketch.*"), "sketches")
    linkable = sketches.where("n_shingles > 0 and id is not null")
    classes = written(linkable.groupBy("set_key").agg(F.min(F.struct("id", "buckets")).alias("one"))
                      .select("set_key", "one.*"), "classes")

    entries = classes.select("id", F.explode("buckets").alias("bucket"))
    shared = written(entries.groupBy("bucket").agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
                     .where("lowest < highest").drop("highest"), "buckets")
    members = written(entries.join(shared, "bucket"), "members")
    candidates = written(texts.join(members.select("id").distinct(), "id", "left_semi"), "candidates")
    stars = members.where("id > lowest").select(F.col("lowest").alias("a"), F.col("id").alias("b")).distinct()
    links = written(similar_pairs(stars, candidates, width, percent), "similar")

    groups = component_labels(links)
    grouped = written(members.join(groups, "id", "left")
                      .select("id", "bucket", F.coalesce("component", "id").alias("group")), "grouped")
    unsettled = written(grouped.groupBy("bucket").agg(F.min("group").alias("lowest"), F.max("group").alias("highest"))
                        .where("lowest < highest").select("bucket"), "unsettled")
    contested = written(grouped.join(unsettled, "bucket").select("id", "group").distinct(), "contested")
    sets = annotate(candidates.join(contested, "id"), "text", "tokens", T.ArrayType(T.LongType()),
                    lambda t: pa.array([s.view(np.int64) for s in shingle_sets(t, width)], pa.list_(pa.int64())), ["id", "group"])
    across = candidate_pairs(written(by_rarity(written(sets, "sets")), "ordered"), percent)
    more = written(similar_pairs(across, candidates, width, percent), "similar")
    components = component_labels(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    labels = written(classes.select("set_key", "id").join(components, "id", "left")
                     .select("set_key", F.coalesce("component", "id").alias("component")), "labels")
    own = F.col("id")
    found = linkable.join(labels, "set_key").select("id", "n_shingles", F.col("component").alias("component_id"))
    alone = sketches.where("n_shingles = 0 or id is null").select("id", "n_shingles", own.alias("component_id"))
    return found.union(alone).select(own.alias(id), "n_shingles", "component_id",
                                     F.coalesce(own == F.col("component_id"), F.lit(True)).alias("kept"))
