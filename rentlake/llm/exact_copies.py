"""Groups of texts that are equal but for the case of A-Z, kept in a cuckoo-filter index of digests.

Texts are reduced to SHA-256 digests where they are read. Each task first puts
the digests of its own rows into an index, so that a text with very many copies
leaves it as one row. Digests then meet in partitions by their value, where the
index of each partition decides which are new and which join a group. The groups
are a small table that can be stored and updated: with further documents, and
with texts that were withdrawn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.cuckoo import CuckooIndex
from rentlake.llm.scratch import written
from rentlake.llm.text_batches import annotate, text_bytes

GROUPS = "digest binary, latest long, n long"
# Digests in one task's index; an entry takes about 60 bytes.
MOST_IN_TASK = 1_000_000
NO_ID = -2**63
_KNOWN, _WITHDRAWN, _ADDED = 0, 1, 2


def _digests(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(pc.ascii_lower(texts))
    return pa.array([hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())


def text_digests(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``digest``, the SHA-256 of the text with A-Z taken as a-z, for each document. NULL counts as empty."""
    texts = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return annotate(texts, "text", "digest", T.BinaryType(), _digests, ["id"])


def _grouped(limit: int | None):
    """Rows of changes to the groups they leave; an index of over ``limit`` digests is passed on and begun anew."""
    def flush(index: CuckooIndex) -> pa.RecordBatch:
        digests, latest, count = index.groups()
        column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(digests), [None, pa.py_buffer(np.ascontiguousarray(digests))])
        return pa.RecordBatch.from_arrays([column.cast(pa.binary()), pa.array(latest), pa.array(count)], names=["digest", "latest", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            digests = text_bytes(batch.column("digest"))[0].view(np.uint64).reshape(-1, 4)
            withdrawn = batch.column("step").to_numpy() == _WITHDRAWN
            latest, count = batch.column("latest").to_numpy(), batch.column("n").to_numpy()
            # Known groups come first and added texts last, so this order holds over batches too.
            before = np.arange(len(batch)) < (withdrawn.argmax() if withdrawn.any() else 0)
            index.add(digests[before], latest[before], count[before])
            index.remove(digests[withdrawn])
            after = ~before & ~withdrawn
            index.add(digests[after], latest[after], count[after])
            if limit and len(index) > limit:
                yield flush(index)
                index = CuckooIndex()
        yield flush(index)

    return run


def text_groups(digests: DataFrame, known: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """``digest``, ``latest`` (the largest id) and ``n`` (the number of texts) of each group of equal texts.

    ``digests`` comes from ``text_digests``. ``known`` is an earlier result, to
    which these texts are added. ``withdrawn`` lists digests of texts to be
    forgotten first, with all their copies.
    """
    spark = digests.sparkSession
    new = digests.select("digest", F.coalesce("id", F.lit(NO_ID)).alias("latest"), F.lit(1).cast("long").alias("n"), F.lit(_ADDED).alias("step"))
    changes = new.mapInArrow(_grouped(MOST_IN_TASK), GROUPS).withColumn("step", F.lit(_ADDED))
    rows = digests.count()
    if known is not None:
        rows += known.count()
        changes = changes.union(known.select("digest", F.coalesce("latest", F.lit(NO_ID)), "n", F.lit(_KNOWN)))
    if withdrawn is not None:
        changes = changes.union(withdrawn.select("digest", F.lit(NO_ID), F.lit(0), F.lit(_WITHDRAWN)))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / MOST_IN_TASK))
    groups = changes.repartition(tasks, "digest").sortWithinPartitions("step").mapInArrow(_grouped(None), GROUPS)
    return groups.withColumn("latest", F.when(F.col("latest") != NO_ID, F.col("latest")))


def exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Equal texts are those that are identical once A-Z is taken as a-z; NULL
    counts as the empty text. Of each group the document with the largest id is
    kept. Rows without an id go when any copy has one, and stay otherwise. Rows
    that share the largest id are all kept. Ids are whole numbers.
    """
    digests = written(text_digests(docs, id, text), "digests")
    copied = written(text_groups(digests).where("n > 1"), "copied")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("latest"))
    return digests.join(copied, "digest", "left").select(
        F.col("id").alias(id), keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "digest")
