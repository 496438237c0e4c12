"""Whitening of embeddings: uncorrelated components of variance 1, largest variance first.

The covariance matrix is never formed, as that would square the rounding errors.
Each task reduces its centred vectors, block by block, to the triangular factor R
of a QR decomposition. The factors of all tasks are themselves reduced in the same
way, a few at a time, until one is left. Its singular values and right singular
vectors are the deviations and directions of the components; only this square
matrix, as large as a vector is long, reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.bidiagonal import right_singular_vectors
from rentlake.llm.scratch import written

BLOCK_ENTRIES = 1_000_000
FACTORS_AT_ONCE = 16


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs: vectors fitted, their sums by dimension, and a column for each component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` less those that are NULL, empty or hold a NULL or a non-finite entry.

    Where lengths differ, vectors of the most common length stay, of the longer one in a tie.
    """
    vector = F.col(f"`{column}`")
    infinite = F.lit(float("inf"))
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == infinite))
    fine = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True)))
    common = fine.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return fine.where(F.size(vector) == (common["length"] if common else 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of the batches' only column as matrices of bounded size."""
    for batch in batches:
        column = batch.column(0)
        if len(column):
            matrix = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
            yield from np.array_split(matrix, -(-matrix.size // BLOCK_ENTRIES))


def _vectors(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(f"`{column}`").cast("array<double>").alias("vector"))


def count_and_sums(vectors: DataFrame, column: str, size: int) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum in each dimension; exact for whole numbers while sums are below 2**53."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(size)
        for block in _blocks(batches):
            n, sums = n + len(block), sums + block.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.full(size, n)), pa.array(sums)], names=["place", "n", "total"])

    totals = (_vectors(vectors, column).mapInArrow(add, "place long, n long, total double")
              .groupBy("place").agg(F.sum("n"), F.sum("total")).orderBy("place").collect())
    return (totals[0][1], np.array([t[2] for t in totals])) if totals else (0, np.zeros(size))


def triangular_factor(vectors: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """R of a QR decomposition of all vectors less their mean."""
    size = len(sums)

    def reduced(centre: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            factor = np.zeros((size, size))
            for block in _blocks(batches):
                factor = np.linalg.qr(np.vstack([factor, (n * block - sums) / n if centre else block]), mode="r")
            yield pa.RecordBatch.from_arrays([pa.array(list(factor), pa.list_(pa.float64()))], names=["vector"])
        return run

    factors = written(_vectors(vectors, column).mapInArrow(reduced(True), "vector array<double>"), "factors")
    while (rows := factors.count()) > FACTORS_AT_ONCE * size:
        tasks = -(-rows // (FACTORS_AT_ONCE * size))
        factors = written(factors.repartition(tasks).mapInArrow(reduced(False), "vector array<double>"), "factors")
    rest = np.array([r.vector for r in factors.collect()]).reshape(-1, size)
    return np.linalg.qr(np.vstack([np.zeros((size, size)), rest]), mode="r")


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """The components of largest variance, up to ``components``, from vectors of equal length without NULLs.

    ``explained`` is each component's share of the total variance. Directions
    without variance are left out; so an empty table, or one of equal vectors, has
    no components. ``usable_vectors`` gives vectors fit for this.
    """
    one = vectors.select(F.size(F.col(f"`{column}`"))).first()
    size = one[0] if one else 0
    n, sums = count_and_sums(vectors, column, size) if size else (0, np.zeros(0))
    if not n:
        return Whitening(0, sums, np.zeros((size, 0)), np.zeros(0))
    factor = triangular_factor(vectors, column, n, sums)
    squares, directions = right_singular_vectors(factor, components)
    return Whitening(n, sums, directions * np.sqrt(n / squares), squares / np.sum(factor ** 2))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """``vectors`` with the array ``name``: the vector less the mean, along each component, over its deviation."""
    kept = vectors.select(*[F.col(f"`{c}`") for c in vectors.columns if c != name],
                          F.col(f"`{column}`").cast("array<double>").alias(name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(model.n * block - model.sums) / model.n @ model.directions for block in _blocks([batch.select([name])])]
            whitened = pa.array([r for block in rows for r in block], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened], names=batch.schema.names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields[:-1], T.StructField(name, T.ArrayType(T.DoubleType()))]))


def covariance_error(whitened: DataFrame, column: str, components: int) -> float:
    """The largest absolute entry of the covariance matrix of whitened vectors less the identity."""
    if not components:
        return 0.0
    n, sums = count_and_sums(whitened, column, components)
    factor = triangular_factor(whitened, column, n, sums)
    return float(np.abs(factor.T @ factor / n - np.eye(components)).max())
