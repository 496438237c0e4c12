"""Intermediate tables on the cluster's shared storage.

A written table cuts lineage like a checkpoint, keeps column pruning, and
survives the loss of executors. The folders last as long as the results that
read them may be used, so they are deleted when the Python process of the
Spark driver ends.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from rentlake.session import scratch_path
from rentlake.sinks.tables import delete_scratch


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder that is deleted when the process ends."""
    path = scratch_path(spark, name)
    atexit.register(_delete_quietly, spark, path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as a Parquet table in a scratch folder and read back."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ShortLivedTables:
    """Intermediate tables in one scratch folder, deleted together once nothing reads them any more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, scratch_folder(spark, name)

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` stored under a name of its own and read back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def discard(self) -> None:
        """Delete the tables. DataFrames that read them can no longer be used."""
        delete_scratch(self.spark, self.folder)


def _delete_quietly(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:  # a stopped session can no longer reach the storage
        delete_scratch(spark, path)
