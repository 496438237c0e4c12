"""Parquet tables with a keyed, partition-scoped upsert.

Parquet has no DELETE or MERGE, so an upsert rewrites only the partitions it
touches: the rows to keep from those partitions plus the new batch are first
written to a scratch folder (this also cuts the lineage between reading and
overwriting the same table), then copied over the table with dynamic
partition overwrite. A touched partition left with no rows is overwritten with
an empty file so its stale rows disappear. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.session import scratch_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_col: str | None = None,
                    cluster_by: list[str] | None = None) -> DataFrame:
    """Replace the whole table at ``path`` and return it as read back from storage.

    With ``cluster_by`` (say, the table key) the rows are first range-partitioned
    on (partition column, cluster columns): each write task then covers one or
    two partitions, so a partition gets a few large files instead of one small
    file from every task, and a large partition is still spread over many
    tasks. Adaptive execution sizes the ranges.
    """
    spark = df.sparkSession
    if partition_col and cluster_by:
        df = df.repartitionByRange(partition_col, *cluster_by)
    writer = df.write.mode("overwrite")
    if partition_col:
        # Static mode: a full rebuild must also drop partitions that no longer exist.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_col)
    writer.parquet(path)
    return read_table(spark, path, df.schema)


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this job created (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def high_watermark(spark: SparkSession, path: str, ts: str, schema: T.StructType,
                   default: dt.datetime = dt.datetime(1900, 1, 1)) -> dt.datetime:
    """Greatest ``ts`` in the table, or ``default`` when the table is missing or empty.

    A one-column scan and a one-row aggregate; only the scalar reaches the driver.
    """
    if not table_exists(spark, path):
        return default
    value = read_table(spark, path, schema).agg(F.max(ts)).first()[0]
    return value if value is not None else default


def _partition_literal(v) -> str:
    """The value in a partition's folder name; Spark has a name of its own for NULL."""
    if v is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else str(v)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_col: str, values: list) -> DataFrame:
    """The rows of these partitions, so far as they exist, without a look at the others."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = [jvm.org.apache.hadoop.fs.Path(f"{path}/{partition_col}={_partition_literal(v)}") for v in dict.fromkeys(values)]
    present = [f.toString() for f in folders if f.getFileSystem(conf).exists(f)]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*present)


def replace_partitions(spark: SparkSession, content: DataFrame, path: str, partition_col: str,
                       touched: list, schema: T.StructType, surely_present: list | None = None) -> None:
    """Make each partition in ``touched`` hold exactly the rows of ``content`` for it.

    ``content`` may read from ``path``; it is staged in the scratch folder first.
    Should the write that follows fail, the staged rows may be the only whole
    copy, so they are deleted only after it, and the error says where they are.
    ``surely_present`` lists partitions known to receive rows, which spares a
    pass over the staged rows when every touched partition is among them.
    """
    staging = scratch_path(spark, "stage")
    content.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    staged = read_table(spark, staging, schema)
    try:
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))
        if surely_present is None or not set(touched) <= set(surely_present):
            present = {r[0] for r in staged.select(partition_col).distinct().collect()}
            data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
            for value in touched:
                if value not in present:
                    empty = spark.createDataFrame([], data_schema)
                    empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={_partition_literal(value)}")
    except Exception as error:
        error.add_note(f"The rows meant for {path} are complete in {staging}")
        raise
    delete_scratch(spark, staging)


def in_partitions(partition_col: str, values: list) -> Column:
    """Whether a row lies in one of these partitions, NULL among them or not."""
    column = F.col(partition_col)
    # NULL is not in an empty list, so it can't be left to isin.
    return F.when(column.isNull(), None in values).otherwise(column.isin([v for v in values if v is not None]))


def upsert_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str | list[str], partition_col: str,
                  batch_is_stored: bool = False, also_deleted: DataFrame | None = None,
                  old_partitions: list | None = None, new_partitions: list | None = None) -> list:
    """Delete the table rows whose key is in ``batch`` and insert the batch rows.

    ``batch`` must be unique on ``key`` (one column or several) and carry
    ``partition_col``. Only the partitions holding batch rows or old versions
    of batch keys are rewritten; the list of those partition values (months,
    days) is the only data collected, and it is returned. ``batch_is_stored``
    says the batch is already a plain read of stored files (not of ``path``),
    so it need not be staged again.

    ``also_deleted`` has further keys whose rows go. ``old_partitions`` lists
    the partitions that can hold old rows of any of these keys; without it, they
    are searched for in the keys of the whole table. ``new_partitions`` lists
    those of the batch rows. With both, no other partition's files are even listed.
    """
    schema = batch.schema
    all_known = old_partitions is not None and new_partitions is not None
    if not all_known and not table_exists(spark, path):
        overwrite_table(batch, path, partition_col)
        return [r[0] for r in read_table(spark, path, schema).select(partition_col).distinct().collect()]
    target = (read_partitions(spark, path, schema, partition_col, [*new_partitions, *old_partitions]) if all_known
              else read_table(spark, path, schema))
    staged_batch_path = None if batch_is_stored else scratch_path(spark, "batch")
    try:
        # Materialize the batch once: it is used for its keys, its partitions and its rows.
        if staged_batch_path is None:
            staged_batch = batch
        else:
            batch.write.mode("overwrite").parquet(staged_batch_path)
            staged_batch = read_table(spark, staged_batch_path, schema)
        keys = staged_batch.select(*([key] if isinstance(key, str) else key))
        if also_deleted is not None:
            keys = keys.union(also_deleted.select(*keys.columns))
        keys = keys.distinct()
        new_parts = new_partitions
        if new_parts is None:
            new_parts = [r[0] for r in staged_batch.select(partition_col).distinct().collect()]
        if old_partitions is None:
            old_partitions = [r[0] for r in target.join(keys, keys.columns, "left_semi").select(partition_col).distinct().collect()]
        touched = list(dict.fromkeys([*new_parts, *old_partitions]))
        if touched:
            kept = target.filter(in_partitions(partition_col, touched)).join(keys, keys.columns, "left_anti")
            replace_partitions(spark, kept.unionByName(staged_batch), path, partition_col, touched, schema,
                               surely_present=new_parts)
        return touched
    finally:
        if staged_batch_path is not None:
            delete_scratch(spark, staged_batch_path)
