"""Delivered CSV files read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlake.sinks import overwrite_table


def read_delivered_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered, comma-separated delivery files with ``schema`` and no type inference.

    Any malformed row or unparsable value fails the whole load (FAILFAST)
    instead of turning into NULLs. Timestamps are ``yyyy-MM-dd HH:mm:ss`` with
    an optional fraction, dates ``yyyy-MM-dd``; an empty field is NULL; spaces,
    tabs and accented text are kept as delivered.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def land_delivered_csv(spark: SparkSession, path: str, schema: T.StructType, landing: str) -> DataFrame:
    """Load delivery files into the typed Parquet table ``landing`` and return it.

    A reader parses only the columns it is asked for, so a bad value would pass
    until someone reads its column. Here every value is parsed before the table
    exists.
    """
    return overwrite_table(read_delivered_csv(spark, path, schema), landing)
