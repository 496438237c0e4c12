"""Raw tables read from Parquet with declared schemas."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<tables_dir>/<name>.parquet`` with its declared schema.

    Columns are matched by name, so the declared order is the DataFrame order.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The five raw delivery tables of one build."""

    sessions: DataFrame
    searches: DataFrame
    bookings: DataFrame
    cancellations: DataFrame
    partners: DataFrame

    def arrived_before(self, cutoff: dt.datetime) -> "RawTables":
        """Only the rows whose ``ingested_at`` is before ``cutoff``, as a build at that time saw them.

        Partners carry no arrival time and are kept whole.
        """
        lit = F.lit(cutoff).cast("timestamp_ntz")

        def cut(df: DataFrame) -> DataFrame:
            return df.filter(F.col("ingested_at") < lit)

        return replace(
            self,
            sessions=cut(self.sessions),
            searches=cut(self.searches),
            bookings=cut(self.bookings),
            cancellations=cut(self.cancellations),
        )


def load_raw_tables(spark: SparkSession, tables_dir: str) -> RawTables:
    """Lazily read all five raw tables from a folder of Parquet files."""
    return RawTables(
        sessions=read_raw(spark, tables_dir, "raw_sessions"),
        searches=read_raw(spark, tables_dir, "raw_searches"),
        bookings=read_raw(spark, tables_dir, "raw_bookings"),
        cancellations=read_raw(spark, tables_dir, "raw_cancellations"),
        partners=read_raw(spark, tables_dir, "raw_partners"),
    )


def publish_views(models: dict[str, DataFrame]) -> list[str]:
    """Expose each model by name to ad hoc ``spark.sql`` as a temporary view."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return sorted(models)
