"""CSV export of a result for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered, comma-separated folder.

    NULL is an empty field, booleans are true/false, timestamps carry
    milliseconds, and fields holding a comma, quote or line break are quoted
    with doubled inner quotes. Leading and trailing spaces are kept.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported folder back as text: one string column per field, empty fields as NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", True).csv(path))
    return df.select(*[F.col(c) for c in columns])
