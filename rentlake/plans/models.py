"""The model graph of one build, computed lazily from the five raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentlake.plans import dims, enrich, staging
from rentlake.schemas import BOOKING_FACT_COLUMNS, SESSION_FACT_COLUMNS
from rentlake.sinks import delete_scratch, read_table, scratch_folder
from rentlake.sources import RawTables, load_raw_tables

STAGING = ["stg_sessions", "stg_searches", "stg_bookings", "stg_cancellations", "stg_partners"]


class Models:
    """Staging, intermediate, dimension and fact-row DataFrames of one set of raw tables.

    Each attribute is a lazy plan; nothing runs until an action. Reading an
    attribute twice returns the same DataFrame, so plans that share a model
    share its subtree and Spark can reuse the exchange.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "Models":
        return cls(load_raw_tables(spark, tables_dir))

    @cached_property
    def stg_sessions(self) -> DataFrame:
        return staging.stage_sessions(self.raw.sessions)

    @cached_property
    def stg_searches(self) -> DataFrame:
        return staging.stage_searches(self.raw.searches)

    @cached_property
    def stg_bookings(self) -> DataFrame:
        return staging.stage_bookings(self.raw.bookings)

    @cached_property
    def stg_cancellations(self) -> DataFrame:
        return staging.stage_cancellations(self.raw.cancellations)

    @cached_property
    def stg_partners(self) -> DataFrame:
        return staging.stage_partners(self.raw.partners)

    @cached_property
    def int_sessions_enriched(self) -> DataFrame:
        return enrich.enrich_sessions(self.stg_sessions, self.stg_searches, self.stg_bookings)

    @cached_property
    def int_bookings_enriched(self) -> DataFrame:
        return enrich.enrich_bookings(self.stg_bookings, self.stg_partners, self.stg_cancellations)

    @cached_property
    def dim_partners(self) -> DataFrame:
        return dims.dim_partners(self.stg_partners)

    @cached_property
    def dim_users(self) -> DataFrame:
        return dims.dim_users(self.stg_sessions, self.stg_bookings)

    @cached_property
    def fct_sessions(self) -> DataFrame:
        """Rows of a full session-fact build (not written)."""
        return self.int_sessions_enriched.select(*SESSION_FACT_COLUMNS)

    @cached_property
    def fct_bookings(self) -> DataFrame:
        """Rows of a full booking-fact build (not written)."""
        return enrich.collapsed_bookings(self.stg_bookings, self.stg_partners, self.stg_cancellations).select(
            *BOOKING_FACT_COLUMNS)

    def materialized(self, columns: dict[str, list[str]] | None = None) -> "Models":
        """A copy whose models are stored as Parquet in a scratch folder and read back.

        Used when many outputs read the same models (the check suite, the
        nightly build): each model is computed once instead of once per output,
        reads take only the columns they need, and a lost executor doesn't
        replay the whole build. With ``columns``, the models built on staging are
        stored with these columns alone. ``discard`` deletes the folder; otherwise it
        lasts until the process ends.
        """
        other = Models(self.raw)
        spark = self.raw.sessions.sparkSession
        other.folder = scratch_folder(spark, "models")

        def store(name: str, df: DataFrame) -> None:
            df.write.parquet(f"{other.folder}/{name}")
            other.__dict__[name] = read_table(spark, f"{other.folder}/{name}", df.schema)

        for name in STAGING:
            store(name, getattr(self, name))
        if columns is None:
            for name in ["int_sessions_enriched", "int_bookings_enriched", "fct_bookings"]:
                store(name, getattr(other, name))
        else:
            for name, df in [(n, getattr(other, n)) for n in columns if n not in STAGING]:
                store(name, df.select(*columns[name]))
        return other

    def discard(self) -> None:
        """Delete what ``materialized`` stored. DataFrames built on it can no longer be read."""
        delete_scratch(self.raw.sessions.sparkSession, self.folder)

    def all_models(self) -> dict[str, DataFrame]:
        """Every model by its published name."""
        names = [
            "stg_sessions", "stg_searches", "stg_bookings", "stg_cancellations", "stg_partners",
            "int_sessions_enriched", "int_bookings_enriched", "dim_partners", "dim_users",
            "fct_sessions", "fct_bookings",
        ]
        return {n: getattr(self, n) for n in names}
