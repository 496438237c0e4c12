"""Declarative data-quality checks over the built models.

Each check returns its violating rows (no rows means pass). The report runs
the whole suite with one scan per model for the row-level checks and one
aggregate per key or relationship, instead of one job per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions import flag
from rentlake.operators import attach_scalars

# Required columns of each model (the not-null suite).
NOT_NULL = {
    "stg_sessions": ["session_id", "started_at", "device", "country", "is_bot"],
    "stg_searches": ["search_id", "session_id", "searched_at", "pickup_date"],
    "stg_bookings": ["booking_id", "session_id", "partner_id", "booked_at", "pickup_date", "currency", "status"],
    "stg_cancellations": ["cancellation_id", "booking_id", "cancelled_at"],
    "stg_partners": ["partner_id", "partner_name", "status", "commission_rate", "created_at"],
    "int_bookings_enriched": ["booking_id", "session_id", "partner_id", "booked_at"],
    "int_sessions_enriched": ["session_id"],
    "dim_partners": ["partner_id"],
    "dim_users": ["user_id"],
    "fct_bookings": ["booking_id", "session_id", "partner_id", "booked_at"],
    "fct_sessions": ["session_id", "started_at"],
}

# Key of each model (the uniqueness suite, and the row key reported by not-null checks).
KEYS = {
    "stg_sessions": "session_id",
    "stg_searches": "search_id",
    "stg_bookings": "booking_id",
    "stg_cancellations": "cancellation_id",
    "stg_partners": "partner_id",
    "int_sessions_enriched": "session_id",
    "int_bookings_enriched": "booking_id",
    "dim_partners": "partner_id",
    "dim_users": "user_id",
    "fct_sessions": "session_id",
    "fct_bookings": "booking_id",
}

# Allowed values of cleaned categories.
ACCEPTED_VALUES = [
    ("stg_sessions", "device", ["desktop", "mobile", "tablet"]),
    ("stg_sessions", "is_bot", ["true", "false"]),
    ("stg_bookings", "status", ["confirmed", "pending", "cancelled", "no_show", "completed"]),
    ("stg_partners", "status", ["active", "inactive", "suspended"]),
]

# (child model, child column, parent model, parent column)
RELATIONSHIPS = [
    ("stg_searches", "session_id", "stg_sessions", "session_id"),
    ("stg_searches", "partner_id_clicked", "stg_partners", "partner_id"),
    ("stg_bookings", "session_id", "stg_sessions", "session_id"),
    ("stg_bookings", "partner_id", "stg_partners", "partner_id"),
    ("stg_cancellations", "booking_id", "stg_bookings", "booking_id"),
    ("fct_bookings", "session_id", "fct_sessions", "session_id"),
    ("fct_bookings", "partner_id", "dim_partners", "partner_id"),
]

CRITICAL_TYPES = ("not_null", "unique", "relationships", "valid_session_timing", "valid_trip_dates")
WARNING_TYPES = ("accepted_values",)



def checked_columns() -> dict[str, list[str]]:
    """The columns of each model that the suite reads."""
    columns = {model: {KEYS[model], *required} for model, required in NOT_NULL.items()}
    for child, column, parent, parent_column in RELATIONSHIPS:
        columns[child].add(column)
        columns[parent].add(parent_column)
    return {model: sorted(names) for model, names in columns.items()}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, row_key) for every row and required column that is NULL.

    One pass per model: the names of the NULL required columns are collected
    into an array and exploded.
    """
    frames = []
    for model, cols in NOT_NULL.items():
        key = KEYS[model]
        failing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        frames.append(
            models[model].select(F.col(key).cast("string").alias("row_key"), failing.alias("__failing"))
            .filter(F.size("__failing") > 0)
            .select(F.lit(model).alias("model"), F.explode("__failing").alias("column_name"), "row_key")
        )
    return _union(frames)


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, value, occurrences) for each non-NULL key value in more than one row."""
    frames = []
    for model, key in KEYS.items():
        frames.append(
            models[model].filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(key).alias("column_name"),
                    F.col(key).cast("string").alias("value"), "occurrences")
        )
    return _union(frames)


def check_accepted_values(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, value, occurrences) for each non-NULL value outside its allowed list."""
    frames = []
    for model, col, allowed in ACCEPTED_VALUES:
        value = F.col(col).cast("string")
        frames.append(
            models[model].filter(value.isNotNull() & ~value.isin(*allowed))
            .groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(model).alias("model"), F.lit(col).alias("column_name"), "value", "occurrences")
        )
    return _union(frames)


def check_relationships(models: dict[str, DataFrame]) -> DataFrame:
    """(model, column_name, value, occurrences) for child values with no parent row.

    The parent side is reduced to its distinct keys first, so the anti join
    never meets a repeated key on the parent side.
    """
    frames = []
    for child, col, parent, pcol in RELATIONSHIPS:
        parents = models[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull()).distinct()
        frames.append(
            models[child].select(col).filter(F.col(col).isNotNull())
            .join(parents, col, "left_anti")
            .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(child).alias("model"), F.lit(col).alias("column_name"),
                    F.col(col).cast("string").alias("value"), "occurrences")
        )
    return _union(frames)


def check_session_timing(stg_sessions: DataFrame) -> DataFrame:
    """Staged sessions that end before they start."""
    return stg_sessions.filter(F.col("ended_at") < F.col("started_at")).select("session_id", "started_at", "ended_at")


def _reversed_trips(df: DataFrame, model: str, key: str) -> DataFrame:
    return df.filter(F.col("dropoff_date") < F.col("pickup_date")).select(
        F.lit(model).alias("model"), F.col(key).alias("row_key"), "pickup_date", "dropoff_date")


def check_trip_dates(stg_searches: DataFrame, stg_bookings: DataFrame) -> DataFrame:
    """Staged searches and bookings whose drop-off date is before the pick-up date."""
    return _reversed_trips(stg_searches, "stg_searches", "search_id").unionByName(
        _reversed_trips(stg_bookings, "stg_bookings", "booking_id"))


def check_refund_within_total(stg_cancellations: DataFrame, stg_bookings: DataFrame) -> DataFrame:
    """Cancellations whose refund exceeds the total amount of the booking they cancel."""
    totals = stg_bookings.select("booking_id", "total_amount")
    return (
        stg_cancellations.select("cancellation_id", "booking_id", "refund_amount")
        .join(totals, "booking_id", "inner")
        .filter(F.col("refund_amount") > F.col("total_amount"))
        .select("cancellation_id", "booking_id", "refund_amount", "total_amount")
    )


def _report_rows(df: DataFrame, check_type: str, count_col: str = "failures") -> DataFrame:
    return df.select("model", F.lit(check_type).alias("check_type"), "column_name", F.col(count_col).alias("failures"))


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """Failure count and pass verdict for each of the 61 check uses, passing ones included."""
    frames = []
    # not_null: one aggregate per model, then one row per column.
    for model, cols in NOT_NULL.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            counts.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols
            ])).alias("r")).select(F.lit(model).alias("model"), F.lit("not_null").alias("check_type"),
                                   "r.column_name", "r.failures")
        )

    def counted(violations: DataFrame, uses: list[tuple[str, str]], check_type: str, rows: bool) -> DataFrame:
        # Distinct failing values (or failing rows) per use, with 0 for uses that pass.
        measure = F.sum("occurrences") if rows else F.count(F.lit(1))
        got = violations.groupBy("model", "column_name").agg(measure.cast("long").alias("n"))
        spark = violations.sparkSession
        all_uses = spark.createDataFrame(uses, "model string, column_name string")
        return all_uses.join(got, ["model", "column_name"], "left").select(
            "model", F.lit(check_type).alias("check_type"), "column_name",
            F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("failures"))

    frames.append(counted(check_unique(models), list(KEYS.items()), "unique", rows=False))
    frames.append(counted(check_accepted_values(models), [(m, c) for m, c, _ in ACCEPTED_VALUES],
                          "accepted_values", rows=False))
    frames.append(counted(check_relationships(models), [(c, col) for c, col, _, _ in RELATIONSHIPS],
                          "relationships", rows=True))
    timing = check_session_timing(models["stg_sessions"]).agg(F.count(F.lit(1)).alias("failures"))
    frames.append(timing.select(F.lit("stg_sessions").alias("model"), F.lit("valid_session_timing").alias("check_type"),
                                F.lit("started_at").alias("column_name"), "failures"))
    trips = _reversed_trips(models["stg_searches"], "stg_searches", "search_id").agg(
        F.count(F.lit(1)).alias("failures"))
    frames.append(trips.select(F.lit("stg_searches").alias("model"), F.lit("valid_trip_dates").alias("check_type"),
                               F.lit("pickup_date").alias("column_name"), "failures"))
    report = _union(frames)
    return report.withColumn("failures", F.col("failures").cast("long")).withColumn(
        "passed", F.col("failures") == 0)


def in_run(run: int) -> Column:
    """Whether the bit of this run is set in ``runs``."""
    return F.getbit("runs", F.lit(run)) == 1


def each_run(n_runs: int) -> Column:
    """One row for each run whose bit is set in ``runs``."""
    return F.explode(F.array_compact(F.array(*[F.when(in_run(run), F.lit(run)) for run in range(1, n_runs + 1)])))


def quality_reports(models: dict[str, DataFrame], n_runs: int) -> DataFrame:
    """``quality_report`` for each of several runs, as ``run``, from one pass over the models of all runs.

    Each row of a model says in ``runs`` which runs see it: bit i is set for run i,
    counted from 1. Failures are counted by the runs that they concern,
    so a row costs the same however many runs see it.
    """
    def found(failing: DataFrame, model: str, check_type: str, column: str) -> DataFrame:
        return failing.groupBy("runs").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(model).alias("model"), F.lit(check_type).alias("check_type"), F.lit(column).alias("column_name"), "n", "runs")

    uses, frames = [], []
    for model, cols in NOT_NULL.items():
        uses += [(model, "not_null", c) for c in cols]
        counts = models[model].groupBy("runs").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.select("runs", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])).alias("r"))
                      .select(F.lit(model).alias("model"), F.lit("not_null").alias("check_type"), "r.column_name", "r.n", "runs"))
    for model, key in KEYS.items():
        uses.append((model, "unique", key))
        rows = models[model].filter(F.col(key).isNotNull()).groupBy(key).agg(
            *[F.count_if(in_run(run)).alias(f"run_{run}") for run in range(1, n_runs + 1)])
        repeated = reduce(Column.__add__, [F.when(F.col(f"run_{run}") > 1, F.lit(1 << run)).otherwise(0) for run in range(1, n_runs + 1)])
        frames.append(found(rows.select(repeated.cast("long").alias("runs")).filter("runs != 0"), model, "unique", key))
    for model, col, allowed in ACCEPTED_VALUES:
        uses.append((model, "accepted_values", col))
        value = F.col(col).cast("string")
        frames.append(found(models[model].filter(value.isNotNull() & ~value.isin(*allowed)).groupBy(value.alias("value"))
                            .agg(F.bit_or("runs").alias("runs")), model, "accepted_values", col))
    for child, col, parent, pcol in RELATIONSHIPS:
        uses.append((child, "relationships", col))
        parents = models[parent].filter(F.col(pcol).isNotNull()).groupBy(F.col(pcol).alias(col)).agg(F.bit_or("runs").alias("with_parent"))
        orphaned = F.col("runs").bitwiseAND(F.bitwise_not(F.coalesce("with_parent", F.lit(0).cast("long"))))
        frames.append(found(models[child].select(col, "runs").filter(F.col(col).isNotNull()).join(parents, col, "left")
                            .select(orphaned.alias("runs")).filter("runs != 0"), child, "relationships", col))
    for model, check_type, column, failing in [
            ("stg_sessions", "valid_session_timing", "started_at", F.col("ended_at") < F.col("started_at")),
            ("stg_searches", "valid_trip_dates", "pickup_date", F.col("dropoff_date") < F.col("pickup_date"))]:
        uses.append((model, check_type, column))
        frames.append(found(models[model].filter(failing), model, check_type, column))

    use = ["model", "check_type", "column_name"]
    failures = (_union(frames).select(*use, "n", each_run(n_runs).alias("run")).groupBy("run", *use).agg(F.sum("n").alias("n")))
    spark = failures.sparkSession
    all_uses = spark.createDataFrame([(run, *u) for run in range(1, n_runs + 1) for u in uses], "run int, model string, check_type string, column_name string")
    return all_uses.join(failures, ["run", *use], "left").select(
        "run", *use, F.coalesce("n", F.lit(0).cast("long")).alias("failures")).withColumn("passed", F.col("failures") == 0)


def trust_gate(report: DataFrame) -> DataFrame:
    """One row: critical and warning failure totals, and whether the data may be consumed."""
    zero = F.lit(0).cast("long")
    return report.agg(
        F.coalesce(F.sum(F.when(F.col("check_type").isin(*CRITICAL_TYPES), F.col("failures"))), zero)
        .cast("long").alias("critical_failures"),
        F.coalesce(F.sum(F.when(F.col("check_type").isin(*WARNING_TYPES), F.col("failures"))), zero)
        .cast("long").alias("warning_failures"),
    ).withColumn("trusted", F.col("critical_failures") == 0)


# Raw defect profile -----------------------------------------------------------------

def _repeat_and_version_counts(df: DataFrame, key: str) -> DataFrame:
    """rows, exact_repeat, extra_version and null_key of one raw table, as one row."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return distinct_rows.agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col(key).isNull()).alias("distinct_null_key_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(0)).alias("null_key"),
    ).select(
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeat"),
        (F.col("distinct_rows") - F.col("distinct_keys") - F.col("distinct_null_key_rows")).alias("extra_version"),
        "null_key",
    )


def _orphans(child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    parents = parent.select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return child.select(col).filter(F.col(col).isNotNull()).join(parents, col, "left_anti").agg(
        F.count(F.lit(1)).alias("n"))


def _profile_rows(table: str, one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("defect"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("count"))
        for n in names])).alias("r")).select(F.lit(table).alias("table_name"), "r.defect", "r.count")


def defect_profile(raw) -> DataFrame:
    """Per raw table and defect, the number of raw rows having it (0 included)."""
    base = ["exact_repeat", "extra_version", "null_key"]
    s, q, b, c, p = raw.sessions, raw.searches, raw.bookings, raw.cancellations, raw.partners
    rate = F.col("commission_rate")
    row_checks = {
        "raw_sessions": (s, "session_id", {
            "reversed_timing": F.col("ended_at") < F.col("started_at"),
            "bot": F.col("is_bot"),
            "anonymous": F.col("user_id").isNull(),
            "case_drift": (F.col("device") != F.lower("device")) | (F.col("country") != F.upper("country")),
        }),
        "raw_searches": (q, "search_id", {"reversed_dates": F.col("dropoff_date") < F.col("pickup_date")}),
        "raw_bookings": (b, "booking_id", {
            "reversed_dates": F.col("dropoff_date") < F.col("pickup_date"),
            "negative_amount": F.col("total_amount") < 0,
            "zero_amount": F.col("total_amount") == 0,
            "high_amount": F.col("total_amount") > 15000,
            "null_amount": F.col("total_amount").isNull(),
        }),
        "raw_cancellations": (c, "cancellation_id", {"late": F.col("days_before_pickup") < 0}),
        "raw_partners": (p, "partner_id", {
            "invalid_commission": ~rate.between(F.lit("0.05").cast("decimal(9,4)"), F.lit("0.30").cast("decimal(9,4)")),
        }),
    }
    orphans = {
        "raw_searches": ("orphan_session", _orphans(q, "session_id", s, "session_id")),
        "raw_bookings": ("orphan_partner", _orphans(b, "partner_id", p, "partner_id")),
        "raw_cancellations": ("orphan_booking", _orphans(c, "booking_id", b, "booking_id")),
    }
    frames = []
    for table, (df, key, checks) in row_checks.items():
        counts = df.agg(*[F.count_if(flag(cond)).alias(n) for n, cond in checks.items()])
        one = attach_scalars(_repeat_and_version_counts(df, key), counts)
        names = base + list(checks)
        if table in orphans:
            name, orphan = orphans[table]
            one = attach_scalars(one, orphan.withColumnRenamed("n", name))
            names.append(name)
        frames.append(_profile_rows(table, one, names))
    return _union(frames)
