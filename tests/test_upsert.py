"""Keyed upserts into a partitioned table, with rows that have no partition value."""

from __future__ import annotations

import os

from rentlake.sinks import read_table, upsert_by_key


def test_upserts_keep_and_move_rows_without_a_month(spark, scratch):
    path, schema = os.path.join(scratch, "upserted"), "id int, v string, month string"

    def upsert(*rows):
        batch = spark.createDataFrame(rows, schema)
        upsert_by_key(spark, batch, path, "id", "month")
        return {tuple(r) for r in read_table(spark, path, batch.schema).select("id", "v", "month").collect()}

    assert upsert((1, "a", None), (2, "a", None), (3, "a", "2025-01")) == {(1, "a", None), (2, "a", None), (3, "a", "2025-01")}
    assert upsert((4, "b", None)) == {(1, "a", None), (2, "a", None), (3, "a", "2025-01"), (4, "b", None)}
    assert upsert((1, "c", "2025-02")) == {(1, "c", "2025-02"), (2, "a", None), (3, "a", "2025-01"), (4, "b", None)}
    assert upsert((3, "d", None)) == {(1, "c", "2025-02"), (2, "a", None), (3, "d", None), (4, "b", None)}
    assert upsert((2, "e", "2025-01"), (3, "e", "2025-01"), (4, "e", "2025-01")) == {
        (1, "c", "2025-02"), (2, "e", "2025-01"), (3, "e", "2025-01"), (4, "e", "2025-01")}
