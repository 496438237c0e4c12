"""Operators on small made-up rows, each checked against a brute-force Python version.

Rows include NULL keys and values, exact repeats, ties and empty inputs.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from rentlake.operators import attach_counts, dedup_latest, range_counts, rank_quantiles
from rentlake.plans import replay

T0 = dt.datetime(2025, 1, 1)


def test_dedup_latest_keeps_newest_then_smallest_remaining_columns(spark):
    rows = [
        ("a", T0, "x"), ("a", T0 + dt.timedelta(hours=1), "y"), ("a", T0 + dt.timedelta(hours=1), "b"),
        ("b", None, "z"), ("b", T0, None), (None, T0, "n1"), (None, T0, "n0"), ("c", T0, "r"), ("c", T0, "r"),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v string")
    got = sorted(map(tuple, dedup_latest(df, "k", ["ts"]).collect()), key=str)
    assert got == sorted([("a", T0 + dt.timedelta(hours=1), "b"), ("b", T0, None), (None, T0, "n0"), ("c", T0, "r")],
                         key=str)


def test_attach_counts_ignores_null_keys_and_fills_zero(spark):
    parent = spark.createDataFrame([("s1",), ("s2",), (None,)], "session_id string")
    child = spark.createDataFrame([("s1",), ("s1",), (None,), ("s9",)], "session_id string")
    got = {r[0]: r[1] for r in attach_counts(parent, child, "session_id", "n").collect()}
    assert got == {"s1": 2, "s2": 0, None: 0}


def test_range_counts_match_brute_force_across_bucket_edges(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1, 0, 55)
    events = [("hot", base + dt.timedelta(seconds=rng.randrange(0, 1800))) for _ in range(300)]
    events += [("cold", base + dt.timedelta(seconds=s)) for s in (0, 300, 301, 3600)]
    events += [(None, base), ("cold", None)]
    df = spark.createDataFrame(events, "k string, ts timestamp_ntz")
    got = {(r["k"], r["window_start"]): (r["at_start"], r["in_window"])
           for r in range_counts(df, "k", "ts", 300, 600).collect()}
    clean = [(k, t) for k, t in events if k is not None and t is not None]
    expected = {}
    for k, t in set(clean):
        at = sum(1 for k2, t2 in clean if k2 == k and t2 == t)
        within = sum(1 for k2, t2 in clean if k2 == k and t <= t2 <= t + dt.timedelta(seconds=300))
        expected[(k, t)] = (at, within)
    assert got == expected


@pytest.mark.parametrize("sizes", [[1, 2, 58], [0], [3000, 5], [*range(1, 120), 999, 2001, 9999]])
def test_rank_quantiles_are_within_a_hundredth_of_the_rank_for_every_group_size(spark, sizes):
    rng = random.Random(sum(sizes))
    rows = []
    for g, n in enumerate(sizes):
        key = None if g == 0 else f"g{g}"
        rows += [(key, float(rng.randrange(0, 500))) for _ in range(n)]
    rows.append(("g-null-only", None))
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.5, 0.9, 0.99]
    got = {r["k"]: r for r in rank_quantiles(df, "v", ["k"], qs, ["p50", "p90", "p99"], "n").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k]["n"] == n
        for name, q in zip(["p50", "p90", "p99"], qs):
            # Whole ranks from n(q - 0.01) to n(q + 0.01); a small group may have none, and then takes the nearest.
            lo, hi = math.ceil(round(n * (q - 0.01), 6)), min(n, math.floor(round(n * (q + 0.01), 6)))
            if lo > hi or hi < 1:
                lo, hi = max(1, math.floor(n * q)), max(1, math.ceil(n * q))
            assert got[k][name] in set(values[max(1, lo) - 1:hi]), (n, q)


def test_rank_quantiles_without_keys_returns_one_row_even_when_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    rows = rank_quantiles(df, "v", [], [0.5], ["p50"], "n").collect()
    assert [(r["n"], r["p50"]) for r in rows] == [(0, None)]
    df = spark.createDataFrame([(float(x),) for x in (5, 1, 3)], "v double")
    rows = rank_quantiles(df, "v", [], [0.5], ["p50"], "n").collect()
    assert [(r["n"], r["p50"]) for r in rows] == [(3, 3.0)]


def test_version_states_match_brute_force_newest_version_per_day(spark):
    rng = random.Random(3)
    day0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(200):
        key = rng.choice(["k1", "k2", "k3", None])
        ts = day0 + dt.timedelta(hours=rng.randrange(0, 72)) if rng.random() > 0.1 else None
        arrived = day0 + dt.timedelta(hours=rng.randrange(0, 240))
        rows.append((key, ts, rng.choice(["a", "b", None]), arrived))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v string, ingested_at timestamp_ntz")
    states = replay.version_states(df, "k", ["ts", "ingested_at"]).collect()

    def order(r):
        # newest first: ts desc nulls last, ingested_at desc, then v ascending nulls last
        return (r[1] is None, -(r[1].timestamp() if r[1] else 0), -r[3].timestamp(), r[2] is None, r[2] or "")

    for d in range(11):
        cutoff = day0 + dt.timedelta(days=d + 1)
        day = (day0 + dt.timedelta(days=d)).date()
        for key in ["k1", "k2", "k3", None]:
            seen = [r for r in rows if r[0] == key and r[3] < cutoff]
            holding = [s for s in states if s["k"] == key and s["__from"] <= day
                       and (s["__to"] is None or day < s["__to"])]
            if not seen:
                assert holding == []
                continue
            best = min(seen, key=order)
            assert len(holding) == 1
            assert (holding[0]["ts"], holding[0]["v"], holding[0]["ingested_at"]) == (best[1], best[2], best[3])
