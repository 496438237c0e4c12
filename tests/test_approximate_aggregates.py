"""Approximate aggregates against exact answers computed by DuckDB from the same models."""

from __future__ import annotations

import math

import pytest

from rentlake.plans import jobs
from rentlake.plans import reference_sql as sql
from tests.compare import duck


@pytest.fixture(scope="module", params=["tables", "odd"])
def dataset(request, tables_dir, odd_dir):
    path = tables_dir if request.param == "tables" else odd_dir
    con = duck(path)
    yield path, con
    con.close()


def _rank_window(values: list, q: float) -> set:
    """Values allowed for quantile q: any at sorted position n(q-0.01)..n(q+0.01), clipped to 1..n."""
    n = len(values)
    lo = max(1, math.ceil(n * (q - 0.01)))
    hi = min(n, math.floor(n * (q + 0.01)))
    if hi < lo:
        lo = hi = min(n, max(1, round(n * q)))
    return set(values[lo - 1:hi])


def test_distinct_users_within_five_percent(spark, dataset):
    path, con = dataset
    got = {r["country"]: (r["sessions"], r["approx_users"])
           for r in jobs.approx_distinct_users_by_country(spark, path).collect()}
    exact = {c: (s, u) for c, s, u in con.execute(
        f"SELECT country, count(*), count(DISTINCT user_id) FROM ({sql.LOAD_FCT_SESSIONS_FULL_SQL}) GROUP BY 1"
    ).fetchall()}
    assert set(got) == set(exact)
    for country, (sessions, users) in exact.items():
        g_sessions, g_users = got[country]
        assert g_sessions == sessions
        assert abs(g_users - users) <= 0.05 * users
        assert (g_users == 0) == (users == 0)


def test_searches_per_session_quantiles_within_rank_error(spark, dataset):
    path, con = dataset
    row = jobs.approx_searches_per_session_quantiles(spark, path).collect()
    assert len(row) == 1
    values = sorted(v for (v,) in con.execute(
        f"SELECT total_searches FROM ({sql.LOAD_FCT_SESSIONS_FULL_SQL}) WHERE total_searches > 0").fetchall())
    assert row[0]["sessions"] == len(values)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        if values:
            assert row[0][name] in _rank_window(values, q), name
        else:
            assert row[0][name] is None


def test_booking_amount_quantiles_within_rank_error(spark, dataset):
    path, con = dataset
    got = {r["currency"]: r for r in jobs.approx_booking_amount_quantiles(spark, path).collect()}
    amounts: dict = {}
    for currency, amount in con.execute(
            f"SELECT currency, total_amount FROM ({sql.STAGE_BOOKINGS_SQL}) WHERE total_amount > 0").fetchall():
        amounts.setdefault(currency, []).append(amount)
    assert set(got) == set(amounts)
    for currency, values in amounts.items():
        values.sort()
        assert got[currency]["bookings"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert got[currency][name] in _rank_window(values, q), (currency, name)


def test_top_routes_cover_heavy_routes(spark, dataset):
    path, con = dataset
    rows = jobs.approx_top_routes(spark, path).collect()
    exact = {(p, d): c for p, d, c in con.execute(
        f"SELECT pickup_location, dropoff_location, count(*) FROM ({sql.STAGE_SEARCHES_SQL}) GROUP BY 1, 2"
    ).fetchall()}
    n = sum(exact.values())
    got = [((r["pickup_location"], r["dropoff_location"]), r["approx_searches"]) for r in rows]
    assert len(got) == min(20, len(exact))
    assert len({k for k, _ in got}) == len(got)
    estimates = [c for _, c in got]
    assert estimates == sorted(estimates, reverse=True)
    for route, estimate in got:
        assert abs(estimate - exact[route]) <= 0.005 * n
    listed = {k for k, _ in got}
    assert all(route in listed for route, c in exact.items() if c > 0.02 * n)
