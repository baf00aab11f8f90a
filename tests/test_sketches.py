"""Summaries against exact answers, within their stated error."""

from __future__ import annotations

import pytest

from hostlake.queries import sketches as q
from tests.oracle import duck


@pytest.mark.parametrize("lake", ["small_lake_dir", "lake_dir", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, lake):
    path = request.getfixturevalue(lake)
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in duck(path).execute("SELECT date, category, vendor, count(DISTINCT value) FROM silver_hosts GROUP BY ALL").fetchall()
    }
    got = {(r["date"], r["category"], r["vendor"]): r["approx_hosts"] for r in q.approx_distinct_hosts(spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_heavy_hosts_thresholds(spark, request, lake):
    path = request.getfixturevalue(lake)
    con = duck(path)
    total = con.execute("SELECT count(*) FROM silver_hosts").fetchone()[0]
    share = {r[0]: r[1] / total for r in con.execute("SELECT value, count(*) FROM silver_hosts WHERE value IS NOT NULL GROUP BY value").fetchall()}
    got = {r["host"]: r["share"] for r in q.approx_heavy_hosts(spark, path).collect()}
    for h, s in share.items():
        if s >= 0.01:
            assert h in got
        if s < 0.005:
            assert h not in got
    for h, s in got.items():
        assert abs(s - share[h]) <= 0.1 * share[h]


def test_listing_quantiles_rank_error(spark, lake_dir):
    con = duck(lake_dir)
    per = {}
    for c, n in con.execute("SELECT category, count(*) FROM silver_hosts WHERE value IS NOT NULL GROUP BY category, value").fetchall():
        per.setdefault(c, []).append(n)
    rows = q.approx_listing_quantiles(spark, lake_dir).collect()
    assert len(rows) == 3 * len(per)
    for r in rows:
        ns = per[r["category"]]
        assert r["value"] in ns
        le = sum(1 for n in ns if n <= r["value"]) / len(ns)
        lt = sum(1 for n in ns if n < r["value"]) / len(ns)
        assert le >= r["q"] - 0.01 and lt <= r["q"] + 0.01


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_known_host_filter_is_a_large_subset(spark, request, lake):
    path = request.getfixturevalue(lake)
    exact = {
        r[0]
        for r in duck(path).execute(
            "SELECT DISTINCT value FROM silver_hosts WHERE value IS NOT NULL AND date BETWEEN DATE '2025-04-21' AND DATE '2025-04-28' "
            "AND value NOT IN (SELECT host FROM dim_host WHERE host IS NOT NULL)"
        ).fetchall()
    }
    got = [r["host"] for r in q.approx_known_host_filter(spark, path).collect()]
    assert len(got) == len(set(got))
    assert set(got) <= exact
    assert len(got) >= 0.99 * len(exact)
