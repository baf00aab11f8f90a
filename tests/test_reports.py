"""Silver reports against their reference SQL, on the sf0.01 lake and the odd lake."""

from __future__ import annotations

import pytest

from hostlake.queries import reports as q
from tests.oracle import assert_same_bag, duck

CASES = [
    (q.hosts_per_vendor_day, q.HOSTS_PER_VENDOR_DAY_SQL),
    (q.vendor_overlap_daily, q.VENDOR_OVERLAP_DAILY_SQL),
    (q.host_first_last_seen, q.HOST_FIRST_LAST_SEEN_SQL),
    (q.host_churn_daily, q.HOST_CHURN_DAILY_SQL),
    (q.new_hosts_on_day, q.NEW_HOSTS_ON_DAY_SQL),
    (q.consensus_hosts, q.CONSENSUS_HOSTS_SQL),
    (q.listing_intervals, q.LISTING_INTERVALS_SQL),
    (q.host_longest_streak, q.HOST_LONGEST_STREAK_SQL),
    (q.parent_domain_rollup, q.PARENT_DOMAIN_ROLLUP_SQL),
    (q.top_parent_domains, q.TOP_PARENT_DOMAINS_SQL),
    (q.category_conflicts, q.CATEGORY_CONFLICTS_SQL),
    (q.vendor_exclusive_hosts, q.VENDOR_EXCLUSIVE_HOSTS_SQL),
    (q.consolidated_blocklist, q.CONSOLIDATED_BLOCKLIST_SQL),
    (q.invalid_host_values, q.INVALID_HOST_VALUES_SQL),
    (q.subdomain_tree_counts, q.SUBDOMAIN_TREE_COUNTS_SQL),
    (q.listings_by_weekday, q.LISTINGS_BY_WEEKDAY_SQL),
    (q.weekly_listing_trend, q.WEEKLY_LISTING_TREND_SQL),
    (q.vendor_lead_time, q.VENDOR_LEAD_TIME_SQL),
]


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, lake, query, sql):
    path = request.getfixturevalue(lake)
    assert_same_bag(query(spark, path), duck(path), sql)


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_host_status_upsert(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert_same_bag(q.host_status_upsert(spark, path), duck(path), q.HOST_STATUS_UPSERT_SQL)


def test_status_merge_is_idempotent(spark, lake_dir):
    from pyspark.sql import functions as F

    from hostlake.lake import Lake
    from hostlake.plans import status
    from hostlake.session import fresh_folder

    silver = Lake(spark, lake_dir).silver_hosts()
    path = fresh_folder(spark, "status-test")
    batch = silver.where(F.col("date") > F.lit(q.STATUS_SPLIT_DAY))
    status.merge_batch(spark, path, batch)
    once = sorted(tuple(r) for r in status.read_status(spark, path).collect())
    status.merge_batch(spark, path, batch)
    assert sorted(tuple(r) for r in status.read_status(spark, path).collect()) == once


def test_vendor_components_match_union_find(spark, lake_dir):
    con = duck(lake_dir)
    sets = {}
    for v, h in con.execute("SELECT DISTINCT vendor, value FROM silver_hosts WHERE value IS NOT NULL").fetchall():
        sets.setdefault(v, set()).add(h)
    parent = {v: v for v in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.3:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comp = {v: min(u for u in names if find(u) == find(v)) for v in names}
    size = {v: sum(1 for u in names if find(u) == find(v)) for v in names}
    got = {r["vendor"]: (r["component"], r["n_members"]) for r in q.vendor_similarity_components(spark, lake_dir).collect()}
    assert got == {v: (comp[v], size[v]) for v in names}


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_host_reappearance(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert_same_bag(q.host_reappearance(spark, path), duck(path), q.HOST_REAPPEARANCE_SQL)


def test_blocklist_files_one_per_category_sorted(spark, lake_dir):
    import glob
    import os

    from hostlake.lake import Lake
    from hostlake.plans import reports as plans
    from hostlake.queries.common import REPORT_DAY
    from hostlake.session import fresh_folder

    lists = plans.consolidated_blocklist(Lake(spark, lake_dir).silver_hosts(), REPORT_DAY)
    path = fresh_folder(spark, "blocklists-test")
    plans.write_blocklists(lists, path)
    want = {}
    for r in lists.collect():
        want.setdefault(r["category"], []).append(r["host"])
    for cat, hosts in want.items():
        files = [f for f in glob.glob(os.path.join(path, f"category={cat}", "*")) if not os.path.basename(f).startswith((".", "_"))]
        assert [os.path.basename(f) for f in files] == ["hosts.txt"]
        lines = open(files[0], encoding="utf-8").read().split("\n")[:-1]
        assert lines == sorted(hosts, key=lambda h: h.encode("utf-8"))
