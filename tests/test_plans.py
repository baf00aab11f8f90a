"""Physical plans: window filters reach the scan, no Python runs on row data in the
reports, and surrogate keys never move member rows into a single partition."""

from __future__ import annotations

import datetime as dt
import re

from hostlake.feeds import load_feeds
from hostlake.lake import Lake
from hostlake.operators.keys import assign_keys
from hostlake.plans import reports
from hostlake.plans.staging import staged_rows

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_window_ranges_to_the_scan(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    plan = _plan(staged_rows(lake.bronze_lines(), load_feeds(lake.feeds()), dt.date(2025, 4, 29)))
    # The plan text abbreviates long filter lists; the key ranges lead the pushed list.
    assert re.search(r"PushedFilters: \[(Or\()*And\(Great", plan)
    assert not PYTHON_NODES.search(plan)


def test_reports_run_without_python(spark, lake_dir):
    silver = Lake(spark, lake_dir).silver_hosts()
    for df in (
        reports.hosts_per_vendor_day(silver),
        reports.vendor_overlap_daily(silver),
        reports.host_churn_daily(silver),
        reports.listing_intervals(silver),
        reports.top_parent_domains(silver),
        reports.subdomain_tree_counts(silver),
    ):
        assert not PYTHON_NODES.search(_plan(df))


def test_keys_move_only_bucket_sizes_to_one_partition(spark, lake_dir):
    members = Lake(spark, lake_dir).silver_hosts().selectExpr("value AS host").where("host IS NOT NULL").distinct()
    plan = _plan(assign_keys(members, ["host"], "host_key", 0))
    single = [m.start() for m in re.finditer(r"Exchange SinglePartition", plan)]
    assert len(single) <= 1
    for pos in single:
        below = plan[pos : pos + 400]
        assert "_key_bucket" in below and "count" in below
