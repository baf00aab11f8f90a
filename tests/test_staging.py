"""Staging job: rows of a run against a brute-force version, partition replacement, reruns, audit."""

from __future__ import annotations

import csv
import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from hostlake.queries import staging as q
from hostlake.queries.common import AS_OF
from hostlake.warehouse import Warehouse
from tests import brute

AS_OF_FAILED = {("telemetry", "heath"), ("malware", "ivy")}


def _bag(df):
    return Counter(tuple(r) for r in df.select("value", "date", "vendor", "category").collect())


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_staged_rows_match_brute_force(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert _bag(q.staged_rows(spark, path)) == Counter(brute.staged(path, AS_OF))


def _expected_silver(path, as_of):
    batch = brute.staged(path, as_of)
    replaced = {(c, v, d) for _, d, v, c in batch}
    silver = [
        (r["value"], r["date"], r["vendor"], r["category"])
        for r in pq.read_table(f"{path}/silver_hosts.parquet").to_pylist()
        if (r["category"], r["vendor"], r["date"]) not in replaced
    ]
    return Counter(silver + batch)


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_stage_feeds_replaces_only_batch_partitions(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert _bag(q.stage_feeds(spark, path)) == _expected_silver(path, AS_OF)


def test_rerun_after_stop_equals_one_run(spark, lake_dir):
    assert _bag(q.rerun_staging(spark, lake_dir)) == _expected_silver(lake_dir, AS_OF)


def test_backfill_uses_as_of(spark, lake_dir):
    assert _bag(q.backfill_stage(spark, lake_dir)) == _expected_silver(lake_dir, dt.date(2025, 4, 15))


def test_audit_rows(spark, lake_dir):
    rows = q.audit_stage_load(spark, lake_dir).collect()
    assert len(rows) == 13
    keys = [r["stage_load_key"] for r in rows]
    assert len(set(keys)) == 13
    old = {r["stage_load_key"] for r in pq.read_table(f"{lake_dir}/ops_stage_load.parquet").to_pylist()}
    assert not set(keys) & old
    failed = {r["param_str"] for r in rows if not r["is_success"]}
    assert len(failed) == 2 and all("heath" in p or "ivy" in p for p in failed)
    for r in rows:
        assert (r["error_message"] == "") == r["is_success"]


def test_silver_bronze_reconcile(spark, lake_dir):
    days = [dt.date(2025, 4, 9) + dt.timedelta(days=i) for i in range(20)]
    bronze_n = Counter((c, v, d) for _, d, v, c in brute.staged(lake_dir, AS_OF, all_days=days))
    feeds = {(f["category"], f["vendor"]) for f in brute.feeds(lake_dir) if f["data_type"] in ("text", "csv", "json")}
    silver_n = Counter(
        (r["category"], r["vendor"], r["date"])
        for r in pq.read_table(f"{lake_dir}/silver_hosts.parquet").to_pylist()
        if (r["category"], r["vendor"]) in feeds and days[0] <= r["date"] <= days[-1]
    )
    want = {k: (bronze_n[k], silver_n[k], bronze_n[k] - silver_n[k]) for k in set(bronze_n) | set(silver_n)}
    got = {(r["category"], r["vendor"], r["date"]): (r["n_bronze"], r["n_silver"], r["diff"]) for r in q.silver_bronze_reconcile(spark, lake_dir).collect()}
    assert got == want


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_stage_run_diff(spark, request, lake):
    path = request.getfixturevalue(lake)
    batch = brute.staged(path, AS_OF)
    new, old = {}, {}
    for v, d, vd, c in batch:
        new.setdefault((c, vd, d), set())
        if v is not None:
            new[(c, vd, d)].add(v)
    for r in pq.read_table(f"{path}/silver_hosts.parquet").to_pylist():
        k = (r["category"], r["vendor"], r["date"])
        if k in new and r["value"] is not None:
            old.setdefault(k, set()).add(r["value"])
    want = {k: (len(s - old.get(k, set())), len(old.get(k, set()) - s), len(s & old.get(k, set()))) for k, s in new.items()}
    got = {(r["category"], r["vendor"], r["date"]): (r["n_added"], r["n_removed"], r["n_kept"]) for r in q.stage_run_diff(spark, path).collect()}
    assert got == want


def test_broken_feed_is_isolated_and_audited(spark):
    """A rule that fails at run time (a missing group in the replacement) stops only its feed."""
    from hostlake.feeds import feeds_frame
    from hostlake.feeds import Feed
    from hostlake.plans import staging as plan
    from hostlake.session import fresh_folder
    from hostlake.warehouse import Warehouse

    feeds = [
        Feed("ads", "good", "drop", "in/good", "bronze", "ads/good", "text", 1, "||", ((r"^\|\|", ""),)),
        Feed("ads", "broken", "drop", "in/broken", "bronze", "ads/broken", "text", 1, "||", ((r"^\|\|(.*)", "$9"),)),
        Feed("ads", "empty", "drop", "in/empty", "bronze", "ads/empty", "text", 1, "||", ()),
    ]
    lines = spark.createDataFrame(
        [
            ("ads/good/2024-03-01/a_20240301_060000.txt", 1, "||good.example"),
            ("ads/broken/2024-03-01/b_20240301_060000.txt", 1, "||broken.example"),
        ],
        "object_key string, line_no int, line string",
    )
    wh = Warehouse(spark, fresh_folder(spark, "wh-broken"))
    outcomes = {o.feed.vendor: o for o in plan.stage_feeds(lines, feeds_frame(spark, feeds), wh, dt.date(2024, 3, 1))}
    assert outcomes["good"].is_success and outcomes["good"].error_message == ""
    assert not outcomes["broken"].is_success and outcomes["broken"].error_message.startswith("write:")
    assert not outcomes["empty"].is_success and outcomes["empty"].error_message.startswith("read:")
    assert [tuple(r) for r in wh.read_silver().collect()] == [("good.example", dt.date(2024, 3, 1), "good", "ads")]
    audit = wh.read("ops_stage_load").collect()
    assert len(audit) == 3 and sum(1 for r in audit if r["is_success"]) == 1


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_stage_row_audit(spark, request, lake):
    path = request.getfixturevalue(lake)
    kept, no_value, files, read = Counter(), Counter(), {}, Counter()
    for v, _, vendor, category in brute.staged(path, AS_OF):
        kept[category, vendor] += 1
        no_value[category, vendor] += not v
    for f in brute.feeds(path):
        days = {(AS_OF - dt.timedelta(days=i)).isoformat() for i in range(f["days_to_load"])}
        ext = brute.EXT.get(f["data_type"], "none")
        for key, _ in brute.lines(path):
            folder, day, name = [*key.rsplit("/", 2), "", ""][:3]
            if folder == f["sink_prefix"] and day in days and name[0] not in "_." and name.endswith(ext):
                files.setdefault((f["category"], f["vendor"]), set()).add(key)
                read[f["category"], f["vendor"]] += 1
    feeds = [(f["category"], f["vendor"]) for f in brute.feeds(path)]
    want = {(*f, f not in AS_OF_FAILED, len(files.get(f, ())), read[f], kept[f], no_value[f], kept[f]) for f in feeds}
    assert {tuple(r) for r in q.stage_row_audit(spark, path).collect()} == want


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_stage_all_fields(spark, request, lake):
    path = request.getfixturevalue(lake)
    rows = q.stage_all_fields(spark, path).collect()
    assert Counter(tuple(r)[:4] for r in rows) == Counter(brute.staged(path, AS_OF))
    feeds = {(f["category"], f["vendor"]): f for f in brute.feeds(path)}
    window = {(c, v): [(AS_OF - dt.timedelta(days=i)).isoformat() for i in range(f["days_to_load"])] for (c, v), f in feeds.items()}
    want = Counter()
    for (key, _), line in brute.lines(path).items():
        for (category, vendor), f in feeds.items():
            folder, day, name = [*key.rsplit("/", 2), "", ""][:3]
            if f["data_type"] not in ("csv", "json") or folder != f["sink_prefix"] or day not in window[category, vendor] or not name.endswith(brute.EXT[f["data_type"]]):
                continue
            if f["data_type"] == "csv":
                found = {f"_c{i}": t or None for i, t in enumerate(next(csv.reader([line]), []))}
            else:
                try:
                    found = json.loads(line)
                except ValueError:
                    found = {}
            found.pop(f["value_field"], None)
            want[category, vendor, tuple(sorted((k, v if v is None or isinstance(v, str) else json.dumps(v)) for k, v in found.items()))] += line != "" or f["data_type"] == "json"

    def text(value, is_json):
        """Texts that are JSON themselves are compared by what they mean."""
        try:
            return json.dumps(json.loads(value)) if is_json and value[0] in "[{0123456789tf-" else value
        except (TypeError, ValueError):
            return value

    got = Counter()
    for r in rows:
        kind = feeds[r["category"], r["vendor"]]["data_type"]
        assert r["fields"] == [] or kind != "text"
        if kind != "text":
            got[r["category"], r["vendor"], tuple((n, text(t, kind == "json")) for n, t in r["fields"])] += 1
    assert got == +want


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_trace_listings(spark, request, lake):
    path = request.getfixturevalue(lake)
    sources = {}
    for r in pq.read_table(f"{path}/ops_raw_load.parquet").to_pylist():
        if r["is_success"]:
            sources[r["file_destination"]] = max(r["file_source"], sources.get(r["file_destination"], ""))
    want = Counter()
    for (key, number), line in brute.lines(path).items():
        folder, day, name = [*key.rsplit("/", 2), "", ""][:3]
        for f in brute.feeds(path):
            if folder == f["sink_prefix"] and name[0] not in "_." and name.endswith(brute.EXT.get(f["data_type"], "none")):
                keep, value = brute.value_of(f, line)
                if keep and value:
                    want[value, f["category"], f["vendor"], dt.date.fromisoformat(day), key, number, line, sources.get(key)] += 1
    assert Counter(tuple(r) for r in q.trace_listings(spark, path).collect()) == want
