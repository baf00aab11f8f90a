"""Streaming jobs over tables read as streams: final results, arrival order, restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from hostlake.feeds import Feed
from hostlake.queries import streams as q
from hostlake.session import fresh_folder
from hostlake.streaming import jobs
from tests.oracle import assert_same_bag, duck


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_audit_outcomes(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert_same_bag(q.stream_audit_outcomes(spark, path), duck(path), q.STREAM_AUDIT_OUTCOMES_SQL)


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_first_sighting(spark, request, lake):
    path = request.getfixturevalue(lake)
    assert_same_bag(q.stream_first_sighting(spark, path), duck(path), q.STREAM_FIRST_SIGHTING_SQL)


def test_first_sighting_ignores_arrival_order_and_restarts(spark, lake_dir, monkeypatch):
    from hostlake.lake import Lake

    silver = Lake(spark, lake_dir).silver_hosts()
    src = fresh_folder(spark, "silver-arrivals")
    work = fresh_folder(spark, "sighting")
    monkeypatch.setattr(jobs, "FILES_PER_TRIGGER", 1)
    # Newest days arrive first, one file per week, over two runs of one checkpoint.
    days = sorted({r[0] for r in silver.select("date").distinct().collect()}, reverse=True)
    weeks = [days[i : i + 7] for i in range(0, len(days), 7)]
    half = len(weeks) // 2
    for n, week in enumerate(weeks[:half]):
        silver.where(silver.date.isin(week)).coalesce(1).write.parquet(f"{src}/part{n:03d}")
    jobs.first_sightings(spark, src, f"{work}/out", f"{work}/ck")
    for n, week in enumerate(weeks[half:], start=half):
        silver.where(silver.date.isin(week)).coalesce(1).write.parquet(f"{src}/part{n:03d}")
    got = jobs.first_sightings(spark, src, f"{work}/out", f"{work}/ck")
    assert_same_bag(got, duck(lake_dir), q.STREAM_FIRST_SIGHTING_SQL)


def test_daily_listing_counts(spark, lake_dir):
    con = duck(lake_dir)
    feeds = con.execute("SELECT category, vendor, sink_prefix FROM feeds").fetchall()
    want = Counter()
    import re

    for key, in con.execute("SELECT object_key FROM (SELECT DISTINCT object_key, line_no FROM bronze_lines)").fetchall():
        name = key.rsplit("/", 1)[-1]
        stem = re.sub(r"\.[^.]*$", "", name)
        m = re.match(r"^.*_(\d{8}_\d{6})", stem)
        if not m:
            continue
        try:
            stamp = dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S")
        except ValueError:
            continue
        start = dt.datetime(stamp.year, stamp.month, stamp.day)
        for c, v, p in feeds:
            if key.startswith(p + "/"):
                want[(start, start + dt.timedelta(days=1), c, v)] += 1
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in q.stream_daily_listing_counts(spark, lake_dir).collect()}
    assert got == dict(want)


def test_audit_outcomes_resume_on_one_checkpoint(spark, lake_dir):
    from hostlake.lake import Lake

    audit = Lake(spark, lake_dir).ops_raw_load()
    src = fresh_folder(spark, "audit-arrivals")
    work = fresh_folder(spark, "audit-stream")
    audit.where("is_success").write.parquet(f"{src}/first")
    jobs.audit_outcome_counts(spark, src, f"{work}/out", f"{work}/ck")
    audit.where("NOT is_success").write.parquet(f"{src}/second")
    jobs.audit_outcome_counts(spark, src, f"{work}/out", f"{work}/ck")
    again = jobs.audit_outcome_counts(spark, src, f"{work}/out", f"{work}/ck")
    assert_same_bag(again, duck(lake_dir), q.STREAM_AUDIT_OUTCOMES_SQL)


def test_streams_read_tables_of_any_layout(spark, lake_dir, tmp_path):
    """One file, a folder, many files with copies of rows, and files long past: the same results."""
    from hostlake.lake import Lake

    lake = Lake(spark, lake_dir)
    for name in ("feeds", "ops_raw_load", "silver_hosts"):
        lake.table(name).repartition(9).write.parquet(str(tmp_path / f"{name}.parquet"))
    lines = lake.bronze_lines()
    lines.unionByName(lines.limit(500)).repartition(130).write.parquet(str(tmp_path / "bronze_lines.parquet"))
    for number, file in enumerate(sorted(tmp_path.glob("*/part-*"))):
        os.utime(file, (1.7e9 - 86400 * number, 1.7e9 - 86400 * number))
    for query in (q.stream_audit_outcomes, q.stream_daily_listing_counts, q.stream_first_sighting):
        got, want = query(spark, str(tmp_path)), query(spark, lake_dir)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_a_stream_without_files_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.audit_outcome_counts(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "ck"))


def test_bronze_files_are_staged_however_old_they_are(spark, tmp_path):
    feed = Feed("ads", "v", "in", "in/v", "out", "bronze/v", "text", 1)
    for day, age in (("2025-04-10", 0), ("2025-04-11", 40)):
        file = tmp_path / "lake" / "bronze" / "v" / day / "a_20250410_060000.txt"
        file.parent.mkdir(parents=True)
        file.write_text(f"{day}.example\n")
        os.utime(file, (1.7e9 - 86400 * age,) * 2)
    got = jobs.stage_files_stream(spark, str(tmp_path / "lake"), [feed], str(tmp_path / "silver"), str(tmp_path / "ck"))
    assert sorted(r["value"] for r in got.collect()) == ["2025-04-10.example", "2025-04-11.example"]


def test_a_backlog_of_many_small_files_is_one_batch(spark):
    work = fresh_folder(spark, "many-files")
    feed = Feed("ads", "oak", "in", "ads/oak", "lake", "ads/oak", "text", 1)
    os.makedirs(f"{work}/bronze/ads/oak/2025-04-01")
    for n in range(jobs.FILES_PER_TRIGGER + 1):
        with open(f"{work}/bronze/ads/oak/2025-04-01/list+{n}_20250401_060000.txt", "w") as out:
            out.write(f"host{n}.example\n")
    got = jobs.stage_files_stream(spark, f"{work}/bronze", [feed], f"{work}/silver", f"{work}/checkpoint")
    assert {r["value"] for r in got.collect()} == {f"host{n}.example" for n in range(jobs.FILES_PER_TRIGGER + 1)}
    assert [n for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit()] == ["0"]
