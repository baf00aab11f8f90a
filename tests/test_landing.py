"""Landing again: files copied before are left alone until they change."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest

from hostlake.feeds import Feed, feeds_frame
from hostlake.plans import jobs
from hostlake.warehouse import Warehouse

FEEDS = [
    Feed("ads", "a", "drop", "in/a", "bronze", "ads/a", "text", 3),
    Feed("ads", "ab", "drop", "in/ab", "bronze", "ads/ab", "text", 3),
]


def test_only_changed_files_land_and_only_their_dates_are_modelled(spark, tmp_path):
    for name, text in {"a/x.txt": "a.example", "a/y.txt": "b.example", "ab/z.txt": "c.example"}.items():
        (tmp_path / "drop" / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / "in" / name).write_text(text)
    (tmp_path / "bronze").mkdir()
    roots = {"drop": f"file://{tmp_path}/drop", "bronze": f"file://{tmp_path}/bronze"}
    wh = Warehouse(spark, f"{tmp_path}/wh")
    wh.init()

    def run(hours):
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0) + dt.timedelta(hours=hours)
        before = wh.read("ops_raw_load").count()
        report = jobs.daily_run(feeds_frame(spark, FEEDS), wh, roots, now, now.date(), only_changed=True)
        audit = sorted((r["file_source"], r["file_destination"].split("/")[1]) for r in wh.read("ops_raw_load").where(f"ts >= '{now}'").collect())
        assert wh.read("ops_raw_load").count() == before + len(audit)
        return audit, report

    # The prefix in/a also begins the other feed's keys; each feed gets its own copy.
    first, report = run(1)
    assert first == [("in/a/x.txt", "a"), ("in/a/y.txt", "a"), ("in/ab/z.txt", "a"), ("in/ab/z.txt", "ab")]
    assert report.landed == 4 and len(report.model_steps) == 1
    second, report = run(2)
    assert second == [] and report.landed == 0
    late = (dt.datetime.now() + dt.timedelta(hours=3)).timestamp()
    os.utime(tmp_path / "drop" / "in" / "a" / "y.txt", (late, late))
    assert run(4)[0] == [("in/a/y.txt", "a")]
    assert {r["host"] for r in wh.read("obt_hosts").collect()} == {"a.example", "b.example", "c.example"}


@pytest.mark.parametrize("kind", ["parquet", "orc"])
def test_columnar_feeds_go_from_the_drop_bucket_to_the_model(spark, tmp_path, kind):
    feeds = [Feed("ads", v, "drop", f"in/{v}", "bronze", f"ads/{v}", kind, 1, value_field="domain") for v in ("a", "none", "other")]
    for vendor, column in (("a", "domain"), ("other", "name")):
        rows = pa.table({column: ["a.example", None, "a.example"], "n": [1, 2, 3]})
        (tmp_path / "drop" / "in" / vendor).mkdir(parents=True)
        {"parquet": pq.write_table, "orc": orc.write_table}[kind](rows, f"{tmp_path}/drop/in/{vendor}/x.{kind}")
    (tmp_path / "bronze").mkdir()
    wh = Warehouse(spark, f"{tmp_path}/wh")
    wh.init()
    now = dt.datetime(2025, 4, 29, 6)
    report = jobs.daily_run(feeds_frame(spark, feeds), wh, {"drop": f"file://{tmp_path}/drop", "bronze": f"file://{tmp_path}/bronze"}, now, now.date())
    assert (report.landed, report.staged_feeds, report.staging_failures) == (2, 1, 2)
    assert sorted(str(r["host"]) for r in wh.read("obt_hosts").collect()) == ["None", "a.example", "a.example"]
    counts = {r["vendor"]: tuple(r)[3:] for r in wh.read("ops_stage_rows").collect()}
    assert counts == {"a": (True, 1, 3, 3, 1, 3), "none": (False, 0, 0, 0, 0, 0), "other": (False, 0, 0, 0, 0, 0)}
    errors = {r["error_message"].split(" ")[0] for r in wh.read("ops_stage_load").collect()}
    assert errors == {"", "read:", "write:"}
