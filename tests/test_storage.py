"""Tables and files on other filesystems, and failures that must not pass for missing data."""

from __future__ import annotations

import datetime as dt

import pytest

from hostlake.feeds import Feed, feeds_frame
from hostlake.plans import jobs, landing, status
from hostlake.warehouse import Warehouse


def test_init_keeps_rows_on_another_default_filesystem(spark, tmp_path):
    settings = {"fs.defaultFS": "viewfs://store/", "fs.viewfs.mounttable.store.link./warehouse": f"file://{tmp_path}"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        warehouse = Warehouse(spark, "/warehouse/w")
        assert "dim_host" in warehouse.init()
        warehouse.overwrite("dim_host", spark.createDataFrame([(1, "a.b"), (2, None)], "host_key long, host string"))
        assert warehouse.init() == [] and warehouse.read("dim_host").count() == 2
        assert (tmp_path / "w" / "dim_host").is_dir()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_a_table_that_cannot_be_read_is_not_missing(spark):
    with pytest.raises(Exception, match="(?i)filesystem|scheme"):
        Warehouse(spark, "nosuchstore://a/b").exists("dim_host")
    with pytest.raises(Exception, match="(?i)filesystem|scheme"):
        status.read_status(spark, "nosuchstore://a/status")


def test_a_failed_copy_leaves_no_bronze_file(spark, tmp_path):
    source, bronze = tmp_path / "drop", tmp_path / "bronze"
    (source / "in").mkdir(parents=True)
    bronze.mkdir()
    (source / "in" / "good.txt").write_text("a.example\n")
    (source / "in" / "broken.txt").mkdir()  # can't be read as a file
    listing = spark.createDataFrame([("in/good.txt", 10), ("in/broken.txt", 10), ("in/gone.txt", 10)], "object_key string, size_bytes long")
    feed = Feed("ads", "v", "drop", "in", "bronze", "ads/v", "text", 1)
    run_ts = dt.datetime(2025, 4, 29, 6, 7, 8)
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    out = landing.land_feeds(listing, [feed], run_ts, {"drop": f"file://{source}", "bronze": f"file://{bronze}"}, warehouse)
    assert {r["file_source"]: r["is_success"] for r in out.collect()} == {"in/good.txt": True, "in/broken.txt": False, "in/gone.txt": False}
    assert [p.name for p in bronze.rglob("*") if p.is_file()] == ["good_20250429_060708.txt"]
    assert warehouse.read("ops_raw_load").count() == 3


def test_landed_files_reach_the_model(spark, tmp_path):
    """List a bucket, land its files, stage them and find their hosts in silver and the fact."""
    files = {"in/ads/a.txt": "||ad.example^\n# note\n", "in/ads/sub/b.txt": "||b.example^\n", "in/mal/m.json": '{"domain":"mal.example"}\n', "in/mal/.hidden": "x"}
    for key, text in files.items():
        (tmp_path / "drop" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "drop" / key).write_text(text)
    (tmp_path / "bronze").mkdir()
    rules = ((r"^\|\|", ""), (r"\^$", ""))
    feeds = [
        Feed("ads", "v", "drop", "in/ads", "bronze", "ads/v", "text", 2, "||", rules),
        Feed("malware", "w", "drop", "in/mal", "bronze", "malware/w", "json", 1, value_field="domain"),
        Feed("phishing", "none", "drop", "in/none", "bronze", "phishing/none", "text", 1),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    warehouse.init()
    roots = {"drop": f"file://{tmp_path}/drop", "bronze": f"file://{tmp_path}/bronze"}
    report = jobs.daily_run(feeds_frame(spark, feeds), warehouse, roots, dt.datetime(2025, 4, 29, 6), dt.date(2025, 4, 29))
    assert (report.landed, report.landing_failures, report.staged_feeds, report.staging_failures) == (3, 0, 2, 1)
    assert sorted(r["value"] for r in warehouse.read_silver().collect()) == ["ad.example", "b.example", "mal.example"]
    hosts = warehouse.read("fact_hosts").join(warehouse.read("dim_host"), "host_key")
    assert sorted(r["host"] for r in hosts.collect()) == ["ad.example", "b.example", "mal.example"]


def test_joined_files(spark, tmp_path, monkeypatch):
    """Appends are joined once; a run that stops before the end changes nothing."""
    wh = Warehouse(spark, str(tmp_path))
    wh.init()
    now = dt.datetime(2025, 1, 1, 6)
    for k in range(4):
        rows = spark.createDataFrame([(now, True, f"in/{k}", f"s/{k}"), (now, False, f"in/{k}", "s")], "ts timestamp, is_success boolean, file_source string, file_destination string")
        wh.append_with_keys("ops_raw_load", rows, "raw_load_key")
    before = sorted(map(tuple, wh.read("ops_raw_load").collect()))
    append = Warehouse.append

    def stop(self, name, df):
        raise KeyboardInterrupt(name)

    monkeypatch.setattr(Warehouse, "append", stop)
    with pytest.raises(KeyboardInterrupt, match="table_folders"):
        wh.join_files("ops_raw_load")
    monkeypatch.setattr(Warehouse, "append", append)
    assert sorted(map(tuple, wh.read("ops_raw_load").collect())) == before
    n_files, joined = wh.join_files("ops_raw_load")
    assert n_files > 4 and joined == 1
    assert wh.join_files("ops_raw_load") == (1, 1)
    assert sorted(map(tuple, wh.read("ops_raw_load").collect())) == before and wh.exists("ops_raw_load") and wh.init() == []
    wh.append_with_keys("ops_raw_load", rows, "raw_load_key")
    after = [r["raw_load_key"] for r in Warehouse(spark, str(tmp_path)).read("ops_raw_load").collect()]
    assert len(after) == len(set(after)) == len(before) + 2
    wh.join_files("ops_raw_load")
    assert wh.read("ops_raw_load").count() == len(after) and wh.read("ops_stage_load").count() == 0
