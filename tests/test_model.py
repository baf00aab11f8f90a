"""Modeling job, calendar, warehouse setup and star checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hostlake.lake import Lake
from hostlake.queries import model as q
from hostlake.queries.common import warehouse_from_lake
from tests.oracle import assert_same_bag, duck

CASES = [
    (q.stg_hosts, q.STG_HOSTS_SQL),
    (q.fact_hosts, q.FACT_HOSTS_SQL),
    (q.obt_hosts, q.OBT_HOSTS_SQL),
    (q.build_model, q.BUILD_MODEL_SQL),
    (q.restart_build_model, q.BUILD_MODEL_SQL),
    (q.model_date_range, q.MODEL_DATE_RANGE_SQL),
    (q.warehouse_init, q.WAREHOUSE_INIT_SQL),
    (q.fact_silver_drift, q.FACT_SILVER_DRIFT_SQL),
    (q.orphan_fact_keys, q.ORPHAN_FACT_KEYS_SQL),
    (q.dim_host_integrity, q.DIM_HOST_INTEGRITY_SQL),
    (q.purge_vendor, q.PURGE_VENDOR_SQL),
]


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_query_matches_sql(spark, request, lake, query, sql):
    path = request.getfixturevalue(lake)
    assert_same_bag(query(spark, path), duck(path), sql)


def test_dim_date_matches_sql(spark, lake_dir):
    df = q.dim_date(spark, lake_dir)
    assert df.count() == 5844
    assert df.where("is_weekend").count() == 1670
    assert_same_bag(df, duck(lake_dir), q.DIM_DATE_SQL)


def test_calendar_golden_rows(spark):
    from hostlake.plans.calendar import calendar

    cal = calendar(spark)
    got = {
        r["date"]: (r["day_of_week"], r["week_of_year"], r["quarter"], r["day_of_year"], r["day_name"], r["is_weekend"], r["is_leap_year"])
        for r in cal.where(F.col("date").isin(*[dt.date(2015, 1, 1), dt.date(2016, 1, 3), dt.date(2024, 2, 29), dt.date(2024, 12, 30), dt.date(2030, 12, 31)])).collect()
    }
    assert got[dt.date(2015, 1, 1)] == (5, 1, 1, 1, "Thursday", False, False)
    assert got[dt.date(2016, 1, 3)] == (1, 53, 1, 3, "Sunday", True, True)
    assert got[dt.date(2024, 2, 29)] == (5, 9, 1, 60, "Thursday", False, True)
    assert got[dt.date(2024, 12, 30)] == (2, 1, 4, 365, "Monday", False, True)
    assert got[dt.date(2030, 12, 31)] == (3, 1, 4, 365, "Tuesday", False, False)
    century = calendar(spark, dt.date(2000, 2, 29), dt.date(2100, 3, 1)).where(
        F.col("date").isin(dt.date(2000, 2, 29), dt.date(2100, 3, 1))
    )
    assert {r["year"]: r["is_leap_year"] for r in century.collect()} == {2000: True, 2100: False}


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name,stg_col,nat_col,key_col",
    [("dim_category", "category", "category", "category_key"), ("dim_vendor", "vendor", "vendor_name", "vendor_key"), ("dim_host", "value", "host", "host_key")],
)
def test_dimension_load_is_insert_only(spark, request, lake, name, stg_col, nat_col, key_col):
    path = request.getfixturevalue(lake)
    lk = Lake(spark, path)
    before = sorted(lk.table(name).collect(), key=str)
    after = getattr(q, name)(spark, path)
    rows = after.collect()
    keys = [r[key_col] for r in rows]
    assert len(keys) == len(set(keys))
    old = [r for r in rows if r in set(before)]
    assert sorted(old, key=str) == before
    new = {r[nat_col] for r in rows if r not in set(before)}
    staged = {r[0] for r in lk.silver_hosts().select(stg_col).where(F.col(stg_col).isNotNull()).distinct().collect()}
    existing = {r[nat_col] for r in before}
    assert new == staged - existing
    assert len(rows) == len(before) + len(new)


def test_surrogate_keys_do_not_depend_on_partitioning(spark, lake_dir):
    from hostlake.operators.keys import assign_keys

    lk = Lake(spark, lake_dir)
    members = lk.silver_hosts().select(F.col("value").alias("host")).where("host IS NOT NULL").distinct()
    a = {r["host"]: r["host_key"] for r in assign_keys(members, ["host"], "host_key", 100).collect()}
    b = {r["host"]: r["host_key"] for r in assign_keys(members.repartition(13), ["host"], "host_key", 100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 101 + len(a)))


def test_surrogate_keys_query(spark, lake_dir):
    lk = Lake(spark, lake_dir)
    out = q.surrogate_keys(spark, lake_dir).collect()
    used = {r["host_key"] for r in lk.dim_host().collect()}
    keys = [r["host_key"] for r in out]
    assert len(keys) == len(set(keys)) and not (set(keys) & used)
    con = duck(lake_dir)
    want = {
        r[0]
        for r in con.execute(
            "SELECT DISTINCT value FROM silver_hosts WHERE value IS NOT NULL AND date BETWEEN DATE '2025-04-21' AND DATE '2025-04-28' "
            "AND value NOT IN (SELECT host FROM dim_host WHERE host IS NOT NULL)"
        ).fetchall()
    }
    assert {r["host"] for r in out} == want


def test_sink_overwrite_partitions(spark, lake_dir):
    from hostlake.feeds import load_feeds
    from hostlake.plans.staging import staged_rows
    from hostlake.queries.common import AS_OF

    lk = Lake(spark, lake_dir)
    out = q.sink_overwrite_partitions(spark, lake_dir)
    feeds = [f for f in load_feeds(lk.feeds()) if (f.category, f.vendor) == ("ads_and_trackers", "alder")]
    batch = staged_rows(lk.bronze_lines(), feeds, AS_OF).select("value", "date")
    batch_dates = {r[0] for r in batch.select("date").distinct().collect()}
    target = lk.silver_hosts().where("category = 'ads_and_trackers' AND vendor = 'alder'").select("value", "date")
    want = sorted(tuple(r) for r in batch.collect()) + sorted(
        tuple(r) for r in target.collect() if r["date"] not in batch_dates
    )
    assert sorted(tuple(r) for r in out.collect()) == sorted(want)


def test_warehouse_init_keeps_rows_and_resets_on_request(spark, lake_dir):
    lk = Lake(spark, lake_dir)
    wh = warehouse_from_lake(lk, tables=("dim_vendor",))
    n = lk.dim_vendor().count()
    created = wh.init()
    assert sorted(created) == sorted(["dim_category", "obt_hosts", "dim_host", "fact_hosts", "ops_raw_load", "ops_stage_load"])
    assert wh.read("dim_vendor").count() == n
    assert wh.init() == []
    reset = wh.init(reset=True)
    assert sorted(reset) == sorted(["dim_vendor", "dim_category", "obt_hosts", "dim_host", "fact_hosts", "ops_raw_load", "ops_stage_load"])
    assert all(wh.read(t).count() == 0 for t in reset)


def test_calendar_refuses_uncovered_dates(spark):
    from hostlake.plans.calendar import build_dim_date
    from hostlake.session import fresh_folder
    from hostlake.warehouse import Warehouse

    wh = Warehouse(spark, fresh_folder(spark, "cal-test"))
    late = spark.createDataFrame([(dt.date(2031, 1, 1),)], "date date")
    with pytest.raises(ValueError):
        build_dim_date(wh, must_cover=(late,))
    assert not wh.exists("dim_date")


def test_a_purge_removes_one_vendor_everywhere_and_only_once(spark, lake_dir):
    from hostlake.feeds import load_feeds
    from hostlake.plans.purge import purge_vendor
    from hostlake.session import fresh_folder
    from hostlake.warehouse import Warehouse

    lk = Lake(spark, lake_dir)
    feeds = load_feeds(lk.feeds())
    folders = tuple(f.sink_prefix + "/" for f in feeds if f.vendor == "fjord")
    dims = ("dim_host", "dim_category", "dim_vendor")
    once, twice = (Warehouse(spark, fresh_folder(spark, "purge-test")) for _ in range(2))
    purge_vendor("fjord", feeds, lk.bronze_lines(), lk.silver_hosts(), lk.fact_hosts(), *map(lk.table, dims), once, lk.ops_raw_load(), lk.ops_stage_load())
    lines = spark.read.parquet(once.path("bronze_lines"))
    purge_vendor("fjord", feeds, lines, once.read_silver(), once.read("fact_hosts"), *map(once.read, dims), twice, *map(once.read, ("ops_raw_load", "ops_stage_load")))
    landed = sum(not r["file_destination"].startswith(folders) for r in lk.ops_raw_load().collect())
    staged = sum("/fjord " not in r["param_str"] for r in lk.ops_stage_load().collect())
    keys = [r["object_key"] for r in lk.bronze_lines().collect()]
    fjord = [r["vendor_key"] for r in lk.dim_vendor().where("vendor_name = 'fjord'").collect()]
    others = [tuple(r) for r in lk.fact_hosts().select("date", "host_key", "category_key", "vendor_key").collect() if r["vendor_key"] not in fjord]
    for wh in (once, twice):
        assert spark.read.parquet(wh.path("bronze_lines")).count() == sum(not k.startswith(folders) for k in keys) < len(keys)
        assert wh.read("ops_raw_load").count() == landed < lk.ops_raw_load().count()
        assert wh.read("ops_stage_load").count() == staged < lk.ops_stage_load().count()
        assert wh.read_silver().count() == lk.silver_hosts().where("vendor <> 'fjord'").count()
        assert sorted(map(repr, others)) == sorted(repr(tuple(r)) for r in wh.read("fact_hosts").collect())
        assert wh.read("obt_hosts").where("vendor = 'fjord'").isEmpty() and wh.read("obt_hosts").count() == len(others)
    assert sorted(map(tuple, once.read("dim_host").collect())) == sorted(map(tuple, twice.read("dim_host").collect()))
