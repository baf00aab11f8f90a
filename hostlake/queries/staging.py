"""Catalog queries of the staging job: the rows of a run, the run itself, reruns and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.feeds import LINE_FORMATS, load_feeds
from hostlake.plans import staging
from hostlake.plans.modeling import load_stg_hosts
from hostlake.queries.common import AS_OF, BRONZE_DAYS, day_range, open_lake, warehouse_from_lake
from hostlake.schemas import RECORD_FIELDS
from hostlake.session import fresh_folder
from hostlake.warehouse import Warehouse

#: The as-of day of the backfill run.
BACKFILL_AS_OF = dt.date(2025, 4, 15)
#: Days compared by the silver and bronze reconciliation.
RECONCILE_DAYS = (dt.date(2025, 4, 9), dt.date(2025, 4, 28))


def staged_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The rows the current staging run extracts from every feed's look-back window."""
    lake = open_lake(spark, lake_dir)
    return staging.staged_rows(lake.bronze_lines(), load_feeds(lake.feeds()), AS_OF)


def _run(spark: SparkSession, lake_dir: str, as_of: dt.date, first_only: bool = False):
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=("ops_stage_load",), silver=True)
    if first_only:
        # A first attempt that stopped after writing the feeds of the first categories.
        feeds = load_feeds(lake.feeds())
        first = {(f.category, f.vendor) for f in feeds[: len(feeds) // 2]}
        staging.stage_feeds(lake.bronze_lines(), lake.feeds(), wh, as_of, only=first)
    outcomes = staging.stage_feeds(lake.bronze_lines(), lake.feeds(), wh, as_of)
    return wh, outcomes


def stage_feeds(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The whole silver history after staging every feed's window for the current as-of day."""
    wh, _ = _run(spark, lake_dir, AS_OF)
    return wh.read_silver()


def rerun_staging(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver after a staging run stopped part-way and was run again for the same as-of day."""
    wh, _ = _run(spark, lake_dir, AS_OF, first_only=True)
    return wh.read_silver()


def backfill_stage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Silver after restaging an earlier as-of day given explicitly."""
    wh, _ = _run(spark, lake_dir, BACKFILL_AS_OF)
    return wh.read_silver()


def audit_stage_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The staging audit rows one run appends, one per feed."""
    lake = open_lake(spark, lake_dir)
    before = lake.ops_stage_load().agg(F.max("stage_load_key")).collect()[0][0] or 0
    wh, _ = _run(spark, lake_dir, AS_OF)
    return wh.read("ops_stage_load").where(F.col("stage_load_key") > F.lit(before))


def stage_row_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What the current staging run read, kept and wrote of each feed."""
    wh, _ = _run(spark, lake_dir, AS_OF)
    return wh.read("ops_stage_rows").drop("ts")


def stage_all_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The staging table after a run that keeps all that the vendors' records say, not only the host."""
    lake = open_lake(spark, lake_dir)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"), silver_extra=RECORD_FIELDS)
    staging.stage_feeds(lake.bronze_lines(), lake.feeds(), wh, AS_OF)
    return load_stg_hosts(wh, lake.feeds())


def trace_listings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every listed host with the vendor file and line behind it, to report a wrong one to its vendor."""
    lake = open_lake(spark, lake_dir)
    return staging.trace_listings(lake.bronze_lines(), load_feeds(lake.feeds()), day_range(*BRONZE_DAYS), lake.ops_raw_load())


def silver_bronze_reconcile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per feed and day, the rows silver holds against the rows restaging bronze would give."""
    lake = open_lake(spark, lake_dir)
    feeds = [f for f in load_feeds(lake.feeds()) if f.data_type in LINE_FORMATS]
    days = day_range(*RECONCILE_DAYS)
    bronze_n = (
        staging.staged_rows(lake.bronze_lines(), feeds, AS_OF, all_days=days)
        .groupBy("category", "vendor", "date")
        .agg(F.count(F.lit(1)).alias("n_bronze"))
    )
    keys = lake.spark.createDataFrame([(f.category, f.vendor) for f in feeds], "category string, vendor string")
    silver_n = (
        lake.silver_hosts()
        .where(F.col("date").between(F.lit(days[0]), F.lit(days[-1])))
        .join(F.broadcast(keys), ["category", "vendor"], "left_semi")
        .groupBy("category", "vendor", "date")
        .agg(F.count(F.lit(1)).alias("n_silver"))
    )
    out = bronze_n.join(silver_n, ["category", "vendor", "date"], "full")
    return out.select(
        "category",
        "vendor",
        "date",
        F.coalesce("n_bronze", F.lit(0)).alias("n_bronze"),
        F.coalesce("n_silver", F.lit(0)).alias("n_silver"),
    ).withColumn("diff", F.col("n_bronze") - F.col("n_silver"))


def stage_run_diff(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per feed and day, the hosts the current staging run adds, removes and keeps in silver."""
    lake = open_lake(spark, lake_dir)
    batch = staging.staged_rows(lake.bronze_lines(), load_feeds(lake.feeds()), AS_OF)
    return staging.restage_diff(batch, lake.silver_hosts())
