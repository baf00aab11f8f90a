"""Shared pieces of the query catalog: opening a lake folder and a fresh warehouse.

Each catalog query takes ``(spark, lake_dir)``: the folder holding the lake's current
tables. Queries that write (staging, modeling, landing) first copy the current tables into
a fresh warehouse under the session's shared scratch folder, run the job there, and return
what it left; the lake folder itself is never written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hostlake.lake import Lake
from hostlake.operators.star import resolve_fact
from hostlake.session import fresh_folder, use_utc
from hostlake.warehouse import Warehouse

#: The as-of day of the current staging run.
AS_OF = dt.date(2025, 4, 29)
#: The run stamp of the current landing run (UTC).
RUN_TS = dt.datetime(2025, 4, 30, 6, 7, 8)
#: The day of the daily blocklist and first-sighting reports.
REPORT_DAY = dt.date(2025, 4, 28)
#: Days kept in bronze.
BRONZE_DAYS = (dt.date(2025, 4, 9), dt.date(2025, 4, 29))
#: The batch of recent staging runs, after the host dimension was last loaded.
RECENT_DAYS = (dt.date(2025, 4, 21), dt.date(2025, 4, 28))


def open_lake(spark: SparkSession, lake_dir: str) -> Lake:
    use_utc(spark)
    return Lake(spark, lake_dir)


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def warehouse_from_lake(
    lake: Lake,
    tables: tuple[str, ...] = ("dim_host", "dim_category", "dim_vendor", "fact_hosts", "ops_raw_load", "ops_stage_load"),
    silver: bool = False,
    obt: bool = False,
) -> Warehouse:
    """A fresh warehouse holding copies of the lake's current tables.

    Tables not copied read as empty until a job writes them.
    ``silver`` copies the silver history into per-feed date-partitioned tables; ``obt``
    derives the prior flat table from the fact and the dimensions.
    """
    spark = lake.spark
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    for name in tables:
        wh.import_table(name, lake.table(name))
    if silver:
        wh.import_table("silver", lake.silver_hosts())
    if obt:
        wh.import_table(
            "obt_hosts",
            resolve_fact(wh.read("fact_hosts"), wh.read("dim_host"), wh.read("dim_category"), wh.read("dim_vendor")),
        )
    return wh
