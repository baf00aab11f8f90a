"""Catalog queries of the modeling job, the calendar, the warehouse setup and star checks.

Queries that load tables run on a fresh warehouse holding copies of the lake's current
tables and return what the job left there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.feeds import load_feeds
from hostlake.operators.keys import assign_keys, current_max_key
from hostlake.operators.star import distinct_members, lookup_keys, new_members
from hostlake.plans import integrity, modeling, purge
from hostlake.plans.calendar import build_dim_date
from hostlake.plans.staging import stage_feeds, staged_rows
from hostlake.queries.common import AS_OF, RECENT_DAYS, open_lake, warehouse_from_lake
from hostlake.schemas import DECLARED_TABLES
from hostlake.session import fresh_folder
from hostlake.warehouse import Warehouse

#: Tables a model run reads and writes besides silver.
MODEL_TABLES = ("dim_host", "dim_category", "dim_vendor", "fact_hosts")
#: The date range reloaded by the ranged model run.
MODEL_RANGE = (dt.date(2025, 4, 19), dt.date(2025, 4, 25))


def stg_hosts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The whole silver history of the configured feeds, written as the staging table."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=())
    return modeling.load_stg_hosts(wh, lake.feeds(), silver=lake.silver_hosts())


STG_HOSTS_SQL = """
SELECT s.value, s.date, s.vendor, s.category FROM silver_hosts s
WHERE EXISTS (SELECT 1 FROM feeds f WHERE f.category = s.category AND f.vendor = s.vendor)
"""


def _load_dim(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=(name,))
    return modeling.load_dimension(wh, name, lake.silver_hosts())


def dim_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The category dimension after adding every unseen staged category."""
    return _load_dim(spark, lake_dir, "dim_category")


def dim_vendor(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The vendor dimension after adding every unseen staged vendor."""
    return _load_dim(spark, lake_dir, "dim_vendor")


def dim_host(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The host dimension after adding every unseen staged host value."""
    return _load_dim(spark, lake_dir, "dim_host")


def fact_hosts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The fact after reloading every staged date through the current dimensions."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=("dim_host", "dim_category", "dim_vendor", "fact_hosts"))
    modeling.load_fact_hosts(wh, lake.silver_hosts())
    return wh.read("fact_hosts")


FACT_HOSTS_SQL = """
SELECT f.* FROM fact_hosts f WHERE f.date NOT IN (SELECT date FROM silver_hosts)
UNION ALL
SELECT s.date, h.host_key, c.category_key, v.vendor_key
FROM silver_hosts s
LEFT JOIN dim_host h ON h.host = s.value
LEFT JOIN dim_category c ON c.category = s.category
LEFT JOIN dim_vendor v ON v.vendor_name = s.vendor
"""

_PRIOR_NATURAL_SQL = """
SELECT f.date, h.host, c.category, v.vendor_name AS vendor
FROM fact_hosts f
LEFT JOIN dim_host h ON h.host_key = f.host_key
LEFT JOIN dim_category c ON c.category_key = f.category_key
LEFT JOIN dim_vendor v ON v.vendor_key = f.vendor_key
"""


def obt_hosts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The flat reporting table after reloading every staged date from staging."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=("dim_host", "dim_category", "dim_vendor", "fact_hosts"), obt=True)
    modeling.load_obt_hosts(wh, lake.silver_hosts())
    return wh.read("obt_hosts")


OBT_HOSTS_SQL = f"""
SELECT * FROM ({_PRIOR_NATURAL_SQL}) p WHERE p.date NOT IN (SELECT date FROM silver_hosts)
UNION ALL
SELECT date, value AS host, category, vendor FROM silver_hosts
"""


def build_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The star schema rebuilt from silver; the fact is returned with natural values."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=MODEL_TABLES, obt=True)
    modeling.build_model(wh, lake.feeds(), silver=lake.silver_hosts())
    return modeling.natural_fact(wh)


_STG_SQL = """
SELECT s.* FROM silver_hosts s
WHERE EXISTS (SELECT 1 FROM feeds f WHERE f.category = s.category AND f.vendor = s.vendor)
"""

BUILD_MODEL_SQL = f"""
WITH stg AS ({_STG_SQL})
SELECT * FROM ({_PRIOR_NATURAL_SQL}) p WHERE p.date NOT IN (SELECT date FROM stg)
UNION ALL
SELECT date, value AS host, category, vendor FROM stg
"""


def restart_build_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A model run stopped part-way, inside the fact reload, then run again to the end."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=MODEL_TABLES, obt=True)
    modeling.build_model(wh, lake.feeds(), stop_after="dim_host", silver=lake.silver_hosts())
    # The stopped run had replaced the fact rows of the staged dates before the model
    # range when it stopped; the dates after are still the old ones.
    staging = wh.read("stg_hosts").where(F.col("date") < F.lit(MODEL_RANGE[0]))
    partial = lookup_keys(staging, wh.read("dim_host"), wh.read("dim_category"), wh.read("dim_vendor"))
    wh.replace_dates("fact_hosts", partial)
    modeling.build_model(wh, lake.feeds(), silver=lake.silver_hosts())
    return modeling.natural_fact(wh)


def incremental_model(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The flat table after a full model run, a staging run and an update by the dates that staging wrote."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=MODEL_TABLES, silver=True, obt=True)
    modeling.build_model(wh, lake.feeds())
    stage_feeds(lake.bronze_lines(), lake.feeds(), wh, AS_OF)
    changed = modeling.update_model(wh, lake.feeds())
    return wh.read("obt_hosts").withColumn("reloaded", F.col("date").isin(*changed))


def model_date_range(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The model reloaded for one range of silver dates only; other dates untouched."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=MODEL_TABLES, obt=True)
    modeling.build_model(wh, lake.feeds(), date_range=MODEL_RANGE, silver=lake.silver_hosts())
    return modeling.natural_fact(wh)


MODEL_DATE_RANGE_SQL = f"""
WITH stg AS (SELECT * FROM ({_STG_SQL}) s WHERE s.date BETWEEN DATE '2025-04-19' AND DATE '2025-04-25')
SELECT * FROM ({_PRIOR_NATURAL_SQL}) p WHERE p.date NOT IN (SELECT date FROM stg)
UNION ALL
SELECT date, value AS host, category, vendor FROM stg
"""


def dim_date(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The calendar dimension from 2015-01-01 to 2030-12-31, stored as a table after checking
    that every date of silver and of the fact finds its row."""
    lake = open_lake(spark, lake_dir)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    return build_dim_date(wh, must_cover=(lake.silver_hosts(), lake.fact_hosts()))


DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, dayname(d) AS day_name, monthname(d) AS month_name,
       dayofweek(d) IN (0, 6) AS is_weekend,
       (year(d) % 4 = 0 AND (year(d) % 100 <> 0 OR year(d) % 400 = 0)) AS is_leap_year
FROM range(DATE '2015-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
"""


def warehouse_init(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The seven declared tables created (kept when present): one row per stored column."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=("dim_vendor", "dim_category", "dim_host", "fact_hosts", "ops_raw_load", "ops_stage_load"))
    wh.init()
    rows = []
    for name in DECLARED_TABLES:
        for i, field in enumerate(wh.read(name).schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


WAREHOUSE_INIT_SQL = """
SELECT * FROM (VALUES
 ('dim_vendor', 1, 'vendor_key', 'bigint'), ('dim_vendor', 2, 'vendor_name', 'string'),
 ('dim_category', 1, 'category_key', 'bigint'), ('dim_category', 2, 'category', 'string'),
 ('obt_hosts', 1, 'date', 'date'), ('obt_hosts', 2, 'host', 'string'), ('obt_hosts', 3, 'category', 'string'),
 ('obt_hosts', 4, 'vendor', 'string'),
 ('dim_host', 1, 'host_key', 'bigint'), ('dim_host', 2, 'host', 'string'),
 ('fact_hosts', 1, 'date', 'date'), ('fact_hosts', 2, 'host_key', 'bigint'), ('fact_hosts', 3, 'category_key', 'bigint'),
 ('fact_hosts', 4, 'vendor_key', 'bigint'),
 ('ops_raw_load', 1, 'raw_load_key', 'bigint'), ('ops_raw_load', 2, 'ts', 'timestamp'), ('ops_raw_load', 3, 'is_success', 'boolean'),
 ('ops_raw_load', 4, 'file_source', 'string'), ('ops_raw_load', 5, 'file_destination', 'string'),
 ('ops_stage_load', 1, 'stage_load_key', 'bigint'), ('ops_stage_load', 2, 'ts', 'timestamp'),
 ('ops_stage_load', 3, 'is_success', 'boolean'), ('ops_stage_load', 4, 'param_str', 'string'),
 ('ops_stage_load', 5, 'error_message', 'string')
) t(table_name, position, column_name, data_type)
"""


def surrogate_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Keys for the hosts of the recent staging batch that the host dimension lacks."""
    lake = open_lake(spark, lake_dir)
    silver = lake.silver_hosts().where(F.col("date").between(F.lit(RECENT_DAYS[0]), F.lit(RECENT_DAYS[1])))
    dim = lake.dim_host()
    fresh = new_members(distinct_members(silver, "value", "host"), dim, "host")
    return assign_keys(fresh, ["host"], "host_key", current_max_key(dim, "host_key"))


def sink_overwrite_partitions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One feed's silver table after writing the current staging batch into it by date."""
    lake = open_lake(spark, lake_dir)
    feeds = [f for f in load_feeds(lake.feeds()) if (f.category, f.vendor) == ("ads_and_trackers", "alder")]
    wh = warehouse_from_lake(lake, tables=())
    target = lake.silver_hosts().where((F.col("category") == "ads_and_trackers") & (F.col("vendor") == "alder"))
    wh.import_table("silver", target)
    wh.write_silver(staged_rows(lake.bronze_lines(), feeds, AS_OF))
    path = wh.silver_feed_path("ads_and_trackers", "alder")
    return spark.read.schema("value string, date date").parquet(path).select("value", "date")


def fact_silver_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per fact date, natural rows whose count differs between the loaded fact and silver."""
    lake = open_lake(spark, lake_dir)
    return integrity.fact_silver_drift(
        lake.fact_hosts(), lake.dim_host(), lake.dim_category(), lake.dim_vendor(), lake.silver_hosts()
    )


FACT_SILVER_DRIFT_SQL = f"""
WITH f AS (SELECT date, host, category, vendor, count(*) AS n FROM ({_PRIOR_NATURAL_SQL}) p GROUP BY ALL),
s AS (SELECT date, value AS host, category, vendor, count(*) AS n FROM silver_hosts
      WHERE date IN (SELECT date FROM fact_hosts) GROUP BY ALL)
SELECT coalesce(f.date, s.date) AS date, coalesce(f.host, s.host) AS host, coalesce(f.category, s.category) AS category,
       coalesce(f.vendor, s.vendor) AS vendor, coalesce(f.n, 0) AS n_fact, coalesce(s.n, 0) AS n_silver
FROM f FULL JOIN s ON f.date IS NOT DISTINCT FROM s.date AND f.host IS NOT DISTINCT FROM s.host
  AND f.category IS NOT DISTINCT FROM s.category AND f.vendor IS NOT DISTINCT FROM s.vendor
WHERE coalesce(f.n, 0) <> coalesce(s.n, 0)
"""


def orphan_fact_keys(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per fact date, rows with null keys or keys missing from their dimension."""
    lake = open_lake(spark, lake_dir)
    return integrity.orphan_fact_keys(lake.fact_hosts(), lake.dim_host(), lake.dim_category(), lake.dim_vendor())


ORPHAN_FACT_KEYS_SQL = """
SELECT date, count(*) AS n_rows,
  count(*) FILTER (WHERE host_key IS NULL) AS n_null_host,
  count(*) FILTER (WHERE host_key IS NOT NULL AND host_key NOT IN (SELECT host_key FROM dim_host)) AS n_unknown_host,
  count(*) FILTER (WHERE category_key IS NULL) AS n_null_category,
  count(*) FILTER (WHERE category_key IS NOT NULL AND category_key NOT IN (SELECT category_key FROM dim_category)) AS n_unknown_category,
  count(*) FILTER (WHERE vendor_key IS NULL) AS n_null_vendor,
  count(*) FILTER (WHERE vendor_key IS NOT NULL AND vendor_key NOT IN (SELECT vendor_key FROM dim_vendor)) AS n_unknown_vendor
FROM fact_hosts GROUP BY date
"""


def dim_host_integrity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Host dimension rows that are the same host written differently."""
    return integrity.dim_host_integrity(open_lake(spark, lake_dir).dim_host())


DIM_HOST_INTEGRITY_SQL = r"""
WITH n AS (SELECT host_key, host, lower(regexp_replace(host, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS host_norm
           FROM dim_host WHERE host IS NOT NULL)
SELECT host_norm, count(*) AS n_rows, list_sort(list(host_key)) AS host_keys, list_sort(list(DISTINCT host)) AS hosts
FROM n GROUP BY host_norm HAVING count(*) >= 2
"""


#: The vendor whose licence has ended.
ENDED_VENDOR = "fjord"


def purge_vendor(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The host dimension of a lake from which everything that one vendor supplied is gone."""
    lake = open_lake(spark, lake_dir)
    wh = Warehouse(spark, fresh_folder(spark, "purged"))
    purge.purge_vendor(
        ENDED_VENDOR, load_feeds(lake.feeds()), lake.bronze_lines(), lake.silver_hosts(), lake.fact_hosts(),
        lake.dim_host(), lake.dim_category(), lake.dim_vendor(), wh, lake.ops_raw_load(), lake.ops_stage_load(),
    )
    return wh.read("dim_host")


PURGE_VENDOR_SQL = """
WITH used AS (
  SELECT h.host_key, s.vendor = 'fjord' AS mine FROM silver_hosts s JOIN dim_host h ON h.host = s.value
  UNION ALL
  SELECT f.host_key, coalesce(v.vendor_name = 'fjord', false) FROM fact_hosts f LEFT JOIN dim_vendor v USING (vendor_key))
SELECT host_key, host FROM dim_host
WHERE host_key NOT IN (SELECT host_key FROM used WHERE host_key IS NOT NULL GROUP BY host_key HAVING bool_and(mine))
"""
