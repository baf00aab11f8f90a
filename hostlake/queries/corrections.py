"""Catalog queries that correct what earlier runs staged, through to the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.feeds import load_feeds
from hostlake.plans import corrections
from hostlake.plans.staging import stage_feeds
from hostlake.queries.common import BRONZE_DAYS, REPORT_DAY, day_range, open_lake, warehouse_from_lake
from hostlake.queries.model import _PRIOR_NATURAL_SQL, MODEL_TABLES

#: The feed that was staged as whole lines, and the one whose rules fit it.
WHOLE_LINES = ("ads_and_trackers", "gorse")
RULES_OF = ("ads_and_trackers", "alder")


def correct_feed_rule(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The flat table after a feed staged as whole lines got its rules and its history was cleaned."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=MODEL_TABLES, silver=True, obt=True)
    feeds = {(f.category, f.vendor): f for f in load_feeds(lake.feeds())}
    corrections.correct_feed_rule(wh, corrections.with_rules_of(feeds[WHOLE_LINES], feeds[RULES_OF]))
    corrections.rebuild_model(wh, lake.feeds())
    return wh.read("obt_hosts")


CORRECT_FEED_RULE_SQL = rf"""
WITH staged AS (
  SELECT s.*, s.category = 'ads_and_trackers' AND s.vendor = 'gorse' AS whole FROM silver_hosts s
  WHERE EXISTS (SELECT 1 FROM feeds f WHERE f.category = s.category AND f.vendor = s.vendor))
SELECT * FROM ({_PRIOR_NATURAL_SQL}) p WHERE p.date NOT IN (SELECT date FROM silver_hosts)
UNION ALL
SELECT date, CASE WHEN whole THEN regexp_replace(regexp_replace(value, '^\|\|', ''), '\^$', '') ELSE value END AS host, category, vendor
FROM staged WHERE NOT whole OR coalesce(starts_with(value, '||'), false)
"""


def undo_repeated_landings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The flat table after files that were landed twice on one day stopped counting twice."""
    lake = open_lake(spark, lake_dir)
    wh = warehouse_from_lake(lake, tables=MODEL_TABLES, silver=True, obt=True)
    days = day_range(BRONZE_DAYS[0], REPORT_DAY)
    all_bronze = lake.feeds().withColumn("days_to_load", F.lit(len(days)))
    stage_feeds(lake.bronze_lines(), all_bronze, wh, REPORT_DAY)
    corrections.undo_repeated_landings(wh, lake.bronze_lines(), lake.feeds(), days)
    corrections.rebuild_model(wh, lake.feeds())
    return wh.read("obt_hosts")
