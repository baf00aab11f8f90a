"""Catalog queries run as Structured Streaming jobs over the lake's tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlake.feeds import load_feeds
from hostlake.queries.common import open_lake
from hostlake.session import fresh_folder
from hostlake.streaming import jobs


def stream_audit_outcomes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Running counts of landing successes and failures per day, from the audit read as a stream."""
    lake = open_lake(spark, lake_dir)
    work = fresh_folder(spark, "stream-audit")
    return jobs.audit_outcome_counts(spark, lake.path("ops_raw_load"), f"{work}/out", f"{work}/checkpoint")


STREAM_AUDIT_OUTCOMES_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, is_success, count(*) AS n, count(DISTINCT file_source) AS n_sources
FROM ops_raw_load GROUP BY 1, 2
"""


def stream_daily_listing_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Landed lines per feed in one-day windows of the run stamp, from bronze read as a stream."""
    lake = open_lake(spark, lake_dir)
    work = fresh_folder(spark, "stream-listing")
    feeds = load_feeds(lake.feeds())
    return jobs.daily_listing_counts(spark, lake.path("bronze_lines"), feeds, f"{work}/out", f"{work}/checkpoint")


def stream_first_sighting(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each host's first listing day and its feeds that day, from silver read as a stream."""
    lake = open_lake(spark, lake_dir)
    work = fresh_folder(spark, "stream-sighting")
    return jobs.first_sightings(spark, lake.path("silver_hosts"), f"{work}/out", f"{work}/checkpoint")


STREAM_FIRST_SIGHTING_SQL = """
WITH f AS (SELECT value, min(date) AS first_date FROM silver_hosts WHERE value IS NOT NULL GROUP BY value)
SELECT f.value AS host, f.first_date, count(DISTINCT (s.category, s.vendor)) AS n_feeds
FROM f JOIN silver_hosts s ON s.value = f.value AND s.date = f.first_date
GROUP BY f.value, f.first_date
"""
