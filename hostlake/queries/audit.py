"""Catalog queries over the audit tables and the feed configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlake.feeds import load_feeds, validate_feeds
from hostlake.plans import audit_reports as ar
from hostlake.queries.common import open_lake


def landing_audit_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Copies attempted, succeeded and failed per feed and landing day."""
    lake = open_lake(spark, lake_dir)
    return ar.landing_audit_summary(lake.ops_raw_load(), load_feeds(lake.feeds()))


LANDING_AUDIT_SUMMARY_SQL = """
WITH m AS (SELECT o.file_destination, f.category, f.vendor,
                  row_number() OVER (PARTITION BY o.file_destination ORDER BY length(f.sink_prefix) DESC) AS rk
           FROM (SELECT DISTINCT file_destination FROM ops_raw_load) o
           JOIN feeds f ON starts_with(o.file_destination, f.sink_prefix || '/'))
SELECT m.category, m.vendor, CAST(o.ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n_attempts,
       count(*) FILTER (WHERE o.is_success) AS n_success, count(*) FILTER (WHERE NOT o.is_success) AS n_failed,
       count(DISTINCT o.file_source) AS n_sources
FROM ops_raw_load o LEFT JOIN m ON m.file_destination = o.file_destination AND m.rk = 1
GROUP BY 1, 2, 3
"""


def failed_copies_unretried(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Source files whose most recent landing attempt failed."""
    return ar.failed_copies_unretried(open_lake(spark, lake_dir).ops_raw_load())


FAILED_COPIES_UNRETRIED_SQL = """
WITH g AS (SELECT file_source, max(ts) AS last_ts, count(*) FILTER (WHERE NOT is_success) AS n_failed,
                  max(ts) FILTER (WHERE is_success) AS last_success
           FROM ops_raw_load GROUP BY file_source)
SELECT file_source, last_ts AT TIME ZONE 'UTC' AS last_ts, n_failed, last_success AT TIME ZONE 'UTC' AS last_success
FROM g WHERE NOT EXISTS (SELECT 1 FROM ops_raw_load o WHERE o.file_source = g.file_source
                                   AND o.ts = g.last_ts AND o.is_success)
"""


def stage_audit_latest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The latest staging outcome of each distinct feed parameter set."""
    return ar.stage_audit_latest(open_lake(spark, lake_dir).ops_stage_load())


STAGE_AUDIT_LATEST_SQL = """
WITH g AS (SELECT param_str, count(*) AS n_runs, count(*) FILTER (WHERE NOT is_success) AS n_failed,
                  max(ts) AS last_ts, max(ts) FILTER (WHERE is_success) AS last_success_ts
           FROM ops_stage_load GROUP BY param_str),
l AS (SELECT o.param_str, bool_and(o.is_success) AS last_is_success, max(o.error_message) AS err
      FROM ops_stage_load o JOIN g ON o.param_str = g.param_str AND o.ts = g.last_ts GROUP BY o.param_str)
SELECT g.param_str, g.n_runs, g.n_failed, g.last_ts AT TIME ZONE 'UTC' AS last_ts, l.last_is_success,
       CASE WHEN l.last_is_success THEN '' ELSE l.err END AS last_error, g.last_success_ts AT TIME ZONE 'UTC' AS last_success_ts
FROM g JOIN l ON l.param_str = g.param_str
"""


def validate_feed_config(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every feed's configuration checked before a run: problem codes and a validity flag."""
    return validate_feeds(open_lake(spark, lake_dir).feeds())


def land_manifest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per feed, the vendor objects its landing would copy and those it skips, with the reason."""
    from hostlake.plans.landing import manifest

    lake = open_lake(spark, lake_dir)
    return manifest(lake.source_objects(), load_feeds(lake.feeds()))


LAND_MANIFEST_SQL = r"""
SELECT f.category, f.vendor, o.object_key, o.size_bytes,
       CASE WHEN ends_with(o.object_key, '/') THEN 'folder'
            WHEN o.size_bytes = 0 THEN 'empty'
            WHEN regexp_matches(regexp_extract(o.object_key, '[^/]*$'), '^[_.]') THEN 'hidden' END AS skip_reason
FROM source_objects o JOIN feeds f ON starts_with(o.object_key, f.source_prefix)
"""


def feed_freshness(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per feed, how many days ago it last landed a file, was staged and reached silver."""
    from hostlake.queries.common import AS_OF

    lake = open_lake(spark, lake_dir)
    return ar.feed_freshness(
        load_feeds(lake.feeds()), lake.bronze_lines(), lake.ops_stage_load(), lake.silver_hosts(), AS_OF
    )


FEED_FRESHNESS_SQL = r"""
WITH l AS (SELECT f.category, f.vendor,
                  max(CASE WHEN regexp_matches(regexp_extract(b.object_key, '([^/]*)/[^/]*$', 1), '^\d{4}-\d{2}-\d{2}$')
                           THEN try_strptime(regexp_extract(b.object_key, '([^/]*)/[^/]*$', 1), '%Y-%m-%d')::DATE END) AS last_landed
           FROM (SELECT DISTINCT object_key FROM bronze_lines) b
           JOIN feeds f ON starts_with(b.object_key, f.sink_prefix || '/') GROUP BY 1, 2),
s AS (SELECT regexp_extract(param_str, '(?:^| )source_prefix: (\S+)', 1) AS sink_prefix, max(ts) AS last_staged_ts
      FROM ops_stage_load WHERE is_success GROUP BY 1),
v AS (SELECT category, vendor, max(date) AS last_silver_date FROM silver_hosts GROUP BY 1, 2)
SELECT f.category, f.vendor, l.last_landed, s.last_staged_ts AT TIME ZONE 'UTC' AS last_staged_ts, v.last_silver_date,
       CAST(DATE '2025-04-29' - l.last_landed AS INTEGER) AS days_since_landed,
       CAST(DATE '2025-04-29' - CAST(s.last_staged_ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_since_staged,
       CAST(DATE '2025-04-29' - v.last_silver_date AS INTEGER) AS days_since_silver
FROM feeds f
LEFT JOIN l ON l.category = f.category AND l.vendor = f.vendor
LEFT JOIN s ON s.sink_prefix = f.sink_prefix
LEFT JOIN v ON v.category = f.category AND v.vendor = f.vendor
"""
