"""Catalog queries over bronze: cleaning rules, scans, file inventory and landing-day checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlake.feeds import load_feeds
from hostlake.functions.cleaning import (
    ADBLOCK_PREFIX,
    ADBLOCK_RULES,
    HOSTS_LOOPBACK_PREFIX,
    HOSTS_LOOPBACK_RULES,
    HOSTS_ZERO_PREFIX,
    HOSTS_ZERO_RULES,
)
from hostlake.plans import bronze_reports as br
from hostlake.queries.common import AS_OF, BRONZE_DAYS, open_lake
from hostlake.session import fresh_folder
from hostlake.sources import xml


def clean_adblock(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Adblock rule lines to hosts: lines starting with '||', without it and one final caret."""
    lines = open_lake(spark, lake_dir).bronze_lines()
    return br.clean_with_rules(lines, ADBLOCK_PREFIX, ADBLOCK_RULES)


CLEAN_ADBLOCK_SQL = r"""
SELECT DISTINCT object_key, line_no, regexp_replace(regexp_replace(line, '^\|\|', ''), '\^$', '') AS value
FROM bronze_lines WHERE starts_with(line, '||')
"""


def clean_hosts_zero(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hosts-file lines pointing at 0.0.0.0 to hosts."""
    lines = open_lake(spark, lake_dir).bronze_lines()
    return br.clean_with_rules(lines, HOSTS_ZERO_PREFIX, HOSTS_ZERO_RULES)


CLEAN_HOSTS_ZERO_SQL = r"""
SELECT DISTINCT object_key, line_no, regexp_replace(line, '^0\.0\.0\.0[ \t\n\x0B\f\r]+', '') AS value
FROM bronze_lines WHERE starts_with(line, '0.0.0.0')
"""


def clean_hosts_loopback(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hosts-file lines pointing at 127.0.0.1 to hosts."""
    lines = open_lake(spark, lake_dir).bronze_lines()
    return br.clean_with_rules(lines, HOSTS_LOOPBACK_PREFIX, HOSTS_LOOPBACK_RULES)


CLEAN_HOSTS_LOOPBACK_SQL = r"""
SELECT DISTINCT object_key, line_no, regexp_replace(line, '^127\.0\.0\.1[ \t\n\x0B\f\r]+', '') AS value
FROM bronze_lines WHERE starts_with(line, '127.0.0.1')
"""

_TEXT_FEED_LINES_SQL = r"""
WITH f AS (SELECT * FROM feeds WHERE data_type = 'text'),
l AS (SELECT DISTINCT object_key, line_no, line FROM bronze_lines WHERE ends_with(object_key, '.txt')),
m AS (SELECT f.category, f.vendor, f.starts_with, f.clean_rules, l.*
      FROM l JOIN f ON starts_with(l.object_key, f.sink_prefix || '/')),
c AS (SELECT *,
        CASE WHEN len(coalesce(clean_rules, [])) >= 2
             THEN regexp_replace(regexp_replace(line, clean_rules[1].pattern, clean_rules[1].replacement, 'g'),
                                 clean_rules[2].pattern, clean_rules[2].replacement, 'g')
             WHEN len(coalesce(clean_rules, [])) = 1
             THEN regexp_replace(line, clean_rules[1].pattern, clean_rules[1].replacement, 'g')
             ELSE line END AS value
      FROM m)
"""


def clean_expression(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each text feed's replacement rules applied to every line of its files, without the prefix filter."""
    lake = open_lake(spark, lake_dir)
    return br.clean_expression(lake.bronze_lines(), load_feeds(lake.feeds()))


CLEAN_EXPRESSION_SQL = _TEXT_FEED_LINES_SQL + """
SELECT category, vendor, object_key, line_no, value FROM c
"""


def dropped_lines_quarantine(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Text-feed lines that staging drops or cleans to nothing, stored in a quarantine table by landing day."""
    lake = open_lake(spark, lake_dir)
    dropped = br.dropped_lines(lake.bronze_lines(), load_feeds(lake.feeds()))
    path = fresh_folder(spark, "quarantine")
    br.write_quarantine(dropped, path)
    return spark.read.parquet(path).select("category", "vendor", "object_key", "line_no", "line", "reason")


DROPPED_LINES_QUARANTINE_SQL = _TEXT_FEED_LINES_SQL + """
SELECT category, vendor, object_key, line_no, line,
       CASE WHEN starts_with IS NOT NULL AND NOT starts_with(line, starts_with) THEN 'no_prefix'
            ELSE 'empty_value' END AS reason
FROM c
WHERE (starts_with IS NOT NULL AND NOT starts_with(line, starts_with)) OR value = ''
"""


def duplicate_lines_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Lines repeating inside one bronze file, with how many times."""
    return br.duplicate_lines_report(open_lake(spark, lake_dir).bronze_lines())


DUPLICATE_LINES_REPORT_SQL = """
SELECT object_key, line, count(DISTINCT line_no) AS n_times FROM bronze_lines
GROUP BY object_key, line HAVING count(DISTINCT line_no) >= 2
"""


def bronze_file_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every landed bronze file: feed, landing day, run stamp, line counts and longest line."""
    lake = open_lake(spark, lake_dir)
    return br.bronze_file_inventory(lake.bronze_lines(), load_feeds(lake.feeds()))


_KEY_PARTS_SQL = r"""
CASE WHEN regexp_matches(regexp_extract(object_key, '([^/]*)/[^/]*$', 1), '^\d{4}-\d{2}-\d{2}$')
     THEN try_strptime(regexp_extract(object_key, '([^/]*)/[^/]*$', 1), '%Y-%m-%d')::DATE END AS folder_date,
CASE WHEN regexp_extract(regexp_replace(regexp_extract(object_key, '[^/]*$'), '\.[^.]*$', ''), '^.*_(\d{8}_\d{6})', 1) <> ''
     THEN try_strptime(regexp_extract(regexp_replace(regexp_extract(object_key, '[^/]*$'), '\.[^.]*$', ''),
                                      '^.*_(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S') END AS stamp
"""

BRONZE_FILE_INVENTORY_SQL = f"""
WITH l AS (SELECT DISTINCT object_key, line_no, line FROM bronze_lines),
k AS (SELECT object_key, count(*) AS n_lines,
             count(*) FILTER (WHERE regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]*$')) AS n_blank,
             CAST(max(length(line)) AS INTEGER) AS max_chars
      FROM l GROUP BY object_key),
m AS (SELECT k.object_key, f.category, f.vendor,
             row_number() OVER (PARTITION BY k.object_key ORDER BY length(f.sink_prefix) DESC) AS rk
      FROM k JOIN feeds f ON starts_with(k.object_key, f.sink_prefix || '/'))
SELECT k.object_key, m.category, m.vendor, k.folder_date AS date, k.stamp, k.n_lines, k.n_blank, k.max_chars
FROM (SELECT *, {_KEY_PARTS_SQL} FROM k) k LEFT JOIN m ON m.object_key = k.object_key AND m.rk = 1
"""


def missing_landing_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Feed-days of the bronze retention period on which nothing was landed for a feed."""
    lake = open_lake(spark, lake_dir)
    return br.missing_landing_days(lake.bronze_lines(), load_feeds(lake.feeds()), *BRONZE_DAYS)


MISSING_LANDING_DAYS_SQL = """
SELECT f.category, f.vendor, CAST(d AS DATE) AS date
FROM feeds f, range(DATE '2025-04-09', DATE '2025-04-30', INTERVAL 1 DAY) t(d)
WHERE NOT EXISTS (SELECT 1 FROM bronze_lines b
                  WHERE starts_with(b.object_key, f.sink_prefix || '/' || strftime(d, '%Y-%m-%d') || '/'))
"""


def double_landed_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Feed-days landed by more than one run."""
    lake = open_lake(spark, lake_dir)
    return br.double_landed_days(lake.bronze_lines(), load_feeds(lake.feeds()))


DOUBLE_LANDED_DAYS_SQL = r"""
WITH k AS (SELECT DISTINCT object_key FROM bronze_lines),
p AS (SELECT object_key, regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 1) AS prefix,
             regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 2) AS day,
             regexp_extract(regexp_replace(regexp_extract(object_key, '[^/]*$'), '\.[^.]*$', ''), '^.*_(\d{8}_\d{6})', 1) AS stamp
      FROM k WHERE regexp_matches(object_key, '^(.*)/([^/]*)/([^/]+)$')),
d AS (SELECT p.*, try_strptime(day, '%Y-%m-%d')::DATE AS date FROM p WHERE regexp_matches(day, '^\d{4}-\d{2}-\d{2}$'))
SELECT f.category, f.vendor, d.date, count(DISTINCT nullif(d.stamp, '')) AS n_stamps,
       count(DISTINCT d.object_key) AS n_files
FROM d JOIN feeds f ON f.sink_prefix = d.prefix
WHERE d.date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT nullif(d.stamp, '')) >= 2
"""


def late_landed_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bronze files whose run stamp falls on a different day than their folder."""
    return br.late_landed_files(open_lake(spark, lake_dir).bronze_lines())


LATE_LANDED_FILES_SQL = f"""
WITH k AS (SELECT DISTINCT object_key FROM bronze_lines),
p AS (SELECT object_key, {_KEY_PARTS_SQL} FROM k)
SELECT object_key, folder_date, stamp, CAST(CAST(stamp AS DATE) - folder_date AS INTEGER) AS days_late
FROM p WHERE folder_date IS NOT NULL AND stamp IS NOT NULL AND CAST(stamp AS DATE) <> folder_date
"""


def date_from_path(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each bronze file's landing day from the name of its parent folder."""
    lake = open_lake(spark, lake_dir)
    keys = lake.bronze_lines().select("object_key").unionByName(
        lake.ops_raw_load().selectExpr("file_destination AS object_key")
    )
    return br.date_from_path(keys)


DATE_FROM_PATH_SQL = f"""
WITH k AS (SELECT object_key FROM bronze_lines UNION SELECT file_destination FROM ops_raw_load)
SELECT object_key, folder_date AS date FROM (SELECT object_key, {_KEY_PARTS_SQL} FROM k)
"""


def scan_csv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Vendor CSV files read as header-less records with positional columns."""
    return br.scan_csv(open_lake(spark, lake_dir).bronze_lines())


def scan_json(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Vendor JSON-lines files read with the declared schema; corrupt lines flagged and quarantined."""
    records = br.scan_json(open_lake(spark, lake_dir).bronze_lines())
    path = fresh_folder(spark, "json-quarantine")
    records.where("is_corrupt").select("object_key", "line_no", "line").write.mode("overwrite").parquet(path)
    return records.drop("line")


def scan_xml(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Host records of vendor XML files; broken ones flagged and quarantined."""
    records = xml.scan_xml(open_lake(spark, lake_dir).bronze_lines())
    path = fresh_folder(spark, "xml-quarantine")
    records.where("is_corrupt").select("object_key", "record_no", "text").write.mode("overwrite").parquet(path)
    return records.drop("text")


def clean_rule_effects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many lines each cleaning rule of each text feed changes or empties."""
    lake = open_lake(spark, lake_dir)
    return br.clean_rule_effects(lake.bronze_lines(), load_feeds(lake.feeds()))


def scan_last_n_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The bronze files each feed's staging reads for the current as-of day."""
    lake = open_lake(spark, lake_dir)
    return br.scan_last_n_days(lake.bronze_lines(), load_feeds(lake.feeds()), AS_OF)


SCAN_LAST_N_DAYS_SQL = r"""
WITH k AS (SELECT DISTINCT object_key FROM bronze_lines),
f AS (SELECT *, CASE data_type WHEN 'text' THEN '.txt' WHEN 'csv' THEN '.csv' WHEN 'json' THEN '.json' END AS ext
      FROM feeds),
w AS (SELECT f.*, CAST(DATE '2025-04-29' - CAST(i AS INTEGER) AS DATE) AS date
      FROM f, range(0, 400) t(i) WHERE i < f.days_to_load AND f.ext IS NOT NULL)
SELECT w.category, w.vendor, k.object_key, w.date
FROM k JOIN w ON starts_with(k.object_key, w.sink_prefix || '/' || strftime(w.date, '%Y-%m-%d') || '/')
WHERE NOT contains(substr(k.object_key, length(w.sink_prefix) + 13), '/')
  AND NOT regexp_matches(substr(k.object_key, length(w.sink_prefix) + 13), '^[_.]')
  AND ends_with(k.object_key, w.ext)
"""


def sample_lines_per_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A reproducible one-percent sample of bronze lines for manual review."""
    return br.sample_lines(open_lake(spark, lake_dir).bronze_lines(), fraction=0.01, seed=42)


def host_threat_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """First sighting, threats and latest confidence of each host, united from CSV and JSON feeds."""
    return br.host_threat_profile(open_lake(spark, lake_dir).bronze_lines())


