"""Catalog queries: reports over the silver history, with reference SQL where the result is exact.

The SQL constants state each result in plain SQL over the lake's tables (DuckDB dialect);
the tests compare the Spark plans with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.plans import reports
from hostlake.plans.calendar import calendar
from hostlake.queries.common import REPORT_DAY, open_lake


def hosts_per_vendor_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Entries and distinct hosts each vendor listed, per category and day."""
    return reports.hosts_per_vendor_day(open_lake(spark, lake_dir).silver_hosts())


HOSTS_PER_VENDOR_DAY_SQL = """
SELECT date, category, vendor, count(*) AS n_rows, count(DISTINCT value) AS n_hosts
FROM silver_hosts GROUP BY date, category, vendor
"""


def vendor_overlap_daily(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per day and vendor pair: hosts each lists, hosts both list, Jaccard similarity."""
    return reports.vendor_overlap_daily(open_lake(spark, lake_dir).silver_hosts())


VENDOR_OVERLAP_DAILY_SQL = """
WITH s AS (SELECT DISTINCT date, vendor, value FROM silver_hosts WHERE value IS NOT NULL),
n AS (SELECT date, vendor, count(*) AS n FROM s GROUP BY date, vendor),
both_ AS (SELECT a.date, a.vendor AS vendor_a, b.vendor AS vendor_b, count(*) AS n_both
          FROM s a JOIN s b ON a.date = b.date AND a.value = b.value AND a.vendor < b.vendor
          GROUP BY 1, 2, 3)
SELECT a.date, a.vendor AS vendor_a, b.vendor AS vendor_b, a.n AS n_a, b.n AS n_b,
       coalesce(x.n_both, 0) AS n_both,
       coalesce(x.n_both, 0) / (a.n + b.n - coalesce(x.n_both, 0)) AS jaccard
FROM n a JOIN n b ON a.date = b.date AND a.vendor < b.vendor
LEFT JOIN both_ x ON x.date = a.date AND x.vendor_a = a.vendor AND x.vendor_b = b.vendor
"""


def host_first_last_seen(spark: SparkSession, lake_dir: str) -> DataFrame:
    """When each feed first and last listed each host, and on how many days."""
    return reports.host_first_last_seen(open_lake(spark, lake_dir).silver_hosts())


HOST_FIRST_LAST_SEEN_SQL = """
SELECT value AS host, category, vendor, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_days
FROM silver_hosts WHERE value IS NOT NULL GROUP BY value, category, vendor
"""


def host_churn_daily(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per feed and day: hosts added, removed and kept against the feed's previous day."""
    return reports.host_churn_daily(open_lake(spark, lake_dir).silver_hosts())


HOST_CHURN_DAILY_SQL = """
WITH d AS (SELECT DISTINCT category, vendor, date FROM silver_hosts),
p AS (SELECT category, vendor, date,
             lag(date) OVER (PARTITION BY category, vendor ORDER BY date) AS prev_date FROM d),
s AS (SELECT DISTINCT category, vendor, date, value FROM silver_hosts WHERE value IS NOT NULL)
SELECT p.category, p.vendor, p.date, p.prev_date,
  (SELECT count(*) FROM s c WHERE c.category = p.category AND c.vendor = p.vendor AND c.date = p.date
     AND NOT EXISTS (SELECT 1 FROM s o WHERE o.category = p.category AND o.vendor = p.vendor
                     AND o.date = p.prev_date AND o.value = c.value)) AS n_added,
  (SELECT count(*) FROM s o WHERE o.category = p.category AND o.vendor = p.vendor AND o.date = p.prev_date
     AND NOT EXISTS (SELECT 1 FROM s c WHERE c.category = p.category AND c.vendor = p.vendor
                     AND c.date = p.date AND c.value = o.value)) AS n_removed,
  (SELECT count(*) FROM s c WHERE c.category = p.category AND c.vendor = p.vendor AND c.date = p.date
     AND EXISTS (SELECT 1 FROM s o WHERE o.category = p.category AND o.vendor = p.vendor
                 AND o.date = p.prev_date AND o.value = c.value)) AS n_kept
FROM p WHERE p.prev_date IS NOT NULL
"""


def new_hosts_on_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hosts listed for the first time anywhere on the report day, with how many feeds listed them."""
    return reports.new_hosts_on_day(open_lake(spark, lake_dir).silver_hosts(), REPORT_DAY)


NEW_HOSTS_ON_DAY_SQL = """
SELECT value AS host, count(DISTINCT (category, vendor)) AS n_feeds
FROM silver_hosts s
WHERE date = DATE '2025-04-28' AND value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_hosts e WHERE e.value = s.value AND e.date < DATE '2025-04-28')
GROUP BY value
"""


def consensus_hosts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hosts that at least three different vendors list on the same day."""
    return reports.consensus_hosts(open_lake(spark, lake_dir).silver_hosts(), k=3)


CONSENSUS_HOSTS_SQL = """
SELECT date, value AS host, count(DISTINCT vendor) AS n_vendors
FROM silver_hosts WHERE value IS NOT NULL GROUP BY date, value HAVING count(DISTINCT vendor) >= 3
"""


def listing_intervals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every maximal run of consecutive days on which a feed listed a host."""
    return reports.listing_intervals(open_lake(spark, lake_dir).silver_hosts())


LISTING_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT value AS host, category, vendor, date FROM silver_hosts WHERE value IS NOT NULL),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY host, category, vendor ORDER BY date) AS INTEGER) AS grp FROM d)
SELECT host, category, vendor, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days
FROM g GROUP BY host, category, vendor, grp
"""


def host_longest_streak(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per host, its longest run of consecutive days listed by at least one feed."""
    return reports.host_longest_streak(open_lake(spark, lake_dir).silver_hosts())


HOST_LONGEST_STREAK_SQL = """
WITH d AS (SELECT DISTINCT value AS host, date FROM silver_hosts WHERE value IS NOT NULL),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY host ORDER BY date) AS INTEGER) AS grp FROM d),
r AS (SELECT host, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days FROM g GROUP BY host, grp),
k AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY n_days DESC, start_date) AS rk FROM r)
SELECT host, start_date, end_date, n_days FROM k WHERE rk = 1
"""

_PARENT_SQL = """
CASE WHEN len(string_split(value, '.')) >= 3
       AND array_to_string(string_split(value, '.')[-2:], '.') IN ('example.com', 'example.net', 'example.org')
     THEN array_to_string(string_split(value, '.')[-3:], '.')
     WHEN len(string_split(value, '.')) >= 3
       AND array_to_string(string_split(value, '.')[-2:], '.') NOT IN ('example.com', 'example.net', 'example.org')
     THEN array_to_string(string_split(value, '.')[-2:], '.')
     ELSE value END
"""


def parent_domain_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Listed hosts rolled up to their parent domain, per category."""
    return reports.parent_domain_rollup(open_lake(spark, lake_dir).silver_hosts())


PARENT_DOMAIN_ROLLUP_SQL = f"""
SELECT category, {_PARENT_SQL} AS parent, count(DISTINCT value) AS n_hosts, count(*) AS n_rows
FROM silver_hosts WHERE value IS NOT NULL GROUP BY 1, 2
"""


def top_parent_domains(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten parent domains with the most distinct listed hosts in each category."""
    return reports.top_parent_domains(open_lake(spark, lake_dir).silver_hosts(), top=10)


TOP_PARENT_DOMAINS_SQL = f"""
WITH r AS (SELECT category, {_PARENT_SQL} AS parent, count(DISTINCT value) AS n_hosts
           FROM silver_hosts WHERE value IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY n_hosts DESC, parent) AS INTEGER) AS rank FROM r)
SELECT category, rank, parent, n_hosts FROM k WHERE rank <= 10
"""


def category_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hosts that feeds place in more than one category."""
    return reports.category_conflicts(open_lake(spark, lake_dir).silver_hosts())


CATEGORY_CONFLICTS_SQL = """
SELECT value AS host, list_sort(list(DISTINCT category)) AS categories,
       CAST(count(DISTINCT category) AS INTEGER) AS n_categories
FROM silver_hosts WHERE value IS NOT NULL GROUP BY value HAVING count(DISTINCT category) >= 2
"""


def vendor_exclusive_hosts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hosts only one vendor has ever listed, with that vendor and its listing days."""
    return reports.vendor_exclusive_hosts(open_lake(spark, lake_dir).silver_hosts())


VENDOR_EXCLUSIVE_HOSTS_SQL = """
SELECT value AS host, min(vendor) AS vendor, count(DISTINCT date) AS n_days
FROM silver_hosts WHERE value IS NOT NULL GROUP BY value HAVING count(DISTINCT vendor) = 1
"""


def consolidated_blocklist(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The report day's merged blocklist per category, also published as one sorted text file per category."""
    from hostlake.session import fresh_folder

    lake = open_lake(spark, lake_dir)
    lists = reports.consolidated_blocklist(lake.silver_hosts(), REPORT_DAY)
    reports.write_blocklists(lists, fresh_folder(spark, "blocklists"))
    return lists


CONSOLIDATED_BLOCKLIST_SQL = """
SELECT category, value AS host, count(DISTINCT vendor) AS n_vendors
FROM silver_hosts WHERE date = DATE '2025-04-28' AND value IS NOT NULL AND value <> ''
GROUP BY category, value
"""


def invalid_host_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Staged values that are not well-formed ASCII host names."""
    return reports.invalid_host_values(open_lake(spark, lake_dir).silver_hosts())


INVALID_HOST_VALUES_SQL = """
SELECT value, count(*) AS n_rows FROM silver_hosts
WHERE value IS NOT NULL
  AND NOT (length(value) BETWEEN 1 AND 253
           AND regexp_full_match(value, '[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?(\\.[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?)*'))
GROUP BY value
"""


def subdomain_tree_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct listed hosts under every domain suffix."""
    return reports.subdomain_tree_counts(open_lake(spark, lake_dir).silver_hosts())


SUBDOMAIN_TREE_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT value FROM silver_hosts WHERE value IS NOT NULL),
l AS (SELECT value, string_split(value, '.') AS parts FROM h),
s AS (SELECT value, array_to_string(parts[len(parts) - k + 1:], '.') AS suffix, CAST(k AS INTEGER) AS n_labels
      FROM l, range(1, len(parts) + 1) t(k))
SELECT suffix, n_labels, count(DISTINCT value) AS n_hosts FROM s GROUP BY suffix, n_labels
"""


def listings_by_weekday(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Listing volume by category across weekdays and weekends, through the calendar."""
    lake = open_lake(spark, lake_dir)
    return reports.listings_by_weekday(lake.silver_hosts(), calendar(spark))


LISTINGS_BY_WEEKDAY_SQL = """
SELECT category, dayname(date) AS day_name, dayofweek(date) IN (0, 6) AS is_weekend,
       count(*) AS n_rows, count(DISTINCT date) AS n_days, count(*) / count(DISTINCT date) AS avg_rows_per_day
FROM silver_hosts GROUP BY 1, 2, 3
"""


def weekly_listing_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct hosts and entries per category and ISO week, through the calendar."""
    lake = open_lake(spark, lake_dir)
    return reports.weekly_listing_trend(lake.silver_hosts(), calendar(spark))


WEEKLY_LISTING_TREND_SQL = """
SELECT category, CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       count(*) AS n_rows, count(DISTINCT value) AS n_hosts, count(DISTINCT date) AS n_days
FROM silver_hosts GROUP BY 1, 2, 3
"""


def vendor_similarity_components(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Vendors grouped into connected clusters of strongly overlapping all-time host lists."""
    return reports.vendor_similarity_components(open_lake(spark, lake_dir).silver_hosts(), threshold=0.3)


#: The last day of the first status batch; the second batch starts the day after.
STATUS_SPLIT_DAY = dt.date(2025, 4, 20)


def host_status_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The per-feed host status table after merging two batches of silver in order."""
    from hostlake.plans import status
    from hostlake.session import fresh_folder

    silver = open_lake(spark, lake_dir).silver_hosts()
    path = fresh_folder(spark, "host-status")
    status.merge_batch(spark, path, silver.where(F.col("date") <= F.lit(STATUS_SPLIT_DAY)))
    status.merge_batch(spark, path, silver.where(F.col("date") > F.lit(STATUS_SPLIT_DAY)))
    return status.status_with_activity(spark, path, silver)


HOST_STATUS_UPSERT_SQL = """
WITH l AS (SELECT category, vendor, max(date) AS latest FROM silver_hosts GROUP BY ALL)
SELECT s.value AS host, s.category, s.vendor, min(s.date) AS first_seen, max(s.date) AS last_seen,
       max(s.date) = any_value(l.latest) AS is_active
FROM silver_hosts s JOIN l ON l.category = s.category AND l.vendor = s.vendor
WHERE s.value IS NOT NULL GROUP BY s.value, s.category, s.vendor
"""


def host_reappearance(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hosts that disappeared from every feed for a week or more and were listed again."""
    return reports.host_reappearances(open_lake(spark, lake_dir).silver_hosts(), min_gap_days=7)


HOST_REAPPEARANCE_SQL = """
WITH d AS (SELECT DISTINCT value AS host, date FROM silver_hosts WHERE value IS NOT NULL),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY host ORDER BY date) AS INTEGER) AS grp FROM d),
r AS (SELECT host, min(date) AS start_date, max(date) AS end_date FROM g GROUP BY host, grp),
x AS (SELECT host, lag(end_date) OVER (PARTITION BY host ORDER BY start_date) AS last_before, start_date AS returned FROM r)
SELECT host, last_before, returned, CAST(returned - last_before - 1 AS BIGINT) AS gap_days
FROM x WHERE last_before IS NOT NULL AND returned - last_before - 1 >= 7
"""


def vendor_lead_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per vendor pair, how many days earlier one vendor lists hosts that the other lists later."""
    return reports.vendor_lead_time(open_lake(spark, lake_dir).silver_hosts())


VENDOR_LEAD_TIME_SQL = """
WITH f AS (SELECT value, vendor, min(date) AS d FROM silver_hosts WHERE value IS NOT NULL GROUP BY ALL),
p AS (SELECT a.vendor AS leader, b.vendor AS follower, b.d - a.d AS days FROM f a JOIN f b ON a.value = b.value AND a.vendor <> b.vendor)
SELECT leader, follower, count(*) AS n_common, count(*) FILTER (days > 0) AS n_led,
       avg(days) FILTER (days > 0) AS avg_lead_days, CAST(median(days) FILTER (days > 0) AS DOUBLE) AS median_lead_days
FROM p GROUP BY leader, follower HAVING n_led > 0
"""


def resolver_blocklist(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The smallest list of names a DNS resolver must block for the report day, with its exceptions."""
    return reports.resolver_blocklist(open_lake(spark, lake_dir).silver_hosts(), REPORT_DAY)
