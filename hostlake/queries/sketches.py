"""Catalog queries answered from small summaries instead of exact computation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.operators import sketches
from hostlake.queries.common import RECENT_DAYS, open_lake


def approx_distinct_hosts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimated distinct hosts per day and feed from mergeable HyperLogLog sketches."""
    silver = open_lake(spark, lake_dir).silver_hosts()
    keys = ["date", "category", "vendor"]
    est = sketches.estimate_distinct(sketches.distinct_sketches(silver, keys, "value"), keys)
    return est.select(*keys, F.col("estimate").alias("approx_hosts"))


def approx_heavy_hosts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hosts making up a large share of all silver entries, from one bounded-memory pass."""
    silver = open_lake(spark, lake_dir).silver_hosts()
    return sketches.heavy_hitters(silver, "value", share=0.0075)


def approx_listing_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99) of entries per host, per category."""
    silver = open_lake(spark, lake_dir).silver_hosts()
    per_host = silver.where(F.col("value").isNotNull()).groupBy("category", "value").agg(F.count(F.lit(1)).alias("n"))
    return sketches.quantiles(per_host, ["category"], "n", [0.5, 0.9, 0.99])


def approx_known_host_filter(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Recent staged values screened by hash against the host dimension: the new ones."""
    lake = open_lake(spark, lake_dir)
    recent = lake.silver_hosts().where(F.col("date").between(F.lit(RECENT_DAYS[0]), F.lit(RECENT_DAYS[1])))
    return sketches.not_members(recent.select(F.col("value").alias("host")), "host", lake.dim_host(), "host")
