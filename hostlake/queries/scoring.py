"""Catalog queries that score hosts: category classifier and randomness detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlake.feeds import load_feeds
from hostlake.plans import scoring
from hostlake.queries.common import open_lake


def host_category_classifier(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The likeliest category of each host that only unreadable feeds name, learned from staged history."""
    lake = open_lake(spark, lake_dir)
    silver = lake.silver_hosts()
    return scoring.classify_hosts(silver, scoring.uncategorised_hosts(lake.bronze_lines(), load_feeds(lake.feeds()), silver))


def random_host_detector(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every listed host scored for looking machine-generated."""
    return scoring.random_host_scores(open_lake(spark, lake_dir).silver_hosts())
