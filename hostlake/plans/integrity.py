"""Consistency checks of the star schema against its dimensions and against silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.functions.hosts import normal_form
from hostlake.operators.star import broadcast_if_small, resolve_fact_counts

NATURAL = ["date", "host", "category", "vendor"]


def fact_silver_drift(
    fact: DataFrame, dim_host: DataFrame, dim_category: DataFrame, dim_vendor: DataFrame, silver: DataFrame
) -> DataFrame:
    """Per fact date, natural rows whose count differs between the fact and silver.

    Both sides are counted per ``(date, host, category, vendor)`` first (nulls form their
    own group), so only counts are joined.
    """
    natural = resolve_fact_counts(fact, dim_host, dim_category, dim_vendor)
    fact_counts = natural.groupBy(*NATURAL).agg(F.sum("n").alias("n_fact"))
    fact_dates = fact.select("date").distinct()
    silver_counts = (
        silver.join(fact_dates, "date", "left_semi")
        .groupBy("date", F.col("value").alias("host"), "category", "vendor")
        .agg(F.count(F.lit(1)).alias("n_silver"))
    )
    cond = [fact_counts[c].eqNullSafe(silver_counts[c]) for c in NATURAL]
    joined = fact_counts.join(silver_counts, cond, "full")
    return joined.select(
        *[F.coalesce(fact_counts[c], silver_counts[c]).alias(c) for c in NATURAL],
        F.coalesce("n_fact", F.lit(0)).cast("long").alias("n_fact"),
        F.coalesce("n_silver", F.lit(0)).cast("long").alias("n_silver"),
    ).where(F.col("n_fact") != F.col("n_silver"))


def orphan_fact_keys(
    fact: DataFrame, dim_host: DataFrame, dim_category: DataFrame, dim_vendor: DataFrame
) -> DataFrame:
    """Per fact date: rows with null keys and with keys missing from their dimension."""
    counted = fact.groupBy("date", "host_key", "category_key", "vendor_key").agg(F.count(F.lit(1)).alias("n"))
    hosts = dim_host.select("host_key", F.lit(True).alias("_h")).distinct()
    cats = broadcast_if_small(dim_category.select("category_key", F.lit(True).alias("_c")).distinct())
    vendors = broadcast_if_small(dim_vendor.select("vendor_key", F.lit(True).alias("_v")).distinct())
    j = counted.join(hosts, "host_key", "left").join(cats, "category_key", "left").join(vendors, "vendor_key", "left")

    def n_when(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")

    return j.groupBy("date").agg(
        F.sum("n").cast("long").alias("n_rows"),
        n_when(F.col("host_key").isNull()).alias("n_null_host"),
        n_when(F.col("host_key").isNotNull() & F.col("_h").isNull()).alias("n_unknown_host"),
        n_when(F.col("category_key").isNull()).alias("n_null_category"),
        n_when(F.col("category_key").isNotNull() & F.col("_c").isNull()).alias("n_unknown_category"),
        n_when(F.col("vendor_key").isNull()).alias("n_null_vendor"),
        n_when(F.col("vendor_key").isNotNull() & F.col("_v").isNull()).alias("n_unknown_vendor"),
    )


def dim_host_integrity(dim_host: DataFrame) -> DataFrame:
    """Host dimension rows that are one host written differently (case, surrounding spaces)."""
    return (
        dim_host.where(F.col("host").isNotNull())
        .groupBy(normal_form("host").alias("host_norm"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_list("host_key")).alias("host_keys"),
            F.array_sort(F.collect_set("host")).alias("hosts"),
        )
        .where(F.col("n_rows") >= 2)
    )
