"""Reports over the audit tables: landing copies and staging runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.feeds import Feed
from hostlake.operators.feed_match import match_sink_prefix


def landing_audit_summary(ops_raw_load: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Copies attempted, succeeded and failed per feed and landing day (UTC day of ``ts``).

    A row belongs to the feed whose ``sink_prefix + '/'`` begins its destination, or to no
    feed (null category and vendor).
    """
    dests = ops_raw_load.select("file_destination").distinct()
    tagged = match_sink_prefix(dests, "file_destination", feeds, longest_only=True)
    rows = ops_raw_load.join(tagged.select("file_destination", "category", "vendor"), "file_destination", "left")
    return rows.groupBy("category", "vendor", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.sum(F.when(F.col("is_success"), 1).otherwise(0)).cast("long").alias("n_success"),
        F.sum(F.when(~F.col("is_success"), 1).otherwise(0)).cast("long").alias("n_failed"),
        F.countDistinct("file_source").alias("n_sources"),
    )


def failed_copies_unretried(ops_raw_load: DataFrame) -> DataFrame:
    """Source files whose most recent landing attempt failed."""
    per = ops_raw_load.groupBy("file_source").agg(
        F.max("ts").alias("last_ts"),
        F.sum(F.when(~F.col("is_success"), 1).otherwise(0)).cast("long").alias("n_failed"),
        F.max(F.when(F.col("is_success"), F.col("ts"))).alias("last_success"),
    )
    return per.where(F.col("last_success").isNull() | (F.col("last_success") < F.col("last_ts"))).select(
        "file_source", "last_ts", "n_failed", "last_success"
    )


def stage_audit_latest(ops_stage_load: DataFrame) -> DataFrame:
    """The latest staging outcome of each distinct parameter set, with failure counts.

    One aggregation, no join back: the greatest ``(ts, failed, error_message)`` of a group
    is its latest time, whether any row at that time failed, and the greatest message at
    that time (successful rows carry '', which no message is below).
    """
    failed = ~F.col("is_success")
    latest = F.max(F.struct(F.col("ts"), failed.alias("failed"), F.col("error_message")))
    per = ops_stage_load.groupBy("param_str").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum(F.when(failed, 1).otherwise(0)).cast("long").alias("n_failed"),
        latest.alias("_last"),
        F.max(F.when(F.col("is_success"), F.col("ts"))).alias("last_success_ts"),
    )
    return per.select(
        "param_str",
        "n_runs",
        "n_failed",
        F.col("_last.ts").alias("last_ts"),
        (~F.col("_last.failed")).alias("last_is_success"),
        F.when(F.col("_last.failed"), F.col("_last.error_message")).otherwise(F.lit("")).alias("last_error"),
        "last_success_ts",
    )


def feed_freshness(
    feeds: Sequence[Feed],
    bronze_keys: DataFrame,
    ops_stage_load: DataFrame,
    silver: DataFrame,
    as_of,
) -> DataFrame:
    """Per feed: last landing day in bronze, last successful staging, last silver day, and
    how many days before ``as_of`` each of them lies (null when never)."""
    from hostlake.functions import paths
    from hostlake.operators.feed_match import feed_table

    spark = bronze_keys.sparkSession
    table = feed_table(spark, feeds).select("category", "vendor", "sink_prefix")
    landed = (
        match_sink_prefix(bronze_keys.select("object_key").distinct(), "object_key", feeds)
        .groupBy("category", "vendor")
        .agg(F.max(paths.folder_date("object_key")).alias("last_landed"))
    )
    staged = (
        ops_stage_load.where(F.col("is_success"))
        .select(F.regexp_extract("param_str", r"(?:^| )source_prefix: (\S+)", 1).alias("sink_prefix"), "ts")
        .groupBy("sink_prefix")
        .agg(F.max("ts").alias("last_staged_ts"))
    )
    in_silver = silver.groupBy("category", "vendor").agg(F.max("date").alias("last_silver_date"))
    day = F.lit(as_of)
    return (
        table.join(landed, ["category", "vendor"], "left")
        .join(staged, "sink_prefix", "left")
        .join(in_silver, ["category", "vendor"], "left")
        .select(
            "category",
            "vendor",
            "last_landed",
            "last_staged_ts",
            "last_silver_date",
            F.datediff(day, "last_landed").alias("days_since_landed"),
            F.datediff(day, F.to_date("last_staged_ts")).alias("days_since_staged"),
            F.datediff(day, "last_silver_date").alias("days_since_silver"),
        )
    )
