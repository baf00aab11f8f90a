"""A current-status table per feed and host, merged batch by batch.

Each merge inserts hosts new to a feed with their first and last listing day of the batch,
and moves the last-seen day of known ones forward; nothing is deleted. The table is
partitioned into hash buckets of the host, and a merge rewrites only the buckets its batch
touches. Merging is idempotent, so a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.session import cut_lineage, read_if_present

KEY = ["host", "category", "vendor"]
STATUS_SCHEMA = "host string, category string, vendor string, first_seen date, last_seen date, bucket int"
#: Hash buckets of the status table; a merge rewrites the buckets its batch touches.
STATUS_BUCKETS = 64


def _bucket(host) -> F.Column:
    return F.pmod(F.xxhash64(host), F.lit(STATUS_BUCKETS)).cast("int")


def read_status(spark: SparkSession, path: str) -> DataFrame:
    table = read_if_present(spark, path, STATUS_SCHEMA)
    return spark.createDataFrame([], STATUS_SCHEMA) if table is None else table


def merge_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Merge silver rows ``(value, date, vendor, category)`` into the status table at ``path``."""
    b = (
        batch.where(F.col("value").isNotNull())
        .groupBy(F.col("value").alias("host"), "category", "vendor")
        .agg(F.min("date").alias("b_first"), F.max("date").alias("b_last"))
        .withColumn("bucket", _bucket(F.col("host")))
    )
    touched = b.select("bucket").distinct()
    current = read_status(spark, path).join(touched, "bucket", "left_semi")
    merged = current.join(b, [*KEY, "bucket"], "full").select(
        *KEY,
        F.coalesce("first_seen", "b_first").alias("first_seen"),
        F.greatest("last_seen", "b_last").alias("last_seen"),
        "bucket",
    )
    # The merge reads the buckets it replaces; materialise it before the overwrite.
    merged = cut_lineage(merged)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def status_with_activity(spark: SparkSession, path: str, silver: DataFrame) -> DataFrame:
    """The status table with ``is_active``: last seen on the feed's latest day in silver."""
    latest = silver.groupBy("category", "vendor").agg(F.max("date").alias("_latest"))
    return (
        read_status(spark, path)
        .join(latest, ["category", "vendor"], "left")
        .select(*KEY, "first_seen", "last_seen", (F.col("last_seen") == F.col("_latest")).alias("is_active"))
    )
