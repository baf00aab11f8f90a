"""Surrogate keys: permanent, unique 64-bit keys for new rows, without a single-task funnel.

A global ``row_number`` moves every row to one task, and ``monotonically_increasing_id``
depends on partitioning. Instead each new member is hashed into one of a fixed number of
buckets; bucket sizes (at most ``KEY_BUCKETS`` rows) become offsets, and the rank inside
the bucket, ordered by the member's own columns, completes the key:

    key = start_after + offset(bucket) + rank_in_bucket

The result depends only on the set of members, not on how it is partitioned, so a
re-evaluated plan (a retried task, a lost executor) yields the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fixed bucket count; it must not follow the session's partitioning.
KEY_BUCKETS = 4096


def current_max_key(table: DataFrame, key_col: str) -> int:
    """Greatest key of a table, 0 when it is empty."""
    row = table.agg(F.max(key_col).alias("m")).collect()[0]
    return int(row["m"]) if row["m"] is not None else 0


def assign_keys(
    members: DataFrame,
    order_cols: Sequence[str],
    key_col: str,
    start_after: int,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Add ``key_col``: keys ``start_after + 1`` to ``start_after + n`` for the ``n`` rows.

    Rows equal in ``order_cols`` may swap keys with each other, nothing else. The bucket
    table has at most ``buckets`` rows, which bounds what is broadcast.
    """
    cols = list(order_cols)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")
    tagged = members.withColumn("_key_bucket", bucket)
    sizes = tagged.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_key_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_key_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    order: list[Column] = [F.col(c).asc_nulls_first() for c in cols]
    ranked = tagged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_key_bucket").orderBy(*order))
    )
    # Every bucket has its offset. An inner join would filter its two sides differently, and the
    # members, often the distinct values of a whole history, would be gathered once for each.
    return ranked.join(F.broadcast(offsets), "_key_bucket", "left").select(
        *members.columns,
        (F.lit(start_after).cast("long") + F.col("_offset") + F.col("_rank")).cast("long").alias(key_col),
    )
