"""Purging a vendor: a lake without anything that one vendor supplied.

The purge writes every table anew, audits included, without the vendor's rows, into an empty
warehouse. Only the calendar has none; build it there as usual. Readers
switch to it when it is complete, and the owner of the old one deletes it then. A run that
stops part-way has changed nothing and starts again in another folder.

The feed configuration is the user's: take the vendor's feeds out of it, or the next landing
brings the files back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.feeds import Feed
from hostlake.operators.star import resolve_fact
from hostlake.warehouse import Warehouse


def hosts_to_drop(silver: DataFrame, fact: DataFrame, dim_host: DataFrame) -> DataFrame:
    """``host_key`` of the hosts that only the vendor's rows use; ``silver`` and ``fact`` mark those as ``mine``.

    A host that no row uses stays. Rows are reduced to one for each host before they are joined.
    """
    by_value = silver.where("value IS NOT NULL").groupBy(F.col("value").alias("host")).agg(F.bool_and("mine").alias("only_mine"))
    by_key = fact.where("host_key IS NOT NULL").groupBy("host_key").agg(F.bool_and("mine").alias("only_mine"))
    used = dim_host.join(by_value, "host").select("host_key", "only_mine").unionByName(by_key)
    return used.groupBy("host_key").agg(F.bool_and("only_mine").alias("only_mine")).where("only_mine").select("host_key")


def purge_vendor(
    vendor: str,
    feeds: Sequence[Feed],
    bronze_lines: DataFrame,
    silver: DataFrame,
    fact: DataFrame,
    dim_host: DataFrame,
    dim_category: DataFrame,
    dim_vendor: DataFrame,
    target: Warehouse,
    raw_load: DataFrame | None = None,
    stage_load: DataFrame | None = None,
) -> None:
    """Write the lake's tables into ``target`` without the files and rows of ``vendor``.

    Fact rows with a null or unknown vendor key belong to others. Keys of what remains don't
    change, and purging the result again changes nothing. ``raw_load`` and ``stage_load`` are the
    audits of landing and staging, which keep their rows about other vendors' files and feeds.
    """
    prefixes = [f.sink_prefix for f in feeds if f.vendor == vendor]

    def of_others(rows: DataFrame, mine: Callable[[str], Column]) -> DataFrame:
        return rows.where(~reduce(or_, map(mine, prefixes), F.lit(False)))

    target.overwrite("bronze_lines", of_others(bronze_lines, lambda prefix: F.col("object_key").startswith(f"{prefix}/")))
    if raw_load is not None:
        target.overwrite("ops_raw_load", of_others(raw_load, lambda prefix: F.col("file_destination").startswith(f"{prefix}/")))
    if stage_load is not None:
        target.overwrite("ops_stage_load", of_others(stage_load, lambda prefix: F.col("param_str").contains(f"source_prefix: {prefix} ")))

    silver = silver.withColumn("mine", F.col("vendor").eqNullSafe(vendor))
    target.write_silver(silver.where("NOT mine"))

    names = F.broadcast(dim_vendor.where(F.col("vendor_name") == vendor).select("vendor_key", F.lit(True).alias("mine")))  # one vendor's keys
    fact = fact.join(names, "vendor_key", "left").withColumn("mine", F.coalesce("mine", F.lit(False)))
    target.overwrite("fact_hosts", fact.where("NOT mine"))

    target.overwrite("dim_category", dim_category)
    target.overwrite("dim_vendor", dim_vendor)
    target.overwrite("dim_host", dim_host.join(hosts_to_drop(silver, fact, dim_host), "host_key", "left_anti"))
    # Every host, category and vendor that a remaining fact row uses is still there.
    target.overwrite("obt_hosts", resolve_fact(*(target.read(name) for name in ("fact_hosts", "dim_host", "dim_category", "dim_vendor"))))
