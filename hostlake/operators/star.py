"""Star-schema operators: dimension members, key lookups and their reverse.

Dimensions are insert-only maps from a natural value to a permanent surrogate key. The
fact has one row per staged line and no measures, so identical rows repeat. Each row crosses
the network once per lookup, and the rows of a frequent host are spread over several tasks, which
keeps a host that makes up a large share of all rows from piling up in one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.operators.sketches import most_frequent

#: Dimension tables up to this many rows are broadcast in lookups; larger ones are shuffled.
BROADCAST_MAX_ROWS = 200_000
#: Tasks that share the rows of a frequent member of a large dimension.
SPREAD = 8
#: Members that count as frequent: each of the others has less than a hundredth of the rows.
FREQUENT = 100
#: Share of the rows in which they are looked for. What is found decides where rows go, never what they match.
LOOKED_AT = 0.01


def is_small(df: DataFrame) -> bool:
    """Whether ``df`` holds at most ``BROADCAST_MAX_ROWS`` rows."""
    return df.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small."""
    return F.broadcast(df) if is_small(df) else df


def distinct_members(staging: DataFrame, column: str, as_name: str) -> DataFrame:
    """Distinct non-null values of one staging column, by exact equality."""
    return staging.select(F.col(column).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()


def new_members(candidates: DataFrame, dim: DataFrame, natural_col: str) -> DataFrame:
    """Candidates equal to no existing member. A null member blocks nothing."""
    existing = dim.select(natural_col).where(F.col(natural_col).isNotNull())
    return candidates.join(existing, natural_col, "left_anti")


def with_places(dim: DataFrame, column: str, frequent: Column) -> DataFrame:
    """The members of a dimension with the ``_spread`` of the tasks they are sent to: all of them if frequent, else the first."""
    places = F.sequence(F.lit(0), F.when(frequent, SPREAD - 1).otherwise(0))
    return dim.where(F.col(column).isNotNull()).withColumn("_spread", F.explode(places))


def join_dimension(rows: DataFrame, dim: DataFrame, column: str, spread_by: list[str], values: DataFrame | None = None) -> DataFrame:
    """``rows`` left-joined to a dimension on ``column``; if it is large, the rows of a frequent member go to ``SPREAD`` tasks.

    Which task a row goes to depends on its ``spread_by`` columns. Rows without a value are spread, too, as they may
    be many. ``values`` has the rows' ``column`` where that is cheaper to read than ``rows``.
    """
    if is_small(dim):
        return rows.join(F.broadcast(dim), column, "left")
    looked_at = (rows if values is None else values).sample(LOOKED_AT, seed=1)
    frequent = F.col(column).isin(most_frequent(looked_at, column, FREQUENT))
    spread = F.when(F.col(column).isNull() | frequent, F.pmod(F.xxhash64(*spread_by), F.lit(SPREAD)).cast("int")).otherwise(0)
    members = with_places(dim, column, frequent)
    return rows.withColumn("_spread", spread).join(members.hint("merge"), [column, "_spread"], "left").drop("_spread")


def lookup_keys(
    staging: DataFrame, dim_host: DataFrame, dim_category: DataFrame, dim_vendor: DataFrame
) -> DataFrame:
    """Fact rows for staging rows: natural values swapped for surrogate keys.

    A miss (or a null value) keeps the row with a null key; a value matching several
    dimension rows repeats once per match. Small dimensions are broadcast after a size
    check and joined first, so that only the host's text has to be shuffled.
    """
    cats = broadcast_if_small(dim_category.select("category", "category_key"))
    vendors = broadcast_if_small(dim_vendor.select(F.col("vendor_name").alias("vendor"), "vendor_key"))
    keyed = (
        staging.select("date", F.col("value").alias("host"), "category", "vendor")
        .join(cats, "category", "left")
        .join(vendors, "vendor", "left")
        .select("date", "host", "category_key", "vendor_key")
    )
    hosts = dim_host.select("host", "host_key")
    values = staging.select(F.col("value").alias("host"))
    return join_dimension(keyed, hosts, "host", ["date", "category_key", "vendor_key"], values).select(
        "date", "host_key", "category_key", "vendor_key"
    )


def resolve_fact(
    fact: DataFrame, dim_host: DataFrame, dim_category: DataFrame, dim_vendor: DataFrame
) -> DataFrame:
    """Fact rows with each key replaced by its natural value (null when null or unmatched)."""
    cats = broadcast_if_small(dim_category.select("category_key", "category"))
    vendors = broadcast_if_small(dim_vendor.select("vendor_key", F.col("vendor_name").alias("vendor")))
    hosts = dim_host.select("host_key", "host")
    return (
        join_dimension(fact, hosts, "host_key", ["date", "category_key", "vendor_key"])
        .join(cats, "category_key", "left")
        .join(vendors, "vendor_key", "left")
        .select("date", "host", "category", "vendor")
    )


def resolve_fact_counts(
    fact: DataFrame, dim_host: DataFrame, dim_category: DataFrame, dim_vendor: DataFrame
) -> DataFrame:
    """Distinct fact rows resolved to natural values, with their count ``n``."""
    counted = fact.groupBy("date", "host_key", "category_key", "vendor_key").agg(F.count(F.lit(1)).alias("n"))
    hosts = dim_host.select("host_key", "host")
    cats = broadcast_if_small(dim_category.select("category_key", "category"))
    vendors = broadcast_if_small(dim_vendor.select("vendor_key", F.col("vendor_name").alias("vendor")))
    joined = (
        counted.join(hosts, "host_key", "left")
        .join(cats, "category_key", "left")
        .join(vendors, "vendor_key", "left")
        .select("date", "host", "category", "vendor", "n")
    )
    return joined
