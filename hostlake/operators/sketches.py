"""Small, mergeable summaries: distinct counts, frequent items and quantiles; membership by hash.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), storable and mergeable with
  ``hll_union_agg``;
* frequent items: a frequent-items sketch (``approx_top_k``) of bounded size;
* quantiles: ``percentile_approx`` (a mergeable quantile summary with a rank-error bound);
* membership: an anti join on 64-bit hashes, one compact row for each member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
#: Items that a frequent-items sketch tracks; counts are off by a few rows in as many.
TRACKED_ITEMS = 16_384


def distinct_sketches(df: DataFrame, keys: Sequence[str], value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of the non-null ``value``s per ``keys`` group, as ``sketch``.

    Hashes are sketched, because the sketch passes over empty text.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    return df.groupBy(*keys).agg(F.hll_sketch_agg(hashed, lg_k).alias("sketch"))


def estimate_distinct(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches of each ``keys`` group and estimate its distinct count."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate")
    )


# -- frequent items ----------------------------------------------------------------------


def most_frequent(df: DataFrame, value: str, most: int) -> list:
    """The ``most`` non-null ``value``s that have the most rows, as far as a sketch can tell; fewer if there are fewer."""
    top = F.expr(f"approx_top_k(`{value}`, {most}, {TRACKED_ITEMS}) FILTER (WHERE `{value}` IS NOT NULL)")
    return [found["item"] for found in df.agg(top.alias("top")).first()["top"] or []]


def heavy_hitters(df: DataFrame, value: str, share: float = 0.0075) -> DataFrame:
    """Non-null values whose estimated share of all rows is at least ``share``: ``host, share``."""
    most = int(1 / share) + 1
    top = F.expr(f"approx_top_k(`{value}`, {most}, {TRACKED_ITEMS}) FILTER (WHERE `{value}` IS NOT NULL)")
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("total")).select(F.explode("top").alias("item"), "total")
    return found.select(F.col("item.item").alias("host"), (F.col("item.count") / F.col("total")).alias("share")).where(F.col("share") >= share)


# -- quantiles ---------------------------------------------------------------------------


def quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per ``keys``: one row per group and ``q``.

    Each answer is a value of the input whose rank is within ``1/accuracy`` of ``q``.
    """
    agg = df.groupBy(*keys).agg(F.percentile_approx(value, list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*keys, F.explode(pairs).alias("p")).select(
        *keys, F.col("p.q").alias("q"), F.col("p.value").cast("long").alias("value")
    )


# -- membership ----------------------------------------------------------------------------


def not_members(candidates: DataFrame, value: str, members: DataFrame, member: str) -> DataFrame:
    """The distinct non-null candidates whose hash no member has; a member is never returned."""
    known = members.where(F.col(member).isNotNull()).select(F.xxhash64(member).alias("_hash")).distinct()
    new = candidates.select(value).where(F.col(value).isNotNull()).distinct()
    return new.withColumn("_hash", F.xxhash64(value)).join(known, "_hash", "left_anti").drop("_hash")
