"""Matching object keys to feeds by prefix, as equi-joins against the small feed table.

Two kinds of prefix occur:

* folder prefixes (``sink_prefix + '/'`` begins the key): every folder above a key is one of
  its '/'-ancestors, so the key is exploded into its ancestors (as many as its depth) and
  joined on equality;
* plain string prefixes (``source_prefix`` begins the key, any character boundary): the key
  is cut at each distinct configured prefix length and joined on equality.

Both keep the join a broadcast hash join on the configuration-sized feed table, instead
of comparing every key with every feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.feeds import Feed


def folder_ancestors(key: Column) -> Column:
    """Every folder above a key: ``a``, ``a/b`` for ``a/b/c``; empty for a key without ``/``."""
    parts = F.split(key, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda k: F.when(F.size(parts) > 1, F.array_join(F.slice(parts, 1, k), "/")),
    )


def feed_table(spark: SparkSession, feeds: Sequence[Feed]) -> DataFrame:
    """``feed_id, category, vendor, source_prefix, sink_prefix, data_type`` for a feed list."""
    rows = [(i, f.category, f.vendor, f.source_prefix, f.sink_prefix, f.data_type) for i, f in enumerate(feeds)]
    return spark.createDataFrame(
        rows,
        "feed_id int, category string, vendor string, source_prefix string, sink_prefix string, data_type string",
    )


def match_sink_prefix(df: DataFrame, key_col: str, feeds: Sequence[Feed], longest_only: bool = False) -> DataFrame:
    """Rows of ``df`` joined to every feed whose ``sink_prefix + '/'`` begins ``key_col``.

    Unmatched rows are dropped, unless ``longest_only``: then ``df`` must hold each key once,
    and each row is kept with the most specific matching feed, or with null feed columns
    when none matches.
    """
    spark = df.sparkSession
    feeds_t = F.broadcast(feed_table(spark, feeds).select("feed_id", "category", "vendor", "sink_prefix"))
    exploded = df.withColumn("_anc", F.explode(folder_ancestors(F.col(key_col))))
    matched = exploded.join(feeds_t, exploded["_anc"] == feeds_t["sink_prefix"], "inner").drop("_anc")
    if not longest_only:
        return matched
    best = matched.groupBy(key_col).agg(
        F.max(F.struct(F.length("sink_prefix").alias("len"), F.col("feed_id"))).alias("_best")
    )
    chosen = best.select(key_col, F.col("_best.feed_id").alias("feed_id")).join(feeds_t, "feed_id")
    return df.join(chosen, key_col, "left")


def match_source_prefix(df: DataFrame, key_col: str, feeds: Sequence[Feed]) -> DataFrame:
    """Rows of ``df`` joined to every feed whose ``source_prefix`` begins ``key_col``.

    The prefix is a plain string: ``inputs/a/fjord`` also matches ``inputs/a/fjordnet/x``.
    """
    spark = df.sparkSession
    feeds_t = F.broadcast(feed_table(spark, feeds))
    lengths = sorted({len(f.source_prefix) for f in feeds if f.source_prefix is not None})
    key = F.col(key_col)
    cands = F.array_distinct(
        F.filter(
            F.array(*[F.when(F.length(key) >= n, F.substring(key, 1, n)) for n in lengths]),
            lambda c: c.isNotNull(),
        )
    )
    exploded = df.withColumn("_cand", F.explode(cands))
    return exploded.join(feeds_t, exploded["_cand"] == feeds_t["source_prefix"], "inner").drop("_cand")
