"""Mixing sources to target weights by Pareto order sampling, in DataFrame operations only.

Each source gets a target number of words, and its documents share it by their own weights: a
document's expected copies grow with its weight, up to the most copies allowed. The whole part
is certain, the rest is its inclusion probability for one more copy. Documents of a source are
ranked by random odds divided by their inclusion odds, and the first ones are taken until the
source's words are filled. The random number comes from the row's content and a seed, so reruns
agree.

The ranking is never sorted as a whole. Words are summed in narrow bins of the rank; only the
bin in which a source fills up is sorted, and the result is one cut-off rank per source.

Defined results for unusual rows: null is a source of its own, the last one. A null or empty
text has size 0 and is taken or left like others. A null weight counts as 1. Repeated rows share
their random number, so they are taken together. A source without words has target 0 and gives
no copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hostlake.llm.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order; they repeat.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MAX_COPIES = 3
#: Expected rows in one bin of the ranking.
BIN_ROWS = 50_000
#: Texts of fewer words have less chance than others of their source, down to a tenth.
FULL_WORDS = 200
#: Weights are rounded to so many steps between a number and its double.
WEIGHT_STEPS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, share: float = 1.0) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row per source.

    Targets follow the weights and add up to ``share`` of all words. A source stops at
    ``max_copies`` times its size, and the rest goes to the others by weight. Sources that
    stop are those whose limit per weight lies below the level that the others reach, so one
    pass in that order finds them all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place)).withColumn(
        "most", F.col("source_size") * F.lit(float(max_copies))
    )
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * share
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    stopped = weighted.withColumn("total", total).withColumn("stops", F.col("most") <= F.col("weight") * level)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("stops"), F.col("most"))).over(everything), F.lit(0.0))
    free = F.sum(F.when(~F.col("stops"), F.col("weight"))).over(everything)
    return stopped.select("source", "source_size", F.when(F.col("stops"), F.col("most")).otherwise(F.col("weight") * left / free).alias("target"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def by_length(size: Column) -> Column:
    """The usual weight of a document: short texts give a model little context to learn from."""
    return F.greatest(F.least(size / FULL_WORDS, F.lit(1.0)), F.lit(0.1))


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _step(weight: Column) -> Column:
    """The rounded logarithm of a weight, which keeps the number of different weights small."""
    weight = F.greatest(F.least(F.coalesce(weight, F.lit(1.0)), F.lit(2.0**20)), F.lit(2.0**-20))
    return F.round(F.log2(weight) * WEIGHT_STEPS).cast("int")


def _draw(key: str, text: str, seed: int) -> Column:
    """A number between 0 and 1 that depends on the row's content alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 12) + 0.5) / float(1 << 52)


def expected_copies(words: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``expected`` copies of the documents of each source and weight, from ``source, step, words, target``.

    They grow with the weight up to ``max_copies``, and over all documents of a source they add
    up to its target. The heaviest reach the limit first, so one pass in that order finds them.
    """
    weight = F.pow(F.lit(2.0), F.col("step") / WEIGHT_STEPS)
    heavy_first = Window.partitionBy("source").orderBy(F.desc("step"))
    before = heavy_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = heavy_first.rowsBetween(0, Window.unboundedFollowing)
    source = Window.partitionBy("source")
    beyond = F.col("target") - max_copies * F.coalesce(F.sum("words").over(before), F.lit(0))
    level = F.try_divide(beyond, F.sum(F.col("words") * weight).over(onward))  # null if no words are left
    full = words.withColumn("full", F.coalesce(weight * level >= max_copies * (1 - 1e-9), F.lit(False)))
    left = F.col("target") - max_copies * F.coalesce(F.sum(F.when(F.col("full"), F.col("words"))).over(source), F.lit(0))
    free = F.sum(F.when(~F.col("full"), F.col("words") * weight)).over(source)
    share = F.coalesce(F.try_divide(F.greatest(left, F.lit(0.0)), free) * weight, F.lit(0.0))
    return full.withColumn("expected", F.when(F.col("full"), F.lit(float(max_copies))).otherwise(F.least(share, F.lit(float(max_copies))))).drop("full")


def plan_mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 1,
    weight: Column | None = None,
    max_copies: int = MAX_COPIES,
    **how,
) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents, and for each source and weight what to take.

    First: ``key, source, size, step, draw``. Second: ``source, step, source_size, target, copies,
    chance, cutoff``: a document gets ``copies``, and one more if its rank is below ``cutoff``.
    ``step`` stands for the rounded weight; without ``weight`` that is ``by_length``.
    """
    sizes = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        _size(text).alias("size"),
        _step(by_length(_size(text)) if weight is None else weight).alias("step"),
        _draw(key, text, seed).alias("draw"),
    )
    sizes = saved(sizes, "mix")
    # One small row for each source and weight; all later steps but the ranking start from these.
    words = saved(sizes.groupBy("source", "step").agg(F.sum("size").alias("words"), F.count("*").alias("n")), "mix-words")
    bins = (words.agg(F.sum("n")).first()[0] or 0) // BIN_ROWS + 16

    targets = source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")), max_copies=max_copies, **how)
    of = targets.withColumnRenamed("source", "of")
    shares = expected_copies(words.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of"), max_copies)
    shares = shares.withColumn("copies", F.floor("expected").cast("long")).withColumn("chance", F.col("expected") - F.col("copies"))
    certain = F.sum(F.col("copies") * F.col("words")).over(Window.partitionBy("source"))
    shares = saved(shares.withColumn("wanted", F.col("target") - certain), "mix-shares")

    ranked = _with_plan(sizes, shares.filter("chance > 0")).withColumn("rank", _odds(F.col("draw")) / _odds(F.col("chance")))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * bins))
    in_bins = Window.partitionBy("source").orderBy("bin")
    sums = ranked.groupBy("source", "bin", "wanted").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(in_bins))
    # The bin in which the source fills up; the last one if rounding leaves a gap.
    full = sums.filter("upto - words < wanted").groupBy("source").agg(F.max(F.struct("bin", F.expr("upto - words").alias("below"))).alias("last"))
    full = full.select(F.col("source").alias("full_of"), "last.*").withColumnRenamed("bin", "full_bin")
    inside = ranked.join(full, F.col("source").eqNullSafe(F.col("full_of")) & (F.col("bin") == F.col("full_bin")))
    in_rank = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    reached = F.col("below") + F.sum("size").over(in_rank)
    # A document that crosses the target is taken if that comes nearer to it.
    fits = inside.withColumn("reached", reached).withColumn("take", F.col("reached") - F.col("size") / 2 <= F.col("wanted"))
    lowest = F.min(F.when(~F.col("take"), F.col("rank")))
    cutoffs = fits.groupBy("source").agg(lowest.alias("next"), F.max("rank").alias("top"))
    # Just below the first document that is left out.
    cutoffs = cutoffs.select(F.col("source").alias("cut_of"), F.coalesce(F.col("next"), F.col("top") * (1 + 1e-12)).alias("cutoff"))
    plan = shares.join(cutoffs, F.col("source").eqNullSafe(F.col("cut_of")), "left")
    plan = plan.select("source", "step", "source_size", "target", "copies", "chance", F.coalesce("cutoff", F.lit(0.0)).alias("cutoff"))
    return sizes, saved(plan, "mix-plan")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``source`` and ``step``, joined with what the plan says of them."""
    plan = plan.withColumnsRenamed({"source": "of", "step": "of_step"})
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("of_step"))).drop("of", "of_step")


def _copies() -> Column:
    """Copies of a row that is joined with its plan."""
    more = (F.col("chance") > 0) & (_odds(F.col("draw")) / _odds(F.col("chance")) < F.col("cutoff"))
    return F.col("copies") + more.cast("long")


def mix_report(docs: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """For each document its size, its source's size and target, the words the mix takes, and its expected copies."""
    sizes, plan = plan_mix(docs, key, **how)
    return _with_plan(sizes, plan).select(
        F.col("key").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("size") * _copies()).alias("taken"),
        _copies().alias("copies"),
        (F.col("copies") + F.col("chance")).alias("expected"),
    )


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1, weight: Column | None = None, **how
) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns as they are."""
    _, plan = plan_mix(docs, key, text, source, seed, weight, **how)
    whole = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        _step(by_length(_size(text)) if weight is None else weight).alias("step"),
        _draw(key, text, seed).alias("draw"),
    )
    taken = _with_plan(whole, plan).select("row", _copies().cast("int").alias("n")).filter("n > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("n")))).select("row.*")
