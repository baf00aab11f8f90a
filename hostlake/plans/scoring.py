"""Host scoring: a category classifier learned from staged history, and a randomness score.

Category classifier: multinomial naive Bayes over host tokens (the '.'-labels, the parent
domain and the last label), trained with plain aggregations: token counts per category,
Laplace-smoothed log-likelihoods and category priors. Scoring joins each host's tokens to
the token table and sums per category. Hosts are split for evaluation by a hash of the
host, so the split is reproducible and independent of partitioning.

Randomness score: machine-generated subdomains (typical of malware families) have long,
high-entropy, digit-mixed first labels with few vowels. The score combines those signals
into a value in [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.feeds import Feed
from hostlake.functions.hosts import is_valid_host, parent_domain
from hostlake.operators.feed_match import match_sink_prefix
from hostlake.session import cut_lineage

#: One host in this many is held out for evaluation.
HOLDOUT_EVERY = 5
#: Laplace smoothing of token counts.
SMOOTHING = 1.0


def tokens(host: Column) -> Column:
    """Tokens of a host: every label, the parent domain and the last label, tagged by kind."""
    labels = F.split(F.lower(host), r"\.")
    return F.array_distinct(
        F.concat(
            F.transform(labels, lambda x: F.concat(F.lit("l:"), x)),
            F.array(F.concat(F.lit("p:"), F.lower(parent_domain(host)))),
            F.array(F.concat(F.lit("t:"), F.element_at(labels, -1))),
        )
    )


def is_holdout(host: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("holdout"), host), F.lit(HOLDOUT_EVERY)) == 0


def labeled_hosts(silver: DataFrame) -> DataFrame:
    """Distinct ``(host, category)`` examples of well-formed hosts.

    They are used many times over, so the history is read once and each host checked, not each row.
    """
    listed = silver.where(F.col("value").isNotNull()).select(F.col("value").alias("host"), "category").distinct()
    return cut_lineage(listed).where(is_valid_host("host"))


def train(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes tables: ``token, category, log_p`` and ``category, log_prior, log_unseen``."""
    tok = examples.select("category", F.explode(tokens(F.col("host"))).alias("token"))
    counts = tok.groupBy("token", "category").agg(F.count(F.lit(1)).alias("n"))
    per_cat = tok.groupBy("category").agg(F.count(F.lit(1)).alias("n_tokens"))
    vocab = tok.select("token").distinct().count()
    priors = examples.groupBy("category").agg(F.count(F.lit(1)).alias("n_hosts"))
    total = examples.count()
    cats = priors.join(per_cat, "category").select(
        "category",
        F.log(F.col("n_hosts") / F.lit(total)).alias("log_prior"),
        F.log(F.lit(SMOOTHING) / (F.col("n_tokens") + F.lit(SMOOTHING * vocab))).alias("log_unseen"),
        "n_tokens",
    )
    likelihood = counts.join(F.broadcast(cats.select("category", "n_tokens")), "category").select(
        "token",
        "category",
        F.log((F.col("n") + F.lit(SMOOTHING)) / (F.col("n_tokens") + F.lit(SMOOTHING * vocab))).alias("log_p"),
    )
    return likelihood, cats.drop("n_tokens")


def _token_weights(tok: DataFrame, likelihood: DataFrame) -> DataFrame:
    """Each host's tokens with their weights by category.

    A token in more than one host of COMMON_SHARE is common. There are few such tokens, so
    their weights are sent to the hosts; only the others meet by shuffle.
    """
    n_hosts = tok.select("host").distinct().count()
    common = tok.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * COMMON_SHARE > n_hosts).select("token")
    often = F.broadcast(likelihood.join(common, "token", "left_semi"))
    seldom = likelihood.join(common, "token", "left_anti")
    rest = tok.join(F.broadcast(common), "token", "left_anti")
    return tok.join(often, "token").unionByName(rest.join(seldom, "token"))


#: One host in so many has a common token at least.
COMMON_SHARE = 1000


def predict(hosts: DataFrame, likelihood: DataFrame, cats: DataFrame) -> DataFrame:
    """Per host: likeliest category and its posterior probability.

    A host's log-score for category c is ``log_prior(c) + n_tokens * log_unseen(c)`` plus,
    for each of its tokens seen in training, ``log_p(token, c) - log_unseen(c)``. Only the
    seen tokens are joined; categories are configuration and become one column each.
    """
    cat_rows = cats.collect()
    names = sorted(r["category"] for r in cat_rows)
    prior = {r["category"]: r["log_prior"] for r in cat_rows}
    unseen = {r["category"]: r["log_unseen"] for r in cat_rows}
    tok = hosts.select("host", F.explode(tokens(F.col("host"))).alias("token"))
    n_tok = tok.groupBy("host").agg(F.count(F.lit(1)).alias("n_tok"))
    cats_b = F.broadcast(cats.select("category", "log_unseen"))
    delta = (
        _token_weights(tok, likelihood)
        .join(cats_b, "category")
        .groupBy("host")
        .pivot("category", names)
        .agg(F.sum(F.col("log_p") - F.col("log_unseen")))
    )
    scored = n_tok.join(delta, "host", "left")
    scores = F.array(*(
        F.struct((F.lit(prior[c]) + F.col("n_tok") * F.lit(unseen[c]) + F.coalesce(F.col(f"`{c}`"), F.lit(0.0))).alias("lp"), F.lit(c).alias("category"))
        for c in names
    ))
    out = scored.select("host", scores.alias("scores"), F.array_max(scores).alias("best"))
    norm = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s["lp"] - F.col("best.lp")))
    return out.select("host", F.col("best.category").alias("category"), (F.lit(1.0) / norm).alias("probability"))


def held_out_accuracy(examples: DataFrame, likelihood: DataFrame, cats: DataFrame) -> tuple[float, float]:
    """How often the model, and the commonest category, is right on hosts kept out of training."""
    held = examples.where(is_holdout(F.col("host")))
    commonest = cats.orderBy(F.desc("log_prior"), "category").first()["category"]
    guesses = predict(held.select("host").distinct(), likelihood, cats)
    right = held.groupBy("host").agg(F.collect_set("category").alias("listed")).join(guesses, "host")
    share = right.agg(
        F.avg(F.array_contains("listed", F.col("category")).cast("double")).alias("model"),
        F.avg(F.array_contains("listed", F.lit(commonest)).cast("double")).alias("commonest"),
    ).first()
    return share["model"] or 0.0, share["commonest"] or 0.0


def classify_hosts(silver: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, category, probability`` for every distinct ``host``, learned from silver.

    Where host names carry no sign of their category, so that the model does worse on hosts
    kept out of training than always naming the commonest category, that one is the answer
    and its share the probability.
    """
    examples = labeled_hosts(silver)
    likelihood, cats = train(examples.where(~is_holdout(F.col("host"))))
    hosts = cut_lineage(hosts.select("host").distinct())
    if cats.isEmpty():
        return hosts.select("host", F.lit(None).cast("string").alias("category"), F.lit(None).cast("double").alias("probability"))
    model, commonest = held_out_accuracy(examples, likelihood, cats)
    if model > commonest:
        return predict(hosts, likelihood, cats)
    best = cats.orderBy(F.desc("log_prior"), "category").first()
    return hosts.select("host", F.lit(best["category"]).alias("category"), F.exp(F.lit(best["log_prior"])).alias("probability"))


def uncategorised_hosts(bronze_lines: DataFrame, feeds: Sequence[Feed], silver: DataFrame) -> DataFrame:
    """Hosts that only XML feeds name, which staging can't read: ``host``, each once."""
    lines = bronze_lines.where(F.col("object_key").endswith(".xml"))
    named = match_sink_prefix(lines, "object_key", [f for f in feeds if f.data_type == "xml"])
    hosts = named.select(F.explode(F.regexp_extract_all("line", F.lit('<host name="([^"]+)"/>'))).alias("host")).distinct()
    listed = silver.select(F.col("value").alias("host")).distinct()
    return hosts.join(listed, "host", "left_anti")


def label_entropy(label: Column) -> Column:
    """Shannon entropy (bits per character) of a text."""
    chars = F.split(label, "")
    n = F.size(chars)
    return F.aggregate(
        F.array_distinct(chars),
        F.lit(0.0),
        lambda acc, c: acc
        - (F.size(F.filter(chars, lambda x: x == c)) / n) * F.log2(F.size(F.filter(chars, lambda x: x == c)) / n),
    )


def randomness_score(host: Column) -> Column:
    """A score in [0, 1] of how machine-generated the host's first label looks."""
    first = F.lower(F.element_at(F.split(host, r"\."), 1))
    n = F.length(first)
    digits = F.length(F.regexp_replace(first, r"[^0-9]", "")) / F.greatest(n, F.lit(1))
    vowels = F.length(F.regexp_replace(first, r"[^aeiou]", "")) / F.greatest(n, F.lit(1))
    longest_consonants = F.aggregate(
        F.split(F.regexp_replace(first, r"[aeiou0-9\-]+", " "), " "), F.lit(0), lambda acc, x: F.greatest(acc, F.length(x))
    )
    z = (
        F.lit(-6.0)
        + F.lit(0.35) * F.least(n, F.lit(30))
        + F.lit(1.2) * label_entropy(first)
        + F.lit(3.0) * F.when((digits > 0) & (digits < 1), digits).otherwise(F.lit(0.0))
        - F.lit(4.0) * vowels
        + F.lit(0.4) * F.least(longest_consonants, F.lit(8))
    )
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def random_host_scores(silver: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every distinct listed host with its randomness score and flag."""
    hosts = silver.where(F.col("value").isNotNull()).select(F.col("value").alias("host")).distinct()
    return hosts.select("host", randomness_score(F.col("host")).alias("score")).withColumn(
        "is_random", F.col("score") >= threshold
    )
