"""The training-data operators applied to the tables of one folder.

Each query takes ``(spark, lake_dir)``; ``documents``, ``benchmark``, ``labels`` and
``conversations`` are Parquet tables in that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlake.llm import (
    decontamination,
    fingerprints,
    language_id,
    mixing,
    near_duplicates,
    ngram_scores,
    quality_grades,
    ranked_search,
    repetition,
    token_counts,
    toxicity,
    whitening,
)
from hostlake.llm.sampling import fold


def _table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{lake_dir}/{name}.parquet")


def source_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How often a weighted mix of all sources takes each document, in words."""
    return mixing.mix_report(_table(spark, lake_dir, "documents"))


def line_token_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines; TOKENIZER_DIR names the vocabulary's folder."""
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts.piece_token_counts(_table(spark, lake_dir, "documents"), token_counts.lines("text"), ranks)


def benchmark_overlap(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Words of each document that verbatim passages of the benchmark cover, and the items found."""
    found = decontamination.contamination_report(_table(spark, lake_dir, "documents"), _table(spark, lake_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def repetition_rules(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Repetition measures of each document and whether the rules keep it."""
    return repetition.repetition_report(_table(spark, lake_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The group of near copies of each document, by its smallest id, which is the one kept."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, lake_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def toxicity_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Toxicity of each document; labels of one document in three are held out."""
    documents = _table(spark, lake_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = toxicity.learn_toxicity(documents, _table(spark, lake_dir, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Language-model scores of each document; one document in seven is held out of the counts."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = ngram_scores.ngram_scores(_table(spark, lake_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The language of each document; the labels of one document in four are held out."""
    documents = _table(spark, lake_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = language_id.identify_languages(documents, language_id.learn_languages(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_grade(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The expected grade of each document for training; one rated document in three is held out.

    Grade 0 is poor text, grade 1 good text with abuse in it, and grade 2 good text.
    """
    documents = _table(spark, lake_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    ratings = _table(spark, lake_dir, "labels").filter(~held_out).withColumn("grade", F.col("quality") * (2 - F.col("toxic")))
    graded = quality_grades.grade_documents(documents, quality_grades.learn_grades(documents, ratings, 3))
    good, best = F.col("at_least")[0], F.col("at_least")[1]
    return graded.select(
        "doc_id", held_out.alias("held_out"), "expected_grade", good.alias("p_good"), best.alias("p_best"), (good >= 0.5).alias("kept")
    )


def whitened_embeddings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each embedding on the directions of largest variance, scaled to unit variance; one row per component."""
    rows, found, model = whitening.whiten(_table(spark, lake_dir, "embeddings").select("vec_id", "embedding"))
    shares, error = ([float(x) for x in model.explained], model.identity_error) if model else ([], 0.0)
    out = rows.select("vec_id", F.col(f"{found}.deviation").try_cast("long").alias("deviation"), F.posexplode(f"{found}.whitened").alias("at", "whitened"))
    return out.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def fingerprint_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The fingerprint of each document, and the group of documents with similar ones by its smallest id."""
    groups = fingerprints.fingerprint_groups(_table(spark, lake_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_search(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranked_search.search_documents(_table(spark, lake_dir, "documents"), _table(spark, lake_dir, "benchmark"))
