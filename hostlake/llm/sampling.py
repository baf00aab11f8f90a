"""Bounded samples and held-out rows, chosen by the content of a row so that reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.llm.scratch import saved

STEPS = 1 << 30


def bounded_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """All of ``df``, or about ``rows`` of its rows if it has more; ``columns`` decide."""
    share = rows / max(1, df.count())
    if share >= 1:
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(STEPS)) < int(share * STEPS))


def fold(key: str, folds: int) -> Column:
    """A fold from 0 to ``folds - 1`` by the checksum of the key's text; null for a null key."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and the other columns of ``labels`` for about ``rows`` labelled documents, as a table of its own.

    The labels are sampled first, so they are few enough to be sent to the documents.
    """
    chosen = bounded_sample(labels, rows, key)
    return saved(docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).drop(key), "labelled")
