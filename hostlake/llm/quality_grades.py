"""Quality grades by ordinal regression on hashed text features.

All grades share one set of weights over hashed runs of three bytes and marks of repeated
words; ordered thresholds cut the weighted sum into grades. The result is the expected grade
and the probability of each grade or a better one.

The model is fitted on a bounded sample of rated texts. Defined results for unusual rows: a null
or empty text has no features and gets what the thresholds alone say. Rows without a grade are
not learned from. Without any rated text every grade is equally likely. Texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.llm.sampling import labelled_sample
from hostlake.llm.scratch import Shared
from hostlake.llm.words import NOT_SPACE, ODD, Words, annotate

#: Hashed features; the last two count repeated words.
FEATURES = 4096
#: Rated texts to learn from.
SAMPLE_ROWS = 8_000
TEXTS_AT_ONCE = 512
#: A feature counts up to so many times its root mean square.
MOST = 5
STEPS = 400
PENALTY = 1e-4


def features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text, TEXTS_AT_ONCE at a time to bound memory."""
    rows = [_features(texts.slice(k, TEXTS_AT_ONCE)) for k in range(0, len(texts), TEXTS_AT_ONCE)]
    return np.concatenate(rows) if rows else np.zeros((0, FEATURES), np.float32)


def _features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of a text's runs, or of its words, that each feature has.

    The roots' squares add up to one over all runs, so a text that repeats a few runs weighs
    no more than others.
    """
    words = Words(texts, NOT_SPACE, lower=False)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    data = words.data.astype(np.uint32)
    n = max(0, len(data) - 2)
    whole = np.flatnonzero(doc[:n] == doc[2:]) if n else np.zeros(0, np.int64)
    run = (data[whole] << 16) | (data[whole + 1] << 8) | data[whole + 2]
    bin_ = ((run * np.uint32(0x9E3779B1)) >> np.uint32(8)) % np.uint32(FEATURES - 2)
    runs = np.bincount(doc[whole], minlength=len(texts))
    same = np.flatnonzero((np.diff(words.hash) == 0) & (np.diff(words.doc) == 0)) + 1 if len(words.hash) else whole[:0]
    long = np.flatnonzero(words.end - words.start >= 8)
    _, first = np.unique(words.hash[long] ^ (words.doc[long].astype(np.uint64) * np.uint64(ODD)), return_index=True)
    again = np.delete(long, first)
    n_words = np.maximum(np.diff(words.first), 1)
    at = np.concatenate([doc[whole], words.doc[same], words.doc[again]])
    what = np.concatenate([bin_.astype(np.int64), np.full(len(same), FEATURES - 2), np.full(len(again), FEATURES - 1)])
    share = np.concatenate([1 / runs[doc[whole]], 1 / n_words[words.doc[same]], 1 / n_words[words.doc[again]]])
    total = np.bincount(at * FEATURES + what, share, minlength=len(texts) * FEATURES)
    return np.sqrt(total).astype(np.float32).reshape(-1, FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class GradeModel:
    """Shared ``weights`` and ordered ``thresholds``; grades run from 0 to ``len(thresholds)``.

    A feature counts up to ``most``, so no single one decides about an unusual text.
    """

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray, most: np.ndarray):
        self.weights, self.thresholds, self.most = weights.astype(np.float32), thresholds, most.astype(np.float32)

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """For each text the probability of grade 1 or better, 2 or better, and so on."""
        return _sigmoid((np.minimum(features(texts), self.most) @ self.weights)[:, None] - self.thresholds)


def fit_grades(x: np.ndarray, grade: np.ndarray, n_grades: int) -> GradeModel:
    """Maximum likelihood of the cumulative logistic model by gradient steps with momentum.

    Thresholds stay in order because all but the first are given as logarithms of gaps.
    """
    scale = np.sqrt((x**2).mean(axis=0)) + 1e-4
    x = np.minimum(x / scale, MOST).astype(np.float32)
    share = [(grade >= k).mean().clip(0.01, 0.99) for k in range(1, n_grades)]
    cuts = np.maximum.accumulate([-np.log(s / (1 - s)) for s in share] + np.arange(n_grades - 1) * 1e-3)
    start = np.concatenate([np.zeros(x.shape[1]), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    value, mean, square = start, np.zeros_like(start), np.zeros_like(start)
    n, d = x.shape
    for step in range(1, STEPS + 1):
        gaps = np.exp(value[d + 1 :])
        thresholds = np.cumsum(np.concatenate([value[d : d + 1], gaps]))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        total = x @ value[:d].astype(np.float32)
        below = _sigmoid(edges[None, :] - total[:, None])  # probability of a lower grade than each edge
        upper, lower = below[np.arange(n), grade + 1], below[np.arange(n), grade]
        likely = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        by_edge = np.bincount(grade + 1, -up, n_grades + 1) + np.bincount(grade, down, n_grades + 1)
        by_edge = by_edge[1:-1] / n
        onward = np.cumsum(by_edge[::-1])[::-1]
        slope = np.concatenate([x.T @ ((up - down) / n).astype(np.float32) + PENALTY * value[:d], onward[:1], onward[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value - 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    thresholds = np.cumsum(np.concatenate([value[d : d + 1], np.exp(value[d + 1 :])]))
    return GradeModel(value[:d] / scale, thresholds, MOST * scale)


def learn_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """A model from documents and their ratings ``key, grade``, with grades from 0 to ``n_grades - 1``."""
    rows = labelled_sample(docs, ratings.select(key, "grade").dropna(), sample_rows, key, text)

    def vectors(part: pa.RecordBatch) -> list:
        return [pa.array([row.tobytes() for row in features(part.column("text")).astype(np.float16)], pa.binary())]

    found = annotate(rows, "text", vectors, {"vector": "binary"}, ["grade"]).toArrow()  # SAMPLE_ROWS at most
    if not found.num_rows:
        even = -np.log(np.arange(n_grades - 1, 0, -1) / np.arange(1, n_grades))
        return GradeModel(np.zeros(FEATURES), even, np.ones(FEATURES))
    x = np.frombuffer(b"".join(found["vector"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit_grades(x, found["grade"].to_numpy().astype(np.int64), n_grades)


def grade_documents(docs: DataFrame, model: GradeModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, expected_grade, at_least``: the mean grade, and the chances of grade 1 or better, 2 or better, ..."""
    shared = Shared(docs.sparkSession, model)

    def grade(part: pa.RecordBatch) -> list:
        chances = shared.value.at_least(part.column(text))
        return [chances.sum(axis=1), pa.array(list(chances), pa.list_(pa.float64()))]

    return annotate(docs.select(key, text), text, grade, {"expected_grade": "double", "at_least": "array<double>"}, [key])
