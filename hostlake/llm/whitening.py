"""Embedding whitening from exact sums of products.

Entries become whole numbers. Each dimension of a slice of vectors is shifted to start at zero
and split into bit planes, whose bits for 64 vectors fill one word. The bits that two planes
have in common, weighted by both planes' values, add up to the exact sum of products of two
dimensions. Every vector also gets a leading constant 1, so the same sums hold the number of
vectors and the total of each dimension. The covariance is centred in whole numbers and only
then decomposed, so nothing is lost to rounding however many vectors there are.

Defined results for unusual rows: a vector that is null, is empty, holds a null, NaN or infinite
entry, or has another length than most vectors (the shorter one, if two are as common) is left
out. Repeated rows count each. Entries beyond 2**40 steps are held to that range. A direction
in which the vectors don't differ can't be scaled to unit variance: its whitened value is null.
No vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlake.llm.words import free_name

#: An entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 1024, 100_000
LARGEST = 1 << 40
COMPONENTS = 8
#: Vectors whose bit planes are multiplied at once.
SLICE_ROWS = 8192


@dataclass
class Whitening:
    """How to whiten a vector: totals by dimension, and one row of ``projection`` for each component."""

    n: int
    total: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    x = np.clip(np.floor(entries * STEPS), -LARGEST, LARGEST).astype(np.int64) + OFFSET
    return x.reshape(len(vectors), -1)


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of ``x``, as unbounded integers."""
    (n, dims), low = x.shape, x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((dims, bits, -(-n // 64) * 8), np.uint8)
    for b in range(bits):
        planes[:, b, : -(-n // 8)] = np.packbits(((shifted >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), axis=0).T
    words = planes.view(np.uint64)
    weights = np.array([1 << k for k in range(2 * bits - 1)], object)
    out = np.zeros((dims, dims), object)
    for d in range(dims):
        common = np.zeros((dims - d, 2 * bits - 1), np.int64)  # by the weight of both planes together
        for b in range(bits):
            common[:, b : b + bits] += np.bitwise_count(words[d, b] & words[d:]).sum(axis=-1, dtype=np.int64)
        out[d, d:] = out[d:, d] = common.astype(object) @ weights
    totals = (np.bitwise_count(words).sum(axis=-1, dtype=np.int64).astype(object) * weights[:bits]).sum(axis=1)
    shift = low.astype(object)
    return out + np.outer(shift, totals) + np.outer(totals, shift) + n * np.outer(shift, shift)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of products of a task's vectors, one row for each two dimensions."""
    out = 0
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            x = whole_numbers(batch.column(0).slice(at, SLICE_ROWS))
            out = out + products(np.hstack([np.ones((len(x), 1), np.int64), x]))
    if not isinstance(out, int):
        i, j = np.triu_indices(len(out))
        sums = pa.array([Decimal(int(v)) for v in out[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), sums], ["i", "j", "total"])


def _complete(vector: str) -> Column:
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad


def usable(df: DataFrame, vector: str) -> DataFrame:
    """The rows with complete vectors of the usual length, entries as doubles."""
    rows = df.withColumn(vector, F.col(vector).cast("array<double>")).filter(_complete(vector))
    usual = rows.groupBy(F.size(vector).alias("size")).count().agg(F.max(F.struct("count", -F.col("size")))).first()[0]
    return rows.filter(F.size(vector) == (-usual[1] if usual else 0))


def decompose(sums: np.ndarray, components: int) -> Whitening:
    """The whitening of vectors with these sums of products; the first row and column belong to the constant."""
    n, total, dims = int(sums[0, 0]), sums[0, 1:], len(sums) - 1
    centred = n * sums[1:, 1:] - np.outer(total, total)  # n * n times the covariance, still exact
    covariance = np.array([[int(v) / n**2 for v in row] for row in centred])
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    values, vectors = values[order], vectors[:, order].T
    flat = values <= dims * np.finfo(float).eps * max(values[0], np.finfo(float).tiny)
    projection = np.where(flat[:, None], np.nan, vectors / np.sqrt(np.where(flat, 1, values))[:, None])
    own = projection[~flat]
    error = np.abs(own @ covariance @ own.T - np.eye(len(own))).max(initial=0)
    explained = np.where(flat, 0, values) / max(np.trace(covariance), np.finfo(float).tiny)
    return Whitening(n, [int(v) for v in total], projection, explained, float(error))


def learn_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from all rows of ``vectors``, which must be ``usable``; None if there are none.

    What reaches the driver is one number for each two dimensions.
    """
    parts = vectors.select(vector).mapInArrow(_sums, "i long, j long, total decimal(38, 0)")
    rows = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return None
    sums = np.zeros((max(r["i"] for r in rows) + 1,) * 2, object)
    for r in rows:
        sums[r["i"], r["j"]] = sums[r["j"], r["i"]] = int(r["total"])
    return decompose(sums, components)


def squared_deviation(x: np.ndarray, model: Whitening) -> np.ndarray:
    """n * n times the squared distance of each vector from the mean, exact."""
    small = model.n * max(int(np.abs(x).max()), LARGEST >> 8) < 2**62
    apart = model.n * x.astype(np.int64 if small else object) - np.array(model.total, np.int64 if small else object)
    if x.shape[1] * int(np.abs(apart).max()) ** 2 >= 2**63:
        apart = apart.astype(object)
    return (apart**2).sum(axis=1)


def whiten(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, str, Whitening | None]:
    """The usable rows with a struct column, that column's name, and the whitening learned from them.

    Its fields: ``deviation``, n * n times the squared distance from the mean, as a whole
    number; ``whitened``, the values of the components, largest variance first.
    """
    name = free_name(df, "whitening")
    own = free_name(df, "vector")
    rows = usable(df.withColumn(own, F.col(vector)), own)
    model = learn_whitening(rows, own, components)
    kind = T.StructType.fromDDL("deviation decimal(38, 0), whitened array<double>")
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])
    if model is None:
        return df.sparkSession.createDataFrame([], schema), name, None

    carried = df.columns

    def project(batches):
        mean = np.array([v / model.n for v in model.total])
        for batch in filter(lambda b: b.num_rows, batches):
            x = whole_numbers(batch.column(own))
            far = pa.array([Decimal(int(v)) for v in squared_deviation(x, model)], pa.decimal128(38, 0))
            values = (x - mean) @ model.projection.T
            offsets = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), from_pandas=True))
            found = pa.StructArray.from_arrays([far, lists], ["deviation", "whitened"])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), found], [*carried, name])

    return rows.mapInArrow(project, schema), name, model
