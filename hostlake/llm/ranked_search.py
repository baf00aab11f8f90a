"""Ranked lexical search by the Best Position Algorithm.

Every query term has an impact list: the documents that hold it, by what the term adds to their
scores. All lists of a query are read from the top, some positions at a time. Each document that
turns up is scored at once by direct access to the other lists, and its position in each of them
counts as seen. A list's best position is the last one before which every position was seen; the
impacts at the best positions add up to a bound for all documents not seen yet. A query stops
when that bound is strictly below its k-th score, so documents with equal scores are all seen.

Documents are searched in shards, with term weights from the whole collection; a query's k-th
score goes on from one shard of a task to the next. Queries are sent to the tasks in blocks of
bounded size, with one pass over the texts for each block.

A term's impact grows with its rarity and, less and less, with its occurrences in the document;
long documents need more of them. All of it is whole numbers, so scores are exact and reruns agree.

Defined results for unusual rows: a null or empty text has no terms; such a document is found by
no query and doesn't count, and such a query finds nothing. Queries equal in id and text count
once. Repeated documents have ranks of their own. Equal scores are ranked by ascending key, null last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlake.llm.scratch import Shared, saved
from hostlake.llm.words import ALPHANUMERIC, Words, annotate

TOP = 10
#: Bytes of query text searched in one pass.
BLOCK_BYTES = 1_000_000
#: Documents of a shard, and the most pairs of document and term that direct access covers.
SHARD_DOCS, SHARD_CELLS = 4096, 1 << 24
#: Positions read from each list in the first round; each further round reads twice as many.
FIRST_ROUND = 32


class Queries:
    """The distinct terms of some queries as hashes, and each query's terms with their repeats."""

    def __init__(self, texts: list[str]):
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        self.vocabulary, number = np.unique(words.hash, return_inverse=True)
        self.terms = [np.unique(number[a:b], return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]


class Impacts:
    """Impact lists of a shard: postings by term, highest impact first."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        #: Where a document stands among the postings of a term; -1 if it lacks the term.
        self.place = np.full((n_terms, n_docs), -1, np.int32)
        self.place[term[order], self.doc] = np.arange(len(order))

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with their scores, among them all that reach both ``least`` and the k-th score."""
        low, high = self.first[terms], self.first[terms + 1]
        seen, known = np.zeros(len(self.doc), bool), np.zeros(self.n_docs, bool)
        best, depth, size = low.copy(), 0, FIRST_ROUND
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            at = low[:, None] + np.arange(depth, depth + size)
            fresh = np.zeros(self.n_docs, bool)
            fresh[self.doc[at[at < high[:, None]]]] = True
            new = np.flatnonzero(fresh & ~known)
            known |= fresh
            slots = self.place[terms[:, None], new]
            held = slots >= 0
            seen[slots[held]] = True
            docs = np.concatenate([docs, new])
            scores = np.concatenate([scores, (self.impact[slots] * held * repeats[:, None]).sum(axis=0)])
            for t in np.flatnonzero(best < high):
                ahead = seen[best[t] : high[t]]
                gap = int(ahead.argmin())
                best[t] = high[t] if ahead[gap] else best[t] + gap
            unread = best < high
            bound = int((self.impact[best[unread] - 1] * repeats[unread]).sum())
            kth = int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
            if not unread.any() or bound < max(kth, least):
                return docs, scores
            depth, size = depth + size, 2 * size


def _postings(docs: DataFrame, queries: Shared, key: str, text: str) -> DataFrame:
    """``key, n_terms, terms, counts``: the length of each document and its query terms with their occurrences."""

    def count(part: pa.RecordBatch) -> list:
        vocabulary = queries.value.vocabulary
        words = Words(part.column("text"), ALPHANUMERIC, lower=True)
        number = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
        found = vocabulary[number] == words.hash
        pairs, counts = np.unique(words.doc[found] * len(vocabulary) + number[found], return_counts=True)
        doc, term = np.divmod(pairs, len(vocabulary))
        first = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32())
        return [np.diff(words.first), *(pa.ListArray.from_arrays(first, pa.array(x, pa.int32())) for x in (term, counts))]

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return annotate(texts, "text", count, {"n_terms": "long", "terms": "array<int>", "counts": "array<int>"}, ["key"])


def _searcher(queries: Shared, weights: np.ndarray, n_docs: int, all_terms: int, k: int):
    """The best documents of a task's shards for each query: ``query, score, key``."""
    rows = max(1, min(SHARD_DOCS, SHARD_CELLS // len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, top, kind = queries.value.terms, {}, None
        for shard in (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows)):
            key, kind = shard.column("key"), shard.column("key").type
            rank = np.argsort(pc.sort_indices(key, null_placement="at_end").to_numpy())
            doc = pc.list_parent_indices(shard.column("terms")).to_numpy()
            term, count = (shard.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 100 - 75 + 75 * shard.column("n_terms").to_numpy() * n_docs // all_terms
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[doc]))
            some = impact > 0
            lists = Impacts(doc[some], term[some], impact[some], shard.num_rows, len(weights))
            for query, (own, repeats) in enumerate(terms):
                old = top.get(query, [])
                docs, scores = lists.best(own, repeats, k, -old[-1][0] if len(old) == k else 0)
                order = np.lexsort((rank[docs], -scores))[:k]
                order = order[scores[order] > 0]
                keys = key.take(pa.array(docs[order])).to_pylist()
                new = [(-score, x is None, x) for score, x in zip(scores[order].tolist(), keys)]
                top[query] = sorted(old + new, key=lambda r: r[:2] if r[1] else r)[:k]
        found = [(query, -score, key) for query, best in top.items() for score, _, key in best]
        if found:
            query, score, key = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(score, pa.int64()), pa.array(key, kind)], ["query", "score", "key"])

    return search


def _blocks(queries: DataFrame, block_bytes: int) -> Iterator[list]:
    """Rows of ``id, text`` in blocks of about ``block_bytes`` of text."""
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        yield queries.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP,
    key: str = "doc_id",
    text: str = "text",
    query: str = "item_id",
    query_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``query, rank, key, score``: the ``k`` highest-scoring documents of each query."""
    spark = docs.sparkSession
    ids = queries.select(F.col(query).alias("id"), F.col(query_text).alias("text")).filter("length(text) > 0").distinct()
    key_type, id_type = docs.schema[key].dataType, ids.schema["id"].dataType
    best = _struct(query=T.IntegerType(), score=T.LongType(), key=key_type)
    parts = [spark.createDataFrame([], _struct(id=id_type, rank=T.IntegerType(), key=key_type, score=T.LongType()))]
    for rows in _blocks(ids, block_bytes):
        block = Queries([r["text"] for r in rows])
        if not len(block.vocabulary):
            continue
        shared = Shared(spark, block)
        postings = saved(_postings(docs, shared, key, text), "postings")
        n_docs, all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        if not n_docs:
            break
        holders = np.zeros(len(block.vocabulary), np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        found = postings.mapInArrow(_searcher(shared, weights, n_docs, all_terms, k), best)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        numbered = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], _struct(query=T.IntegerType(), id=id_type))
        parts.append(saved(ranked.join(F.broadcast(numbered), "query").select("id", "rank", "key", "score"), "ranked"))
    return reduce(DataFrame.union, parts).select(F.col("id").alias(query), "rank", F.col("key").alias(key), "score")
