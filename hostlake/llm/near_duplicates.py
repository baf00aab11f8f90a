"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets form a class, and one of
each class goes on. Independent trees then branch the classes: a node holds the classes that
share the minwise shingles chosen on the way to it. Nodes that are small enough are compared
exhaustively on full sets; larger ones branch further by the next minwise shingle. Two sets of
similarity s meet in a node of depth d of one tree with probability s**d, so TREES trees miss
a pair at the threshold 0.85 about once in four million at depth 1 and once in two thousand at
depth 3. Nodes that are still too large after all levels, as in huge groups of near copies, are
compared block by block, so none is cut short.

Defined results for unusual rows: a null or empty text, or one without words, has an empty set
and is linked with nothing. Repeated rows fall into one class. Rows without an id take part;
they represent their group only if no member has an id. Long texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.llm.scratch import saved
from hostlake.llm.words import NOT_SPACE, ODD, Words, annotate, free_name, mix, slices, window_hashes
from hostlake.operators.graph import connected_components

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
#: Independent trees, and the levels each may branch.
TREES = 8
LEVELS = 3
#: Most classes of a node that is compared as a whole, and most shingles they have together.
NODE_SIZE, NODE_SHINGLES = 1000, 4_000_000
#: Columns of the incidence matrix that are multiplied at once.
MATRIX_COLUMNS = 8192


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, grouped by text, and where each text's begin (``len + 1``)."""
    n_words = np.diff(words.first)
    at, found = [], []
    for length in range(1, size + 1):
        whole = window_hashes(words.hash, length)
        if length < size:  # a text with fewer words is one shingle
            first = words.first[:-1][n_words == length]
        else:
            first = np.arange(len(whole))
            first = first[first + size <= words.first[words.doc[: len(whole)] + 1]]
        at.append(first)
        found.append(whole[first])
    at, found = np.concatenate(at), np.concatenate(found)
    doc = words.doc[at]
    own = found ^ (doc.astype(np.uint64) * np.uint64(ODD))
    order = np.argsort(own)
    fresh = np.ones(len(own), bool)
    fresh[1:] = np.diff(own[order]) != 0
    chosen = np.sort(order[fresh])
    doc, found = doc[chosen], found[chosen]
    if len(doc) and (np.diff(doc) < 0).any():  # short texts come first
        order = np.argsort(doc, kind="stable")
        doc, found = doc[order], found[order]
    return found, np.searchsorted(doc, np.arange(len(n_words) + 1))


def _sketch(size: int, tokens: int):
    """Size, two digests and the minwise shingles of each document's set."""
    turns = mix(np.arange(1, tokens + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(part: pa.RecordBatch) -> list:
        found, first = shingles(Words(part.column("text"), NOT_SPACE, lower=True), size)
        n = np.diff(first)
        some = np.flatnonzero(n)
        begins = first[some]
        columns = np.zeros((len(n), tokens + 2), np.uint64)
        if len(some):
            columns[some, 0] = np.add.reduceat(mix(found), begins)
            columns[some, 1] = np.add.reduceat(mix(found ^ np.uint64(ODD)), begins)
            for k, turn in enumerate(turns):
                columns[some, k + 2] = np.minimum.reduceat(found * turn, begins)
        values = columns.view(np.int64)
        minwise = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * tokens, pa.int32()), pa.array(values[:, 2:].reshape(-1)))
        return [n, np.ascontiguousarray(values[:, 0]), np.ascontiguousarray(values[:, 1]), minwise]

    return sketch


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group; groups are joined by pairs of enough similarity."""
    n, size = len(sets), np.array([len(s) for s in sets])
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), size)
    shared = np.bincount(column, minlength=len(value)) > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [low, low + MATRIX_COLUMNS])
        held = np.zeros((n, min(MATRIX_COLUMNS, int(shared.sum()) - low)), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    group = np.full(n, -1)
    for k in range(n):
        if group[k] < 0:
            group[k], edge = k, np.array([k])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (group < 0))
                group[edge] = k
    return group


def _links(size: int, percent: int):
    """Links that join the similar documents of one node."""

    def compare(table: pa.Table) -> pa.Table:
        keys, sets = [], []
        for batch in table.select(["id", "text"]).combine_chunks().to_batches():
            for part in slices(batch, "text"):
                found, first = shingles(Words(part.column("text"), NOT_SPACE, lower=True), size)
                keys += part.column("id").to_pylist()
                sets += np.split(found, first[1:-1])
        own = dict(zip(keys, sets))  # repeated rows once
        keys = np.array(sorted(own), np.int64)
        group = similar_groups([own[k] for k in keys.tolist()], percent)
        joined = group != np.arange(len(keys))
        return pa.table({"src": keys[joined], "dst": keys[group[joined]]})

    return compare


def _nodes_to_compare(classes: DataFrame) -> DataFrame:
    """``leaf, id``: the classes of each node that is compared as a whole."""
    members = classes.select("id", "n_shingles", F.posexplode(F.slice("minwise", 1, TREES)).alias("tree", "token")).select(
        "id", "n_shingles", "tree", F.xxhash64("tree", "token").alias("node")
    )
    load = F.greatest(F.col("n") / NODE_SIZE, F.col("shingles") / NODE_SHINGLES)
    fits = (load <= 1) | (F.col("n") == 2)
    leaves = []
    for level in range(1, LEVELS + 1):
        nodes = members.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.bit_xor(F.xxhash64("id")).alias("who"))
        nodes = saved(nodes.filter("n > 1"), "nodes")
        # Trees often bring the same documents together; one such node is enough.
        small = nodes.filter(fits).groupBy("n", "who").agg(F.min("node").alias("node"))
        leaves.append(members.join(small, "node").select(F.col("node").alias("leaf"), "id"))
        large = nodes.filter(~fits)
        if large.isEmpty():
            break
        members = members.join(large, "node")
        if level < LEVELS:
            token = F.element_at("minwise", F.col("tree") + 1 + level * TREES)
            members = saved(
                members.join(classes.select("id", "minwise"), "id").select("id", "n_shingles", "tree", F.xxhash64("node", token).alias("node")), "members"
            )
        else:
            # Every pair of blocks is a node, so every pair of members meets.
            blocks = F.least("n", F.ceil(load * 2)).cast("int")
            own = F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")).cast("int")
            pairs = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
            members = members.withColumn("blocks", blocks).withColumn("own", own).select("id", "node", "own", pairs.alias("other"))
            leaves.append(members.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("leaf"), "id"))
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """For each document ``key, row, n_shingles, component_id, first_row``.

    ``component_id`` is the smallest key among the documents that links reach. ``row``
    identifies a row by its content; ``first_row`` is that of the group's representative.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    fields = {"n_shingles": "long", "digest_a": "long", "digest_b": "long", "minwise": "array<long>"}
    sets = saved(annotate(texts, "text", _sketch(shingle_words, TREES * LEVELS), fields, ["key", "row"]), "sets")
    best = F.struct(F.col("key").isNull().alias("none"), F.col("key"), F.col("row"))
    classes = saved(
        sets.filter("n_shingles > 0").groupBy("digest_a", "digest_b").agg(F.min("row").alias("id"), F.min(best).alias("best"), F.first("minwise").alias("minwise"), F.first("n_shingles").alias("n_shingles")),
        "classes",
    )
    nodes = _nodes_to_compare(classes)
    links = saved(
        nodes.join(texts.select(F.col("row").alias("id"), "text"), "id").groupBy("leaf").applyInArrow(_links(shingle_words, percent), "src long, dst long"),
        "links",
    )
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = classes.select("digest_a", "digest_b", "id", "best").join(connected_components(ends, links), "id", "left")
    groups = groups.withColumn("component", F.coalesce("component", "id"))
    first = groups.groupBy("component").agg(F.min("best").alias("first"))
    groups = groups.join(first, "component").select("digest_a", "digest_b", "first")
    return sets.join(groups, ["digest_a", "digest_b"], "left").select(
        F.col("key").alias(key),
        "row",
        "n_shingles",
        F.when(F.col("first").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("component_id"),
        F.coalesce("first.row", "row").alias("first_row"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One document of each group, with its columns as they are; a repeated row stays once."""
    row = free_name(docs, "row")
    groups = near_duplicate_groups(docs, key, text, **how)
    kept = groups.filter("row = first_row").select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, F.xxhash64(key, text)).join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
