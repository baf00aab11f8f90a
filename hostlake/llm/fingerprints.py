"""Near-duplicate documents by SimHash fingerprints and the pigeonring principle.

A fingerprint has 64 bits; a bit is 1 if it is set in more than half of the hashes of a text's
word shingles. Two documents are linked if their fingerprints differ in at most DISTANCE bits.

The bits are cut into a ring of 2 * DISTANCE + 1 segments. If two fingerprints differ in few
enough bits, then a chain of segments starts somewhere on the ring whose differences, added up
segment by segment, never exceed the chain's share of the allowed bits. Its first two segments
have to be equal, so they are the key that brings candidates together; the longer chains prune
candidates before all bits are compared. Fingerprints with equal keys form a node. The bits
that a large node leaves open are cut into a ring again, until its parts are small: after four
rings so few bits are open that no node can be large. Equal fingerprints count once in all this.

Defined results for unusual rows: a null or empty text, or one without words, has fingerprint
zero and is linked like any other. Repeated rows share their fingerprint. Rows without an id
take part, and their group is named after its smallest id; it has none if no member has one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.llm.scratch import saved
from hostlake.llm.words import NOT_SPACE, Words, annotate, sums_between
from hostlake.operators.graph import connected_components

SHINGLE_WORDS = 3
#: Seed of the shingles' XXH64 hashes.
SEED = 42
BITS = 64
DISTANCE = 2
#: Fingerprints of a node that are compared as they are; larger nodes are split.
NODE_SIZE = 1000
#: Nodes are compared in buckets of about so many fingerprints.
BUCKET_ROWS = 50_000
#: Links held before those within one group are reduced.
HELD_LINKS = 1_000_000
#: Shingles hashed at once.
HASHED = 1 << 16


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each text's shingles, repeats included, and where each text's begin (``len + 1``)."""
    # All words with one space after each, so that a shingle is one span of bytes.
    length = words.end - words.start
    end = np.cumsum(length + 1) - 1
    joined = np.full(len(end) + int(length.sum()), 0x20, np.uint8)
    in_word = np.ones(len(joined), bool)
    in_word[end] = False
    joined[in_word] = words.data[words.inside]
    joined[(joined >= 0x41) & (joined <= 0x5A)] += 0x20
    n_words = np.diff(words.first)
    n = np.where(n_words > size, n_words - size + 1, np.minimum(n_words, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(n)), n)
    begin = np.arange(first[-1]) - first[doc] + words.first[doc]
    last = np.minimum(begin + size, words.first[doc + 1]) - 1
    spans, out = joined.tobytes(), np.zeros(first[-1], np.uint64)
    for at in range(0, len(out), HASHED):
        part = slice(at, at + HASHED)
        edges = zip((end - length)[begin[part]].tolist(), end[last[part]].tolist())
        out[part] = [xxhash.xxh64_intdigest(spans[a:b], SEED) for a, b in edges]
    return out, first


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits that are set in more than half of them."""
    out, n = np.zeros(len(first) - 1, np.uint64), np.diff(first)
    for bit in range(BITS):
        own = np.uint64(bit)
        out |= (2 * sums_between((hashes >> own & np.uint64(1)).astype(np.int64), first) > n).astype(np.uint64) << own
    return out


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key, fingerprint`` of each document; the fingerprint's 64 bits stand in a long."""

    def digest(part: pa.RecordBatch) -> list:
        return [majority_bits(*shingle_hashes(Words(part.column("text"), NOT_SPACE, lower=True), shingle_words)).view(np.int64)]

    return annotate(docs.select(F.col(key).alias(key), F.col(text).alias("text")), "text", digest, {"fingerprint": "long"}, [key])


class Ring:
    """The open bits of a node, cut into segments, and the chains that start at each segment.

    ``keys``: for each start, the bits of the chain's segments that have to be equal;
    ``chains``: for each start, the bits of each longer chain and how many of them may differ.
    """

    def __init__(self, open_bits: list[int], distance: int):
        n = 2 * distance + 1
        parts = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(open_bits, int), n)]
        chain = lambda start, size: sum(parts[(start + k) % n] for k in range(size))
        self.keys = [chain(start, 2) for start in range(n)]
        self.chains = [[(chain(start, size), size * distance // n) for size in range(3, n + 1)] for start in range(n)]


def rings(level: int, distance: int) -> list[Ring]:
    """The rings of a level: one for each way through the levels above."""
    open_bits = [list(range(BITS))]
    for _ in range(level):
        open_bits = [[b for b in bits if not key >> b & 1] for bits in open_bits for key in Ring(bits, distance).keys]
    return [Ring(bits, distance) for bits in open_bits]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def branch(members: DataFrame, level: int, distance: int) -> DataFrame:
    """``fingerprint, way, node``: each fingerprint in the nodes of its keys.

    ``way`` numbers the starts chosen so far; ``node`` stands for the way and all equal bits.
    """
    keys = [_signed(key) for ring in rings(level, distance) for key in ring.keys]
    starts = 2 * distance + 1
    chosen = F.explode(F.sequence(F.col("way") * starts, F.col("way") * starts + (starts - 1)))
    out = members.select("fingerprint", F.col("node").alias("above"), chosen.alias("way"))
    key = F.get(F.lit(keys).cast("array<long>"), F.col("way"))
    return out.select("fingerprint", "way", F.xxhash64("above", "way", F.col("fingerprint").bitwiseAND(key)).alias("node"))


def group_links(left: list[np.ndarray], right: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each member of a group but the first, which the links lead to; there are ``n`` places."""
    group = np.arange(n)
    left, right = np.concatenate([group[:0], *left]), np.concatenate([group[:0], *right])
    while (group[left] != group[right]).any():
        lower = np.minimum(group[left], group[right])
        np.minimum.at(group, left, lower)
        np.minimum.at(group, right, lower)
    joined = np.flatnonzero(group != np.arange(n))
    return group[joined], joined


def similar_in_nodes(node: np.ndarray, way: np.ndarray, prints: np.ndarray, level: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links, by position, that join the similar fingerprints of each node; ``node`` is sorted."""
    chains = [chain for ring in rings(level, distance) for chain in ring.chains]
    bits = np.array([[c[0] for c in chain] for chain in chains], np.uint64)
    budget = np.array([[c[1] for c in chain] for chain in chains])
    left, right, at = [], [], np.arange(len(node))
    for step in range(1, len(node)):
        at = at[at + step < len(node)]
        at = at[node[at] == node[at + step]]
        if not len(at):
            break
        near, differ = at, prints[at] ^ prints[at + step]
        for k in range(budget.shape[1]):
            fits = np.bitwise_count(differ & bits[way[near], k]) <= budget[way[near], k]
            near, differ = near[fits], differ[fits]
        fits = np.bitwise_count(differ) <= distance
        left.append(near[fits])
        right.append(near[fits] + step)
        if sum(map(len, left)) > HELD_LINKS:
            left, right = ([side] for side in group_links(left, right, len(node)))
    return group_links(left, right, len(node))


def _links(members: DataFrame, level: int, distance: int) -> DataFrame:
    """``src, dst``: links that join the similar fingerprints of each node."""

    def link(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("node")
        node, way, prints = (bucket.column(c).to_numpy() for c in ("node", "way", "fingerprint"))
        src, dst = similar_in_nodes(node, way, prints.view(np.uint64), level, distance)
        return pa.table({"src": prints[src], "dst": prints[dst]})

    buckets = members.count() // BUCKET_ROWS + 1
    return members.groupBy(F.pmod("node", F.lit(buckets)).alias("bucket")).applyInArrow(link, "src long, dst long")


def similar_fingerprints(prints: DataFrame, distance: int = DISTANCE, node_size: int = NODE_SIZE) -> DataFrame:
    """``src, dst``: links that join all distinct ``fingerprint``s of enough similarity to groups."""
    members, links = prints.select("fingerprint", F.lit(0).alias("way"), F.lit(0).cast("long").alias("node")), []
    level = 0
    while True:
        members = saved(branch(members, level, distance), "members")
        large = saved(members.groupBy("node").count().filter(F.col("count") > node_size).select("node"), "large")
        last = large.isEmpty()
        links.append(saved(_links(members if last else members.join(large, "node", "left_anti"), level, distance), "links"))
        if last:
            return reduce(DataFrame.union, links)
        members, level = members.join(large, "node", "left_semi"), level + 1


def fingerprint_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """For each document ``key, fingerprint, component_id``: the smallest key that links reach."""
    found = saved(fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = saved(found.groupBy("fingerprint").agg(F.min(key).alias("smallest")), "distinct")
    links = similar_fingerprints(distinct, distance)
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = distinct.join(connected_components(ends, links), F.col("fingerprint") == F.col("id"), "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return found.join(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")
