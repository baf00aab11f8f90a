"""Benchmark decontamination: verbatim matches between test items and training documents.

Each slice of documents is a shard with a suffix array over its words. The suffixes of the test
items are looked up in it by binary search, those that begin with the same words together; the
hits give the documents, the places and the longest verbatim match. A suffix is only looked up
if the hash of its first words occurs in the shard, so a shard's cost hardly depends on the
number of items. Test items are broadcast in blocks of bounded size, one pass over the documents
for each block, so neither side has to fit in memory.

A match is ten consecutive words of an item, or the whole item if it has fewer. Defined results
for unusual rows: a null or empty text has no words, matches nothing and, as an item, is no
test. Items with equal ids count once; an item without an id marks words but isn't listed.
Repeated documents are judged one by one, alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.llm.scratch import Shared
from hostlake.llm.suffixes import SuffixArray
from hostlake.llm.words import ALPHANUMERIC, Words, annotate, free_name, window_hashes

#: Words of a match.
WINDOW = 10
#: Bytes of item text searched in one pass.
BLOCK_BYTES = 16_000_000


class TestItems:
    """The words of test items as small numbers, with the suffixes that can begin a match."""

    def __init__(self, ids: list[str | None], texts: list[str], window: int):
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        self.ids, self.window = ids, window
        self.vocabulary, numbers = np.unique(words.hash, return_inverse=True)
        length = np.diff(words.first)[words.doc]
        left = words.first[words.doc + 1] - np.arange(len(words.doc))
        begins = np.flatnonzero(left >= np.minimum(length, window))
        item, need = words.doc[begins], np.minimum(length, window)[begins]
        self.longest = int(length.max()) if len(length) else 0
        #: 0 stands for every word that no item has, and ends each item.
        self.words = np.zeros(len(words.doc) + len(texts) + 1, np.int64)
        self.words[np.arange(len(words.doc)) + words.doc] = numbers + 1
        start = begins + item
        # Many items, or places of one item, can begin with the same words; those are searched once.
        own = np.zeros(len(start), np.uint64)
        for size in np.unique(need):
            own[need == size] = window_hashes(self.words.astype(np.uint64), size)[start[need == size]] ^ np.uint64(size)
        #: The hash of each search's words, sorted.
        self.key, first, number = np.unique(own, return_index=True, return_inverse=True)
        self.start, self.need, self.sizes = start[first], need[first], np.unique(need)
        self.shortest = int(need.min()) if len(need) else 0
        #: The items of each search, as runs of ``item``.
        pairs = np.unique(np.stack([number, item]), axis=1) if len(item) else np.zeros((2, 0), np.int64)
        self.item, self.first_item = pairs[1], np.searchsorted(pairs[0], np.arange(len(first) + 1))
        order = SuffixArray(self.words, depth=self.longest + 1).order
        self.sorted = order[np.isin(order, start)]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def shared(self, text: np.ndarray, at: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words ``text`` from ``at`` on shares with the suffix in ``slot``, and whether it sorts after that."""
        begin, size = self.sorted[slot], np.zeros(len(at), np.int64)
        after, rest = np.zeros(len(at), bool), np.arange(len(at))
        while len(rest):
            ours, theirs = text[at[rest] + size[rest]], self.words[begin[rest] + size[rest]]
            after[rest] = ours > theirs
            rest = rest[(ours == theirs) & (ours > 0)]
            size[rest] += 1
        return size, after

    def longest_shared(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The most words that ``text`` from ``at`` on shares with any suffix: with a neighbour in sorted order."""
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.sorted))
        best = np.zeros(len(at), np.int64)
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            size, after = self.shared(text, at[open_], middle)
            best[open_] = np.maximum(best[open_], size)  # the search ends between the neighbours and meets both
            low[open_[after]] = middle[after] + 1
            high[open_[~after]] = middle[~after]
        return best


class Shard:
    """Suffix array of a slice of documents, over the runs of words that can hold a match."""

    def __init__(self, words: Words, tests: TestItems):
        numbers = tests.numbers(words.hash)
        known = np.concatenate([[False], numbers > 0, [False]])
        edge = np.flatnonzero(known[1:] != known[:-1])
        cuts = np.union1d(edge, words.first[1:-1])  # runs end with their document
        begin, end = cuts[:-1], cuts[1:]
        fit = (end - begin >= tests.shortest) & known[np.minimum(begin + 1, len(known) - 1)]
        begin, size = begin[fit], (end - begin)[fit]
        # Each run is followed by a 0, so that no match goes on into the next.
        offset = np.concatenate([[0], np.cumsum(size + 1)])
        self.place = np.arange(offset[-1]) - np.repeat(offset[:-1] - begin, size + 1)
        self.text = np.append(numbers, 0)[self.place]
        self.text[offset[1:] - 1] = 0
        self.suffixes = SuffixArray(self.text, depth=tests.longest).order

    def likely(self, tests: TestItems) -> np.ndarray:
        """The searches whose words' hash occurs in the shard."""
        words, found = self.text.astype(np.uint64), []
        for size in tests.sizes:
            own = window_hashes(words, size) ^ np.uint64(size)
            at = np.minimum(np.searchsorted(tests.key, own), len(tests.key) - 1)
            found.append(at[tests.key[at] == own])
        return np.unique(np.concatenate(found))

    def bound(self, tests: TestItems, searches: np.ndarray, after: bool) -> np.ndarray:
        """For each search, the first slot whose suffix is not below its words (or is above them)."""
        start, need = tests.start[searches], tests.need[searches]
        low = np.zeros(len(searches), np.int64)
        high = np.full(len(searches), len(self.suffixes), np.int64)
        last = len(self.text) - 1
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            below = np.full(len(open_), after)
            rest, k = np.arange(len(open_)), 0
            while len(rest := rest[need[open_[rest]] > k]):
                ours = self.text[np.minimum(self.suffixes[middle[rest]] + k, last)]
                theirs = tests.words[start[open_[rest]] + k]
                below[rest[ours != theirs]] = (ours < theirs)[ours != theirs]
                rest, k = rest[ours == theirs], k + 1
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        return low

    def matches(self, tests: TestItems) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``search, first word, words, longest`` of every match; ``longest`` is how far the words go on alike."""
        searches = self.likely(tests)
        low, high = self.bound(tests, searches, False), self.bound(tests, searches, True)
        count = high - low
        slot = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        search = np.repeat(searches, count)
        at, need = self.suffixes[slot], tests.need[search]
        places, back = np.unique(at, return_inverse=True)
        shared = tests.longest_shared(self.text, places)[back]
        return search, self.place[at], need, np.where(shared >= tests.window, shared, need)


def search(words: Words, tests: TestItems) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every match in a slice of documents, as ``Shard.matches`` gives them."""
    none = np.zeros(0, np.int64)
    if not len(words.hash) or not len(tests.start):
        return none, none, none, none
    shard = Shard(words, tests)
    return shard.matches(tests) if len(shard.text) else (none, none, none, none)


def items_found(doc: np.ndarray, search: np.ndarray, tests: TestItems) -> np.ndarray:
    """Distinct pairs of document and item, sorted, as two rows; items without an id are left out."""
    if not len(doc):
        return np.zeros((2, 0), np.int64)
    doc, search = np.unique(np.stack([doc, search]), axis=1)
    count = tests.first_item[search + 1] - tests.first_item[search]
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(tests.first_item[search], count)
    pairs = np.unique(np.stack([np.repeat(doc, count), tests.item[place]]), axis=1)
    return pairs[:, [tests.ids[i] is not None for i in pairs[1]]]


def _lists(owner: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Lists by owner of values that are sorted by owner."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _item_blocks(items: DataFrame, item: str, text: str, block_bytes: int) -> tuple[int, Iterator[tuple[list, list]]]:
    """How many blocks the items fill, and each block's ids and texts, of about ``block_bytes``."""
    items = items.select(F.col(item).cast("string").alias("id"), F.col(text).alias("text")).filter("length(text) > 0")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))

    def read():
        for block in range(blocks):
            rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
            yield [r["id"] for r in rows], [r["text"] for r in rows]

    return blocks, read()


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, str]:
    """``docs`` (its columns ``keep``) with a struct column, and that column's name.

    Its fields: ``n_words``; ``spans``, the places (first word, end) that matches cover;
    ``items``, the ids of the items found; ``longest``, words of the longest match.
    """
    spark, keep = docs.sparkSession, docs.columns if keep is None else keep
    found = free_name(docs, "matches")
    kind = "struct<n_words: bigint, spans: array<struct<first: bigint, end: bigint>>, items: array<string>, longest: bigint>"
    out = docs.withColumn(found, F.lit(None).cast(kind))
    n_blocks, blocks = _item_blocks(items, item, item_text, block_bytes)
    for number, (ids, texts) in enumerate(blocks, 1):
        shared = Shared(spark, TestItems(ids, texts, window))

        def look(part: pa.RecordBatch, shared=shared) -> list:
            tests = shared.value
            words = Words(part.column(text), ALPHANUMERIC, lower=True)
            n = part.num_rows
            number, place, size, reach = search(words, tests)
            doc = words.doc[place]
            longest = np.zeros(n, np.int64)
            np.maximum.at(longest, doc, reach)
            pairs = items_found(doc, number, tests)
            names = pa.array([tests.ids[i] for i in pairs[1]], pa.string())
            steps = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(steps, place, 1)
            np.add.at(steps, place + size, -1)
            hit = np.concatenate([[False], np.cumsum(steps)[:-1] > 0, [False]])
            begins, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
            # A covered run can reach from one document into the next.
            cuts = words.first[1:-1][hit[words.first[1:-1]] & hit[words.first[1:-1] + 1]] if n > 1 else begins[:0]
            begins, ends = np.union1d(begins, cuts), np.union1d(ends, cuts)
            owner = words.doc[begins] if len(begins) else begins
            spans = pa.StructArray.from_arrays([pa.array(begins - words.first[owner]), pa.array(ends - words.first[owner])], ["first", "end"])
            columns = [np.diff(words.first), _lists(owner, n, spans), _lists(pairs[0], n, names), longest]
            return [pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], ["n_words", "spans", "items", "longest"])]

        block = free_name(out, "block")
        carried = [*docs.columns, found] if number < n_blocks else [*keep, found]
        out = annotate(out, text, look, {block: kind}, carried)
        old, new = F.col(found), F.col(block)
        merged = F.struct(
            new["n_words"].alias("n_words"),
            F.concat(F.coalesce(old["spans"], F.array()), new["spans"]).alias("spans"),
            F.array_distinct(F.concat(F.coalesce(old["items"], F.array()), new["items"])).alias("items"),
            F.greatest(old["longest"], new["longest"]).alias("longest"),
        )
        out = out.withColumn(found, merged if number > 1 else new).drop(block)
    return out, found


def covered_words(spans: F.Column) -> F.Column:
    """How many words the spans cover together; they may overlap."""
    zero = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    total = F.aggregate(
        F.array_sort(spans),
        zero,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["first"]))).cast("bigint").alias("n"),
        ),
    )
    return total["n"]


def contamination_report(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """For each document its words, the words inside matches, the items found and the longest match."""
    out, found = find_matches(docs.select(key, text), items, text, [key], **how)
    hits = F.col(found)
    return out.select(
        key,
        hits["n_words"].alias("n_words"),
        covered_words(hits["spans"]).alias("n_hit"),
        F.array_sort(F.array_distinct(hits["items"])).alias("items"),
        hits["longest"].alias("longest_match"),
        hits["spans"].alias("spans"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **how) -> DataFrame:
    """The documents without any match, with their columns as they are."""
    out, found = find_matches(docs, items, text, **how)
    return out.filter(F.size(F.col(found)["spans"]) == 0).select(*docs.columns)
