"""Language-model scores from a Bloom filter of quantised n-gram counts.

All words and word pairs of the training texts are counted. The filter holds each gram once for
every power of two up to its count, so repeated membership probes give the count's magnitude in
a few bits. It grows with the number of grams, so none stays out. It is broadcast in blocks of
bounded size, one pass over the texts for each block; what a pass finds goes on with the texts.
The score of a text is the sum of log10 probabilities that mix pair and word frequencies.

Beside it stands a base score from exact word counts. Grams travel to their counting task as
packed arrays: frequent words summed by slice, all others with the documents they stand in, so
no task sees more than a bounded share of one word.

Defined results for unusual rows: a null or empty text is one end mark. Repeated rows count as
often as they occur and get the same scores. Without training texts all counts are 0. Texts are
read whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlake.llm.sampling import bounded_sample
from hostlake.llm.scratch import Shared, delete_own
from hostlake.llm.words import NOT_SPACE, ODD, Words, annotate, mix, slices
from hostlake.session import fresh_folder

END, BEGIN = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Most bits of the filter in one broadcast, and bits it needs for each entry at the wanted error rate.
FILTER_BITS = 1 << 28
BITS_PER_ENTRY, PROBES = 8, 5
#: Text bytes whose grams one counting task holds.
PART_BYTES = 12_000_000
#: Text bytes whose grams a task sends together.
SENT_BYTES = 32_000_000
#: Texts that tell which words are frequent; a word in so many of them is summed by slice.
ROUTING_ROWS, ROUTING_TEXTS = 4_000, 4
#: Weight of pair frequencies against word frequencies.
PAIR_WEIGHT = 0.2
#: About how often a gram of each level occurs: never, once, or the middle of a range between powers of two.
LEVEL_COUNTS = np.concatenate([[0.0, 1.0], 1.45 * 2.0 ** np.arange(1, 255)])


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def pack(values: np.ndarray, size: int) -> bytes:
    """The ``size`` low bytes of each number."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]).tobytes()


def unpack(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(-1, size)
    return out.reshape(-1).view("<u8")


#: Bytes that identify a gram and a word within their part.
GRAM_BYTES, WORD_BYTES = 5, 6
LOW_GRAM = np.uint64((1 << 8 * GRAM_BYTES) - 1)


class Tokens:
    """The words of a slice of texts, lower-cased, each text followed by an end mark."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, NOT_SPACE, lower=True)
        n = len(words.first) - 1
        self.first = words.first + np.arange(n + 1)
        self.token = np.full(self.first[-1], END)
        self.token[np.arange(len(words.hash)) + words.doc] = words.hash
        self.doc = np.repeat(np.arange(n), np.diff(self.first))
        self.previous = np.concatenate([[BEGIN], self.token[:-1]])[: len(self.token)]
        self.previous[self.first[:-1]] = BEGIN
        self.pair = mix(self.previous * np.uint64(ODD) + self.token)

    def grams(self) -> np.ndarray:
        """Each word followed by its pair with the word before."""
        return np.stack([self.token, self.pair], axis=1).reshape(-1)


def _find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[at] == values, at


def _level(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1]


def _probe(part_key: np.ndarray, level: int, number: int, bits: np.ndarray | int) -> np.ndarray:
    seed = np.uint64((level * 64 + number + 1) * ODD % 2**64)
    return ((mix(part_key ^ seed) >> np.uint64(32)) * np.asarray(bits, np.uint64)) >> np.uint64(32)


def filter_segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The part's piece of the filter, as large as its entries need."""
    levels = _level(counts)
    bits = max(8, int(levels.sum()) * BITS_PER_ENTRY)
    on = np.zeros(bits, np.uint8)
    level = 1
    while len(keys):
        for number in range(PROBES):
            on[_probe(keys, level, number, bits)] = 1
        level += 1
        keys, levels = keys[levels >= level], levels[levels >= level]
    return np.packbits(on, bitorder="little").tobytes()


class FilterBlock:
    """The filter's pieces for the parts from ``first`` on, in one array."""

    def __init__(self, pieces: list[bytes], first: int, parts: int):
        self.segments = np.frombuffer(b"".join(pieces), np.uint8)
        self.start = np.cumsum([0, *map(len, pieces)])
        self.first, self.parts = first, parts

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each gram that belongs to the block, in order; 0 if it was not counted."""
        part = part_of(grams, self.parts).astype(np.int64) - self.first
        mine = (part >= 0) & (part < len(self.start) - 1)
        grams, back = np.unique(grams[mine], return_inverse=True)
        part = part_of(grams, self.parts).astype(np.int64) - self.first
        start, bits, key = self.start[part], 8 * np.diff(self.start)[part], grams & LOW_GRAM
        out = np.zeros(len(grams), np.uint8)
        rest, level = np.arange(len(grams)), 1
        while len(rest):
            for number in range(PROBES):
                bit = _probe(key[rest], level, number, bits[rest]).astype(np.int64)
                rest = rest[(self.segments[start[rest] + (bit >> 3)] >> (bit & 7)) & 1 > 0]
            out[rest] = level
            level += 1
        return out[back]


@dataclass
class WordCounts:
    """Exact counts of the frequent words, and totals."""

    frequent: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int

    def score(self, tokens: Tokens, levels: np.ndarray) -> list[np.ndarray]:
        """By text: tokens, the frequent words' part of the base score, how many those are, the model's score.

        ``levels`` has the level of each of ``tokens.grams()``.
        """
        common, at = _find(self.frequent, tokens.token)
        exact = np.where(common, self.counts[at], 0)
        word = np.where(common, exact, LEVEL_COUNTS[levels[::2]])
        before = np.concatenate([[0.0], word[:-1]])[: len(word)]
        before[tokens.first[:-1]] = self.counts[_find(self.frequent, np.array([END]))[1][0]]
        pair = np.minimum(LEVEL_COUNTS[levels[1::2]], np.minimum(before, word))
        alone = (word + 1) / (self.n_tokens + self.n_distinct + 1)
        chance = (1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * pair / np.maximum(before, 1)
        by_text = lambda values: np.add.reduceat(values, tokens.first[:-1]) if len(tokens.first) > 1 else values[:0]  # every text has a token
        return [np.diff(tokens.first), by_text(np.log10(exact + 1.0)), by_text((exact > 0).astype(np.int64)), by_text(np.log10(chance))]


def _frequent_words(rows: DataFrame) -> np.ndarray:
    """Words in many texts of a sample; they only decide how counts travel."""

    def distinct(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = Tokens(part.column("text"))
                _, first = np.unique(tokens.token ^ (tokens.doc.astype(np.uint64) * np.uint64(ODD)), return_index=True)
                token, n = np.unique(tokens.token[first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])

    sample = bounded_sample(rows.select("row", "text"), ROUTING_ROWS, "row")
    found = sample.mapInArrow(distinct, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).filter(F.col("n") >= ROUTING_TEXTS)
    tokens = found.select("token").toArrow()["token"].to_numpy()  # bounded by the sample
    return np.union1d(tokens.view(np.uint64), [END])


def _packed_grams(shared, parts: int):
    """For each part, the pairs and frequent words with counts, and its other words by document."""

    def pack_slice(piece: pa.RecordBatch, packs: dict[int, list]) -> None:
        tokens = Tokens(piece.column("text"))
        rows = piece.column("row").to_numpy()
        learn = piece.column("learn").to_numpy(zero_copy_only=False).astype(bool)
        common, _ = _find(shared.value, tokens.token)
        grams, n = np.unique(np.concatenate([tokens.pair[learn[tokens.doc]], tokens.token[common & learn[tokens.doc]]]), return_counts=True)
        # Sorted grams are sorted by part, too.
        gram_cuts = np.searchsorted(part_of(grams, parts), np.arange(parts + 1))
        rare, doc = tokens.token[~common], tokens.doc[~common]
        order = np.lexsort([doc, part_of(rare, parts)])
        rare, doc = rare[order], doc[order]
        rare_cuts = np.searchsorted(part_of(rare, parts), np.arange(parts + 1))
        for part in np.flatnonzero(np.diff(gram_cuts) + np.diff(rare_cuts)).tolist():
            a, b = gram_cuts[part : part + 2]
            c, d = rare_cuts[part : part + 2]
            owners, counts = np.unique(doc[c:d], return_counts=True)
            packs.setdefault(part, []).append((
                pack(grams[a:b], GRAM_BYTES), n[a:b].astype("<u4").tobytes(), pack(rare[c:d], WORD_BYTES),
                rows[owners].astype("<i8").tobytes(), counts.astype("<u4").tobytes(), learn[owners].tobytes(),
            ))

    def packed(packs: dict[int, list]) -> pa.RecordBatch:
        columns = zip(*([b"".join(c) for c in zip(*pieces)] for pieces in packs.values()))
        return pa.RecordBatch.from_arrays([pa.array(list(packs), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], PACKED)

    def send(batches):
        packs, size = {}, 0
        for batch in batches:
            for piece in slices(batch, "text"):
                pack_slice(piece, packs)
                size += piece.nbytes
                if size > SENT_BYTES:
                    yield packed(packs)
                    packs, size = {}, 0
        if packs:
            yield packed(packs)

    return send


PACKED = ["part", "grams", "gram_counts", "words", "rows", "row_words", "row_learns"]
COUNTED = "kind string, id bigint, n bigint, n_distinct bigint, data binary"
#: What one part knows of a document.
SHARE = np.dtype([("row", "<i8"), ("known", "<u4"), ("log_sum", "<f8")])


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values, first)


def _count_part(shared, parts: int):
    """Exact counts of one part: its piece of the filter, its frequent words, and its share of each document."""

    def count(table: pa.Table) -> pa.Table:
        joined = {c: b"".join(table[c].to_pylist()) for c in PACKED[1:]}
        part = table["part"][0].as_py()
        grams, n = _sums(unpack(joined["grams"], GRAM_BYTES), np.frombuffer(joined["gram_counts"], "<u4").astype(np.int64))
        words = unpack(joined["words"], WORD_BYTES)
        size = np.frombuffer(joined["row_words"], "<u4")
        learns = np.repeat(np.frombuffer(joined["row_learns"], bool), size)
        distinct, at = np.unique(words, return_inverse=True)
        seen = np.bincount(at, learns, minlength=len(distinct)).astype(np.int64)
        mine = shared.value[part_of(shared.value, parts) == part]
        if len(grams):
            found, place = _find(grams, mine & LOW_GRAM)
            common = np.where(found, n[place], 0)
        else:
            common = np.zeros(len(mine), np.int64)
        learned = seen > 0
        keys, counts = np.concatenate([grams, distinct[learned] & LOW_GRAM]), np.concatenate([n, seen[learned]])
        totals = [int(common.sum() + seen.sum()), int((common > 0).sum() + learned.sum())]

        each = np.frombuffer(joined["rows"], "<i8")
        owner = np.repeat(np.arange(len(each)), size)
        row, where = np.unique(each, return_inverse=True)
        log_sum = np.bincount(where[owner], np.log10(seen[at] + 1.0), minlength=len(row))
        known = np.bincount(where[owner], learned[at], minlength=len(row)).astype(np.int64)
        some = known > 0
        row, known, log_sum = row[some], known[some], log_sum[some]
        # Shares of documents travel on in packs, each to the task that sums its documents.
        target = part_of(row.view(np.uint64), parts)
        order = np.argsort(target, kind="stable")
        cuts = np.searchsorted(target[order], np.arange(parts + 1))
        shares = np.empty(len(row), SHARE)
        shares["row"], shares["known"], shares["log_sum"] = row[order], known[order], log_sum[order]
        packs = [shares[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        m = len(mine)
        return pa.table({
            "kind": pa.array(["filter"] + ["word"] * m + ["row"] * parts),
            "id": np.concatenate([[part], mine.view(np.int64), np.arange(parts)]).astype(np.int64),
            "n": np.concatenate([[totals[0]], common, np.zeros(parts)]).astype(np.int64),
            "n_distinct": np.concatenate([[totals[1]], np.zeros(m + parts)]).astype(np.int64),
            "data": pa.array([filter_segment(keys, counts), *[None] * m, *packs], pa.binary()),
        })

    return count


def _sum_shares(table: pa.Table) -> pa.Table:
    """The shares of each document from all parts, added up."""
    shares = np.frombuffer(b"".join(table["data"].to_pylist()), SHARE)
    row, at = np.unique(shares["row"], return_inverse=True)
    known = np.bincount(at, shares["known"], minlength=len(row)).astype(np.int64)
    return pa.table({"row": row, "known_rest": known, "log_rest": np.bincount(at, shares["log_sum"], minlength=len(row)).astype(np.float64)})


def _blocks(sizes: dict[int, int], parts: int, most: int) -> list[range]:
    """Ranges of parts whose pieces have ``most`` bytes together, or one part."""
    cuts, held = [0], 0
    for part in range(parts):
        size = sizes.get(part, 1)
        if held and held + size > most:
            cuts.append(part)
            held = 0
        held += size
    return [range(a, b) for a, b in zip(cuts, [*cuts[1:], parts])]


def _scored(rows: DataFrame, counted: DataFrame, words: WordCounts, blocks: list[range], parts: int) -> DataFrame:
    """``key, row`` and what ``WordCounts.score`` tells of every text."""
    spark = rows.sparkSession
    texts = rows.select("key", "row", "text")
    known = Shared(spark, words)
    fields = {"n_tokens": "long", "log_common": "double", "known_common": "long", "score": "double"}

    def broadcast(block: range) -> Shared:
        pieces = counted.filter((F.col("kind") == "filter") & F.col("id").between(block[0], block[-1])).select("id", "data").collect()
        by_part = {r["id"]: r["data"] for r in pieces}
        return Shared(spark, FilterBlock([by_part.get(p, b"\0") for p in block], block[0], parts))

    # Each pass writes the texts anew with the levels found so far, so nothing has to be joined,
    # and only the last of these tables stays.
    folder, found = fresh_folder(spark, "levels"), []
    for number, block in enumerate(blocks):
        shared = broadcast(block)

        def levels(part: pa.RecordBatch, grams: np.ndarray, shared=shared, found=tuple(found)) -> np.ndarray:
            """Levels of the grams from this pass and those before; each column has a block's grams in order."""
            place, out = part_of(grams, parts).astype(np.int64), np.zeros(len(grams), np.uint8)
            for column, own in found:
                out[(place >= own.start) & (place < own.stop)] = np.frombuffer(b"".join(part.column(column).to_pylist()), np.uint8)
            last = shared.value
            out[(place >= last.first) & (place < last.first + len(last.start) - 1)] = last.levels(grams)
            return out

        if block is blocks[-1]:
            break

        def look(part: pa.RecordBatch, shared=shared, block=block) -> list:
            tokens = Tokens(part.column("text"))
            grams = tokens.grams()
            place = part_of(grams, parts)
            mine = np.concatenate([[0], np.cumsum((place >= block.start) & (place < block.stop))])
            ends = pa.array(mine[2 * tokens.first], pa.int32())
            return [pa.Array.from_buffers(pa.binary(), part.num_rows, [None, ends.buffers()[1], pa.py_buffer(shared.value.levels(grams))])]

        found.append((f"levels_{number}", block))
        out = annotate(texts, "text", look, {found[-1][0]: "binary"})
        out.write.parquet(f"{folder}/{number}")
        texts = spark.read.schema(out.schema).parquet(f"{folder}/{number}")
        if number:
            delete_own(spark, f"{folder}/{number - 1}")
        shared.contents.unpersist()

    def merge(part: pa.RecordBatch) -> list:
        tokens = Tokens(part.column("text"))
        return known.value.score(tokens, levels(part, tokens.grams()))

    return annotate(texts, "text", merge, fields, ["key", "row"])


def ngram_scores(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    ``learn`` marks the documents that are counted. ``n_known`` tokens occur in them.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, for a token's count c
    among N tokens of V kinds. ``filter_bits`` bounds what one pass holds of the filter, not the
    filter, and doesn't change the scores.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(learn, F.lit(True)).alias("learn")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    frequent = _frequent_words(rows)
    shared = spark.sparkContext.broadcast(frequent)
    packed = rows.select("row", "text", "learn").mapInArrow(_packed_grams(shared, parts), "part int, " + ", ".join(f"{c} binary" for c in PACKED[1:]))
    path = fresh_folder(spark, "grams") + "/counted"
    packed.groupBy("part").applyInArrow(_count_part(shared, parts), COUNTED).write.partitionBy("kind").parquet(path)
    counted = spark.read.schema(COUNTED).parquet(path)

    pieces = counted.filter("kind = 'filter'").select("id", "n", "n_distinct", F.octet_length("data").alias("size")).collect()  # one for each part
    words = counted.filter("kind = 'word'").select("id", "n").toArrow()
    ids = words["id"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    have = {int(i): int(n) for i, n in zip(ids[order], words["n"].to_numpy()[order])}
    model = WordCounts(
        frequent, np.array([have.get(int(w), 0) for w in frequent], np.int64),
        sum(r["n"] for r in pieces), sum(r["n_distinct"] for r in pieces),
    )
    scored = _scored(rows, counted, model, _blocks({r["id"]: r["size"] for r in pieces}, parts, filter_bits // 8), parts)

    # Repeated rows have added to the same sums.
    times = rows.groupBy("row").agg(F.count("*").alias("times"))
    rest = counted.filter("kind = 'row'").select("id", "data").groupBy("id").applyInArrow(_sum_shares, "row bigint, known_rest bigint, log_rest double")
    rest = rest.join(times, "row").select("row", (F.col("log_rest") / F.col("times")).alias("log_rest"), (F.col("known_rest") / F.col("times")).alias("known_rest"))
    floor = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return scored.join(rest, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("known_common") + F.coalesce(F.round("known_rest").cast("long"), F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_common") + F.coalesce("log_rest", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        "score",
    )
