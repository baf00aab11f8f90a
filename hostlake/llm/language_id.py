"""Language identification by words first, and by ever shorter character runs for unseen words.

A word that the model knows is scored by its log frequency in each language. Any other word is
scored by its runs of five characters that are known, or else of four, and so on down to one.
The language with the largest sum over all words of the text wins.

The model is learned from a bounded sample of labelled texts. Defined results for unusual
rows: a text that is null or has no letter gets ``und`` with score 0, and so does every text
if nothing was learned; of languages with equal sums the first in order of name wins. Rows without a label are not learned from. Texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.llm.sampling import STEPS
from hostlake.llm.scratch import Shared, saved
from hostlake.llm.words import Words, annotate, byte_set, slices
from hostlake.operators.star import broadcast_if_small

UNKNOWN = "und"
#: Bytes of ASCII letters and of all characters beyond ASCII.
LETTERS = byte_set(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
LONGEST_RUN = 5
#: Labelled texts to learn from, shared out evenly over the languages, and the least for each.
SAMPLE_ROWS, LANGUAGE_ROWS = 20_000, 200
#: Occurrences that a word or character run needs to be learned.
LEAST_COUNT = 3


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), LETTERS, lower=False)


def _runs(words: Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` characters inside the chosen words: their hashes, and which word each is in."""
    length = (words.end - words.start)[chosen]
    owner = np.repeat(np.arange(len(chosen)), length)
    at = np.arange(len(owner)) + np.repeat(words.start[chosen] - np.cumsum(length) + length, length)
    begins = (words.data[at] & 0xC0) != 0x80
    owner, at = owner[begins], at[begins]
    n = max(0, len(at) - size + 1)
    inside = owner[:n] == owner[size - 1 : size - 1 + n]
    begin = np.flatnonzero(inside)
    after = begin + size
    last = np.append(owner, -1)[after] != owner[begin]
    end = np.where(last, words.end[chosen[owner[begin]]], np.append(at, 0)[after])
    return words.span_hash(at[begin], end), owner[begin]


def _count_entries(part: pa.RecordBatch) -> list[tuple[str, int, np.ndarray, np.ndarray]]:
    """``language, run length (0: word), hashes, counts`` of a slice of labelled texts."""
    out = []
    labels = part.column("lang").to_pylist()
    for lang in sorted(set(labels)):
        words = _words(part.column("text").filter(pa.array([x == lang for x in labels])))
        for size in range(LONGEST_RUN + 1):
            hashes = words.hash if size == 0 else _runs(words, np.arange(len(words.hash)), size)[0]
            out.append((lang, size, *np.unique(hashes, return_counts=True)))
    return out


class LanguageModel:
    """Log frequencies by language of words and character runs; each size is a table of its own."""

    def __init__(self, rows: dict[str, np.ndarray]):
        self.languages = sorted(set(rows["lang"].tolist()))
        lang = np.searchsorted(self.languages, rows["lang"]) if self.languages else np.zeros(0, int)
        self.keys, self.scores = [], []
        for size in range(LONGEST_RUN + 1):
            mine = rows["size"] == size
            keys, at = np.unique(rows["hash"][mine].view(np.uint64), return_inverse=True)
            counts = np.zeros((len(keys), len(self.languages)))
            counts[at, lang[mine]] = rows["n"][mine]
            self.keys.append(keys)
            self.scores.append(np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * max(1, len(keys)))).astype(np.float32))

    def find(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which entries are known, and where they stand."""
        keys = self.keys[size]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, at

    def word_scores(self, words: Words) -> np.ndarray:
        """Log frequencies by language for every word, by backing off where a word is unknown."""
        distinct, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
        known, at = self.find(0, distinct)
        scores = np.zeros((len(distinct), len(self.languages)), np.float32)
        scores[known] = self.scores[0][at[known]]
        rest = np.flatnonzero(~known)
        for size in range(LONGEST_RUN, 0, -1):
            if not len(rest):
                break
            hashes, owner = _runs(words, first[rest], size)
            known, at = self.find(size, hashes)
            owner, at = owner[known], at[known]
            if len(owner):
                begins = np.flatnonzero(np.diff(owner, prepend=-1))
                count = np.diff(np.append(begins, len(owner)))
                scores[rest[owner[begins]]] = np.add.reduceat(self.scores[size][at], begins, axis=0) / count[:, None]
            seen = np.zeros(len(rest), bool)
            seen[owner] = True
            rest = rest[~seen]
        return scores[back]

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the mean share of its words that speak for it."""
        names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        words = _words(texts)
        some = np.flatnonzero(np.diff(words.first))
        if not len(some) or not self.languages:
            return names, score
        by_word = self.word_scores(words)
        best = np.add.reduceat(by_word.astype(np.float64), words.first[some], axis=0).argmax(axis=1)
        share = np.exp(by_word - by_word.max(axis=1, keepdims=True))
        share = share / share.sum(axis=1, keepdims=True)
        mean = np.add.reduceat(share.astype(np.float64), words.first[some], axis=0) / np.diff(words.first)[some, None]
        score[some] = np.clip(mean[np.arange(len(some)), best], 0, 1)
        for doc, lang in zip(some, best):
            names[doc] = self.languages[lang]
        return names, score


def sample_by_language(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """About equally many texts of each language, so that rare languages are learned like common ones."""
    sizes = saved(labelled.groupBy("lang").count(), "languages")
    each = max(LANGUAGE_ROWS, sample_rows // max(1, sizes.count()))
    share = F.least(F.lit(1.0), F.lit(float(each)) / F.col("count"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text", "lang"), F.lit(STEPS)) / F.lit(float(STEPS))
    return labelled.join(broadcast_if_small(sizes), "lang").filter(draw < share).select("text", "lang")


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model from ``text, lang``; rows without either are left out. The sample bounds its size."""
    rows = sample_by_language(labelled.select("text", "lang").filter("text is not null and lang is not null"), sample_rows)

    def count(batches):
        for lang, size, hashes, n in (found for batch in batches for part in slices(batch, "text") for found in _count_entries(part)):
            columns = [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size)), pa.array(hashes.view(np.int64)), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "hash", "n"])

    counts = rows.mapInArrow(count, "lang string, size bigint, hash bigint, n bigint").groupBy("lang", "size", "hash").agg(F.sum("n").alias("n"))
    frequent = counts.filter(F.col("n") >= LEAST_COUNT).toArrow()
    return LanguageModel({c: frequent[c].to_numpy() for c in frequent.column_names})


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` of every document."""
    shared = Shared(docs.sparkSession, model)  # as large as its sample allows

    def identify(part: pa.RecordBatch) -> list:
        names, score = shared.value.identify(part.column(text))
        return [pa.array(names, pa.string()), score]

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    out = annotate(docs.select(key, text, letters.alias("has_letter")), text, identify, {"lang_pred": "string", "score": "double"}, [key, "has_letter"])
    return out.select(
        key,
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )
