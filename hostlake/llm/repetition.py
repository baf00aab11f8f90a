"""Quality rules on repetition inside a document.

A suffix array over the words of each document sorts its suffixes; neighbours with a long
common prefix are the occurrences of repeated passages. The union of their spans gives the
share of words inside repeats, and the longest common prefix the longest repeat.

Defined results for unusual rows: a null or empty text has no words and counts as zero
everywhere, so it fails the minimum length. Repeated rows are judged one by one, alike. Very
long texts are read whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hostlake.llm.suffixes import SuffixArray
from hostlake.llm.words import NOT_SPACE, Words, annotate, byte_set, free_name

SYMBOLS = byte_set(b"#*$%&|<>")


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a document that is kept."""

    #: Fewest words.
    min_words: int = 20
    #: A passage of so many words that occurs twice is a repeat.
    repeat_words: int = 8
    #: Most words inside repeats, in percent of all words.
    max_repeat_percent: int = 30
    #: Longest repeat in words, however long the document is.
    max_longest_repeat: int = 50


def repeats(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """By document: words inside passages of ``least`` words or more that occur twice; longest such passage."""
    n_docs = len(words.first) - 1
    longest = np.zeros(n_docs, np.int64)
    if len(words.hash) < 2:
        return longest, longest.copy()
    # A word counts as equal only within its document.
    suffixes = SuffixArray(words.hash ^ (words.doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    shared = suffixes.common_prefixes()
    at_word = np.zeros(len(words.hash), np.int64)
    at_word[suffixes.order[:-1]] = shared
    at_word[suffixes.order[1:]] = np.maximum(at_word[suffixes.order[1:]], shared)
    starts = np.flatnonzero(at_word >= least)
    steps = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + at_word[starts], -1)
    some = np.flatnonzero(np.diff(words.first))
    longest[some] = np.maximum.reduceat(np.where(at_word >= least, at_word, 0), words.first[some])
    return words.per_doc(np.cumsum(steps)[:-1] > 0), longest


def repeated_lines(words: Words) -> np.ndarray:
    """By document, the lines with a word that equal an earlier line."""
    line_end = words.data == 0x0A
    line_end[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = True
    ends = np.flatnonzero(line_end) + 1
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    ends = ends - (words.data[ends - 1] == 0x0A)
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[filled], ends[filled]
    doc = np.searchsorted(words.offsets, starts, "right") - 1
    pairs = np.stack([doc.astype(np.uint64), words.span_hash(starts, ends)])
    order = np.lexsort(pairs[::-1])
    pairs, doc = pairs[:, order], doc[order]
    again = (np.diff(pairs, axis=1) == 0).all(axis=0)
    return np.bincount(doc[1:][again], minlength=len(words.offsets) - 1)


FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "longest_repeat": "long", "base_failed": "boolean", "kept": "boolean",
}


def measure(texts: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The columns of FIELDS for a slice of texts."""
    words = Words(texts, NOT_SPACE, lower=False)
    n_words = np.diff(words.first)
    n_repeat, longest = repeats(words, rules.repeat_words)
    points = words.inside & ((words.data & 0xC0) != 0x80)
    failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": words.per_doc(points, words.offsets),
        "n_symbols": words.per_doc(np.take(SYMBOLS, words.data), words.offsets),
        "n_dup_lines": repeated_lines(words),
        "n_repeat_words": n_repeat,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": ~failed & (longest <= rules.max_longest_repeat),
    }


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` of every document with its measures, ``base_failed`` and the verdict ``kept``."""
    return annotate(docs.select(key, text), text, lambda part: list(measure(part.column(text), rules).values()), FIELDS, [key])


def drop_repetitive(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    flag = free_name(docs, "kept")
    judged = annotate(docs, text, lambda part: [measure(part.column(text), rules)["kept"]], {flag: "boolean"})
    return judged.filter(flag).drop(flag)
