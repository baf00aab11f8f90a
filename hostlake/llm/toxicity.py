"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is a trie of words and word stems. Its intersection with Levenshtein automata is
one deterministic automaton, which reads all words of a slice of texts at once, character by
character, and tells which term each word matches and with how many edits. A match weighs less
if it is misspelled, and less again if quotation marks stand close by on both sides. A logistic
curve over the summed weight of a text and its density gives the score.

Lexicon and curve are learned from a bounded sample of labelled texts. Defined results for
unusual rows: a null or empty text has no match and gets the score of texts without one. Rows
without a label are not learned from. With no labelled text at all every score is 0. Repeated
rows are scored one by one, alike. Texts are read whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlake.llm.sampling import labelled_sample
from hostlake.llm.scratch import Shared, saved
from hostlake.llm.words import annotate, free_name

#: A word this long may have one edit.
EDIT_LENGTH = 5
#: Weights of a misspelled match and of a quoted one.
MISSPELLED, QUOTED = 0.5, 0.25
#: Words between a match and the quotation marks around it.
CONTEXT_WORDS = 12
QUOTES = "\"«»“”„"
#: Labelled texts to learn from.
SAMPLE_ROWS = 12_000
#: Toxic texts in which a term occurs at least, as a share and as a count; copies count about once. This also bounds the lexicon.
LEAST_SHARE, LEAST_TEXTS = 0.01, 4
#: Share of toxic texts among those with the term, counting a bit of doubt.
PRECISION, DOUBT = 0.9, 0.4
STEMS = (4, 5, 6)
#: Words of at least so many letters tell texts apart.
COPY_LETTERS = 7
THRESHOLD = 0.7


class TermAutomaton:
    """Levenshtein automata of terms, intersected with their trie and made deterministic.

    ``terms``: words, or stems that end in ``*``. State 0 is the start and state 1 is dead.
    """

    def __init__(self, terms: list[str], allowed: frozenset[str] = frozenset()):
        self.terms = terms
        #: Words that are no misspelling although they are one edit away.
        self.allowed = allowed
        letters = sorted({c for t in terms for c in t.rstrip("*")})
        self.letters = {c: k + 2 for k, c in enumerate(letters)}  # 0: no word character, 1: any other letter
        children: list[dict[str, int]] = [{}]
        ends: list[tuple[int, bool] | None] = [None]
        edits = [0]  # the most that some term below a node allows
        for number, term in enumerate(terms):
            word, node = term.rstrip("*"), 0
            budget = int(len(word) >= EDIT_LENGTH and not term.endswith("*"))
            for letter in word:
                edits[node] = max(edits[node], budget)
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    ends.append(None)
                    edits.append(0)
                node = children[node][letter]
            edits[node] = max(edits[node], budget)
            ends[node] = (number, term.endswith("*"))
        self._build(children, ends, edits)

    def _build(self, children, ends, edits) -> None:
        def closed(places: dict[int, int]) -> frozenset:
            """Add what skipping a letter of a term reaches."""
            for node, used in list(places.items()):
                if used == 0:
                    for child in children[node].values():
                        if edits[child] and places.get(child, 2) > 1:
                            places[child] = 1
            return frozenset(places.items())

        def after(state: frozenset, letter: str | None) -> frozenset:
            places: dict[int, int] = {}
            for node, used in state:
                moves = [(children[node][letter], used)] if letter in children[node] else []
                if used == 0 and edits[node]:
                    moves += [(node, 1)] + [(child, 1) for child in children[node].values() if edits[child]]
                for place, cost in moves:
                    places[place] = min(cost, places.get(place, 2))
            return closed(places)

        numbers = {closed({0: 0}): 0, frozenset(): 1}
        states, table, found, stems = list(numbers), [], [], []
        for state in states:  # grows while it is read
            hits = [(used, *ends[node]) for node, used in state if ends[node] and (used == 0 or not ends[node][1])]
            whole = min(((used, number) for used, number, _ in hits), default=None)
            found.append((-1, 0) if whole is None else (whole[1], whole[0]))
            stems.append(any(stem for _, _, stem in hits))
            row = [1]
            for letter in [None, *self.letters]:
                following = after(state, letter)
                if following not in numbers:
                    numbers[following] = len(states)
                    states.append(following)
                row.append(numbers[following])
            table.append(row)
        self.table = np.array(table, np.int32)
        self.found, self.stem = np.array(found, np.int64), np.array(stems)

    def classes(self) -> np.ndarray:
        """The class of each character: what ``table`` has a column for."""
        out = np.fromiter((chr(c).isalnum() for c in range(0x110000)), np.uint8, 0x110000)
        for letter, number in self.letters.items():
            out[ord(letter)] = number
        return out

    def read(self, kinds: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``word, term, edits`` of the words that begin at ``start`` and match; ``kinds`` ends with 0."""
        words, at, state = np.arange(len(start)), start, np.zeros(len(start), np.int32)
        out = []
        while len(words):
            kind = kinds[at]
            done = (kind == 0) | self.stem[state]
            hit = done & (self.found[state, 0] >= 0)
            out.append(np.stack([words[hit], *self.found[state[hit]].T]))
            state = self.table[state, kind]
            alive = ~done & (state != 1)
            words, at, state = words[alive], at[alive] + 1, state[alive]
        found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
        return tuple(found[:, np.argsort(found[0])])


@dataclass
class Matches:
    """Matches of a slice of texts, in order, with the words of each text."""

    text: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray
    word: list[str]
    n_words: np.ndarray


def find_terms(texts: pa.Array, automaton: TermAutomaton, classes: np.ndarray) -> Matches:
    rows = [(t or "").lower() for t in texts.to_pylist()]
    whole = "\n".join(rows) + "\n"
    points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.take(classes, points)
    inside = kinds > 0
    start = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    ends = np.cumsum([len(r) + 1 for r in rows])
    word, _, edits = automaton.read(kinds, start)
    at = start[word]
    surface = []
    for a in at.tolist():
        b = a
        while kinds[b]:
            b += 1
        surface.append(whole[a:b])
    real = np.array([not e or s not in automaton.allowed for s, e in zip(surface, edits.tolist())], bool)
    word, at, edits, surface = word[real], at[real], edits[real], [s for s, r in zip(surface, real) if r]
    text = np.searchsorted(ends, at, "right")
    marks = np.flatnonzero(np.isin(points, [ord(c) for c in QUOTES]))
    quoted = np.zeros(len(at), bool)
    if len(marks):
        after = np.searchsorted(marks, at)
        near = [np.clip(after - 1, 0, len(marks) - 1), np.clip(after, 0, len(marks) - 1)]
        both = (after > 0) & (after < len(marks))
        place = np.searchsorted(start, marks)
        same = (np.searchsorted(ends, marks[near[0]], "right") == text) & (np.searchsorted(ends, marks[near[1]], "right") == text)
        quoted = both & same & (word - place[near[0]] <= CONTEXT_WORDS) & (place[near[1]] - word <= CONTEXT_WORDS + 1)
    n_words = np.diff(np.searchsorted(start, np.concatenate([[0], ends])))
    return Matches(text, edits, quoted, surface, n_words)


def _inputs(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What the logistic curve sees of a text."""
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(n_words, 1))], axis=1)


def _weights(edits: np.ndarray, quoted: np.ndarray) -> np.ndarray:
    return np.where(edits > 0, MISSPELLED, 1.0) * np.where(quoted, QUOTED, 1.0)


@dataclass
class ToxicityModel:
    automaton: TermAutomaton
    curve: np.ndarray

    def scores(self, texts: pa.Array, classes: np.ndarray) -> np.ndarray:
        found = find_terms(texts, self.automaton, classes)
        weight = np.bincount(found.text, _weights(found.edits, found.quoted), minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(_inputs(weight, found.n_words) @ self.curve, -35, 35)))


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words and stems that occur almost only in texts with ``toxic = 1``.

    A stem stands for its words if they are many forms of it. It has no edits, so the words stay
    beside it for their misspellings. Copies of a text mostly share the smallest hash of their
    long words, so a term has to occur under enough different ones, apart from its own.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)")))

    def stems(size: int):
        longer = F.filter("words", lambda w: F.length(w) > size)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))

    forms = labelled.select("toxic", words.alias("words")).select(
        "toxic",
        F.slice(F.sort_array(F.transform(F.filter("words", lambda w: F.length(w) >= COPY_LETTERS), lambda w: F.xxhash64(w))), 1, 2).alias("hashes"),
        F.explode(F.array_distinct(F.concat(F.filter("words", lambda w: F.length(w) >= 4), *map(stems, STEMS)))).alias("term"),
    )
    smallest = F.get("hashes", F.lit(0))
    copy = F.when(smallest != F.xxhash64("term"), smallest).otherwise(F.get("hashes", F.lit(1)))
    forms = forms.select("toxic", "term", copy.alias("copy"))
    toxic = labelled.filter("toxic = 1").count()
    least = max(LEAST_TEXTS, int(LEAST_SHARE * toxic))
    frequent = forms.filter("toxic = 1").groupBy("term").agg(F.count("*").alias("bad"), F.countDistinct("copy").alias("texts")).filter(F.col("texts") >= least)
    frequent = saved(frequent, "terms")  # few, as each needs its share of the sample
    clean = forms.filter("toxic = 0").join(F.broadcast(frequent.select("term")), "term").groupBy("term").agg(F.count("*").alias("good"))
    precise = frequent.join(clean, "term", "left").filter(F.col("bad") >= PRECISION * (F.col("bad") + F.coalesce("good", F.lit(0)) + DOUBT))
    found = {r["term"]: r["bad"] for r in precise.collect()}
    terms: list[str] = []
    forms_of: dict[str, list[str]] = {}  # by stem, the words that may have an edit
    for term in sorted(found, key=lambda t: (not t.endswith("*"), len(t), t)):  # shorter stems first
        stem = next((t for t in terms if t.endswith("*") and term.startswith(t[:-1])), None)
        if stem:
            if not term.endswith("*") and len(term) >= EDIT_LENGTH:
                forms_of.setdefault(stem, []).append(term)
            continue
        if term.endswith("*") and any(w.startswith(term[:-1]) and not w.endswith("*") and found[w] >= 0.8 * found[term] for w in found):
            continue  # one word makes up the stem
        terms.append(term)
    terms.sort(key=lambda t: (-found[t], t))
    return terms + [word for t in terms for word in forms_of.get(t, [])]


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from documents and their labels ``key, toxic`` (1 or 0)."""
    rows = labelled_sample(docs.filter(F.col(text).isNotNull()), labels.select(key, "toxic").dropna(), sample_rows, key, text)
    terms = learn_terms(rows)
    automaton = TermAutomaton(terms)
    shared = Shared(rows.sparkSession, automaton)
    cache: dict = {}

    def match(part: pa.RecordBatch) -> list:
        if "classes" not in cache:
            cache["classes"] = shared.value.classes()
        found = find_terms(part.column("text"), shared.value, cache["classes"])
        offsets = pa.array(np.searchsorted(found.text, np.arange(part.num_rows + 1)), pa.int32())
        columns = (pa.array(found.edits), pa.array(found.quoted), pa.array(found.word, pa.string()))
        return [found.n_words, *(pa.ListArray.from_arrays(offsets, c) for c in columns)]

    fields = {"n_words": "long", "edits": "array<long>", "quoted": "array<boolean>", "word": "array<string>"}
    seen = annotate(rows, "text", match, fields, ["toxic"]).toArrow().to_pylist()  # SAMPLE_ROWS at most, without texts
    if not seen:
        return ToxicityModel(automaton, np.array([-35.0, 0, 0]))
    # A near match that clean texts use is a word of its own.
    allowed = frozenset(w for r in seen if r["toxic"] == 0 for w, e in zip(r["word"], r["edits"]) if e)
    weight = np.zeros(len(seen))
    for k, r in enumerate(seen):
        real = [(e, q) for e, q, w in zip(r["edits"], r["quoted"], r["word"]) if not e or w not in allowed]
        if real:
            weight[k] = _weights(*np.array(real).T).sum()
    x, y = _inputs(weight, np.array([r["n_words"] for r in seen])), np.array([r["toxic"] for r in seen], float)
    curve = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -35, 35)))
        slope = x.T @ (p - y) + 0.5 * curve
        curve = curve - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(curve)), slope)
    return ToxicityModel(TermAutomaton(terms, allowed), curve)


def _scorer(model: ToxicityModel, docs: DataFrame, text: str):
    shared, curve = Shared(docs.sparkSession, model.automaton), model.curve  # LEAST_SHARE bounds it
    cache: dict = {}

    def score(part: pa.RecordBatch) -> list:
        if "classes" not in cache:
            cache["classes"] = shared.value.classes()
        return [ToxicityModel(shared.value, curve).scores(part.column(text), cache["classes"])]

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` of every document."""
    return annotate(docs.select(key, text), text, _scorer(model, docs, text), {"score": "double"}, [key])


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they are."""
    score = free_name(docs, "toxicity")
    return annotate(docs, text, _scorer(model, docs, text), {score: "double"}).filter(F.col(score) < threshold).drop(score)
