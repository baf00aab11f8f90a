"""Operators that judge documents, against brute-force versions on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hostlake.llm import decontamination, near_duplicates, ngram_scores, repetition

SCHEMA = "doc_id long, text string, n_words string, kept string, row string, matches string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, ids=None):
    """Documents with further columns whose names clash with results."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in zip(ids, texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words with repeats, odd white space, symbols, null, empty and very long ones."""
    pick = random.Random(5)
    out = [None, "", " \n", "é", "A a", "a\na\n\na ", "b \x85x\x1c y", "x " * 30_000]
    for _ in range(150):
        out.append("".join(pick.choice(["ab", "é", " ", " ", "\n", "\t", "#", "Q"]) for _ in range(pick.randint(0, 250))))
    return out + out[-3:]


def test_repetition_measures(spark, texts):
    def brute(text):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)

    rows = {r["doc_id"]: r for r in repetition.repetition_report(documents(spark, texts)).collect()}
    for number, text in enumerate(texts):
        r = rows[number]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == brute(text)
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_a_long_repeat_fails_the_rules(spark):
    passage = " ".join(f"p{k}" for k in range(60))
    around = [" ".join(f"{side}{k}" for k in range(160)) for side in "xyz"]
    texts = [passage.join(around), around[0] + passage + around[1]]
    docs = documents(spark, texts)
    report = {r["doc_id"]: r for r in repetition.repetition_report(docs).collect()}
    assert report[0]["longest_repeat"] >= 58 and not report[0]["base_failed"]
    assert [report[k]["kept"] for k in (0, 1)] == [False, True]
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [1]


@pytest.mark.parametrize("block_bytes", [60, 10**6])
def test_benchmark_matches(spark, block_bytes):
    pick, letters = random.Random(2), ["a", "b", "C", "é", "a"]
    texts = [" ".join(pick.choice(letters) for _ in range(pick.randint(0, 60))) for _ in range(60)] + [None, "", "..."]
    items = [" ".join(pick.choice(letters) for _ in range(n)) for n in (0, 4, 6, 9, 10, 11, 14, 10)] + [None]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    docs = documents(spark, texts)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination_report(docs, tests, block_bytes=block_bytes).collect()}
    clean = set()
    for number, text in enumerate(texts):
        words, hit, found = word.findall(lower(text)), set(), set()
        for item, passage in enumerate(items):
            sought = word.findall(lower(passage))
            size = min(10, len(sought))
            windows = {tuple(sought[i : i + size]) for i in range(len(sought) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        assert (got[number]["n_words"], got[number]["n_hit"], got[number]["items"]) == (len(words), len(hit), sorted(found))
        clean |= set() if hit else {number}
    kept = decontamination.drop_contaminated(docs, tests, block_bytes=block_bytes)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == clean


def test_longest_match_and_items_of_one_word_over_and_over(spark):
    docs = documents(spark, ["x " * 50_000, "y " + "x " * 12 + "z", "q a b c d e f g h i j k l m", "a b c", None])
    items = ["x " * 900, "x " * 900, "a b c d e f g h i j k l n", "b c", "x " * 11]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.contamination_report(docs, tests).collect()
    got = {r["doc_id"]: (r["n_hit"], r["items"], r["longest_match"]) for r in rows}
    assert got[0] == (50_000, ["0", "1", "4"], 900) and got[1] == (12, ["0", "1", "4"], 12)
    assert got[2] == (12, ["2", "3"], 12) and got[3] == (2, ["3"], 2) and got[4] == (0, [], 0)


def shingle_set(text):
    words = WORD.findall(lower(text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(texts, ids):
    """The smallest id that links reach, by comparing all pairs."""
    sets, parent = [shingle_set(t) for t in texts], list(ids)

    def top(k):
        while parent[k] != ids[k]:
            k = ids.index(parent[k])
        return k

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                x, y = top(a), top(b)
                low, high = sorted((x, y), key=lambda k: ids[k])
                parent[high] = ids[low]
    return [ids[top(k)] for k in range(len(texts))]


@pytest.mark.parametrize("node_size, node_shingles", [(1000, 10**6), (20, 10**6), (1000, 2000)])
def test_near_duplicate_groups(spark, monkeypatch, node_size, node_shingles):
    """Small nodes make the group of near copies branch to the end and meet block by block."""
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", node_size)
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", node_shingles)
    pick = random.Random(8)
    base = [f"w{pick.randint(0, 500)}" for _ in range(150)]
    texts = [None, "", "one two", "One  two", "x y z"]
    for _ in range(90):  # near copies, some of them linked only through others
        words = list(base)
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(150)] = f"n{pick.randint(0, 9)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{pick.randint(0, 999)}" for _ in range(60)) for _ in range(20)] + texts[5:8]
    ids = pick.sample(range(1000), len(texts))
    docs = documents(spark, texts, ids)
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [got[i]["component_id"] for i in ids] == groups(texts, ids)
    assert [got[i]["n_shingles"] for i in ids] == [len(shingle_set(t)) for t in texts]
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs.filter("text is null or length(text) > 100")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups(texts, ids)))


def test_near_duplicates_without_ids(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "A b c d e f"], [None, None, 7])
    assert {r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()} == {7}
    assert [r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()] == [7]


def test_base_scores_and_known_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(ngram_scores, "PART_BYTES", 20_000)  # several counting tasks
    learn = F.col("doc_id") % 3 != 0
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in ngram_scores.ngram_scores(docs, learn, filter_bits=1 << 20).collect()}
    tokens = [[*lower(t).encode().split(), None] for t in texts]
    counts = Counter(w for k, words in enumerate(tokens) if k % 3 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    for number, words in enumerate(tokens):
        r = got[number]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words), rel_tol=1e-9)
        assert r["score"] < 0


def test_model_scores_seen_pairs_higher(spark):
    seen = "the cat sat on the mat and the dog lay by the door"
    shuffled = "door the by lay dog the and mat the on sat cat the"
    docs = documents(spark, [seen] * 5 + [shuffled], range(6))
    got = {r["doc_id"]: r["score"] for r in ngram_scores.ngram_scores(docs, F.col("doc_id") < 5, filter_bits=1 << 16).collect()}
    assert got[0] > got[5] + 1


def test_model_scores_do_not_depend_on_the_filter_size(spark, texts, monkeypatch):
    """Rare words and pairs count however little of the filter one pass holds."""
    monkeypatch.setattr(ngram_scores, "PART_BYTES", 20_000)
    docs = documents(spark, texts + [f"w{k} v{k}" for k in range(300)])
    docs = docs.union(docs.filter("doc_id < 20"))
    whole, blocks = (
        sorted((r["doc_id"], round(r["score"], 9)) for r in ngram_scores.ngram_scores(docs, F.lit(True), filter_bits=bits).collect())
        for bits in (1 << 26, 1 << 10)
    )
    assert len(whole) == len(texts) + 320 and blocks == whole


def test_empty_tables(spark):
    docs, items = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert repetition.repetition_report(docs).count() == 0
    assert decontamination.contamination_report(docs, items).count() == 0
    assert decontamination.drop_contaminated(documents(spark, ["a"]), items).count() == 1
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert ngram_scores.ngram_scores(docs, F.lit(True), filter_bits=1 << 10).count() == 0
