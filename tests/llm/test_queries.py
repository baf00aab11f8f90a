"""Catalog queries over the small tables, against plain Python: digests, flags, held-out rows and accuracy."""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest

from hostlake.llm import queries


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(small_lake_dir):
    return {r["doc_id"]: r for r in pq.read_table(f"{small_lake_dir}/documents.parquet").to_pylist()}


def results(query, spark, path):
    return {r["doc_id"]: r for r in query(spark, path).collect()}


def test_benchmark_overlap(spark, small_lake_dir, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for r in pq.read_table(f"{small_lake_dir}/benchmark.parquet").to_pylist():
        words = word.findall(lower(r["text"]))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(r["item_id"]))
    got = results(queries.benchmark_overlap, spark, small_lake_dir)
    assert got.keys() == documents.keys()
    for doc_id, doc in documents.items():
        words, hit, items = word.findall(lower(doc["text"])), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    items |= found
                    hit.update(range(k, k + size))
        r, digest = got[doc_id], hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(words), len(hit), len(items), digest, bool(hit))
    assert any(r["contaminated"] for r in got.values())


def test_near_duplicate_groups(spark, small_lake_dir, documents):
    sets = {}
    for doc_id, doc in documents.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(doc["text"]))
        size = min(5, len(words))
        sets[doc_id] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    smallest = {doc_id: doc_id for doc_id in sets}

    def root(doc_id):
        while smallest[doc_id] != doc_id:
            doc_id = smallest[doc_id]
        return doc_id

    for a, ours in sets.items():
        for b, theirs in sets.items():
            if a < b and ours and theirs and 100 * len(ours & theirs) >= 85 * len(ours | theirs):
                low, high = sorted((root(a), root(b)))
                smallest[high] = low
    got = results(queries.near_duplicate_groups, spark, small_lake_dir)
    want = {d: (len(sets[d]), root(d), root(d) == d) for d in sets}
    assert {d: (r["n_shingles"], r["component_id"], r["kept"]) for d, r in got.items()} == want
    assert not all(kept for *_, kept in want.values())


def test_mix(spark, small_lake_dir, documents):
    got = results(queries.source_mix, spark, small_lake_dir)
    assert got.keys() == documents.keys()
    totals = {}
    for doc_id, r in got.items():
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", documents[doc_id]["text"] or "")) and r["taken"] <= 3 * r["size"]
        total = totals.setdefault(documents[doc_id]["source"], [0, 0, r["source_size"], r["target"]])
        total[0], total[1] = total[0] + r["size"], total[1] + r["taken"]
    longest = max(r["size"] for r in got.values())
    for size, taken, source_size, target in totals.values():
        assert size == source_size and abs(taken - target) <= longest


def test_held_out_rows_and_accuracy(spark, small_lake_dir, documents):
    remainder = lambda doc_id, n: zlib.crc32(str(doc_id).encode()) % n
    toxic = results(queries.toxicity_scores, spark, small_lake_dir)
    assert {d: r["held_out"] for d, r in toxic.items()} == {d: remainder(d, 3) == 1 for d in documents}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in toxic.values())
    found = results(queries.languages, spark, small_lake_dir)
    assert {d: r["held_out"] for d, r in found.items()} == {d: remainder(d, 4) == 2 for d in documents}
    known = [d for d, r in found.items() if r["held_out"] and documents[d]["lang"] and r["lang_pred"] != "und"]
    right = sum(found[d]["lang_pred"] == documents[d]["lang"] for d in known)
    assert len(known) > 20 and right >= 0.9 * len(known)
