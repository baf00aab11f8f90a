"""Fingerprint groups, ranked search and whitening against brute force, through their queries.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from hostlake.llm import fingerprints, queries, ranked_search, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: The last columns have names that the operators use themselves.
DOCUMENTS = "doc_id long, text string, fingerprint string, key string, n_terms string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in zip(ids or range(len(texts)), texts)], DOCUMENTS).repartition(3)


def some_texts():
    pick = random.Random(3)
    words = ["Die", "die", "ähre", "x", "im", "Feld", "9a", "so-so", "b\x85c", "#", "steht", "ein", "Baum"]
    out = [None, "", " \n\t", "A", "A a", "a  A\nB", "é É", "##", "ab " * 20_000]
    out += [pick.choice([" ", "  ", "\n"]).join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(120)]
    return out + out[-4:]


def fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, ids, distance):
    found = {}
    for start in sorted(ids):
        if start in found:
            continue
        reached, found[start] = [start], start
        while reached:
            own = prints[reached.pop()]
            near = [k for k in ids if k not in found and (prints[k] ^ own).bit_count() <= distance]
            found |= dict.fromkeys(near, start)
            reached += near
    return found


def test_fingerprint_groups(spark, tmp_path):
    texts = some_texts()
    ids = random.Random(4).sample(range(10**6), len(texts))
    documents(spark, texts, ids).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.fingerprint_groups(spark, str(tmp_path)).collect()}
    prints = {k: fingerprint(t) for k, t in zip(ids, texts)}
    assert {k: r["fingerprint"] for k, r in got.items()} == {k: f"{v:016x}" for k, v in prints.items()}
    assert {k: r["component_id"] for k, r in got.items()} == smallest_reachable(prints, ids, 2)


@pytest.mark.parametrize("distance, node_size, held", [(2, 1000, 10**6), (2, 12, 50), (1, 12, 50), (3, 30, 50)])
def test_similar_fingerprints(spark, monkeypatch, distance, node_size, held):
    """Clusters of similar fingerprints, also where nodes are split again and again."""
    monkeypatch.setattr(fingerprints, "HELD_LINKS", held)
    pick = random.Random(distance)
    prints = [pick.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1, 1 << 63, (1 << 63) + 7]
    for _ in range(260):
        prints.append(pick.choice(prints[:3] + prints[-30:]) ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))))
    prints = sorted(set(prints))
    df = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    links = [(r["src"] % 2**64, r["dst"] % 2**64) for r in fingerprints.similar_fingerprints(df, distance, node_size).collect()]
    assert all((a ^ b).bit_count() and a in prints and b in prints for a, b in links)
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == smallest_reachable({p: p for p in prints}, prints, distance)


def test_fingerprints_without_ids_and_rows(spark):
    docs = documents(spark, ["a b c d", "A b c d", "x"], [None, 7, None])
    assert Counter(r["component_id"] for r in fingerprints.fingerprint_groups(docs).collect()) == {7: 2, None: 1}
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


def best_documents(texts, items, k):
    counts = {doc: Counter(TERM.findall(lower(t))) for doc, t in texts}
    n = sum(1 for c in counts.values() if c)
    length = sum(c.total() for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items:
        found = []
        for doc, c in counts.items():
            m = 100 - 75 + 75 * c.total() * n // length
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in c}
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in TERM.findall(lower(text)) if t in c)
            found += [(-score, doc)] if score else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return Counter(rows)


@pytest.mark.parametrize("shard, first_round, block_bytes", [(4096, 32, 10**6), (16, 1, 60)])
def test_benchmark_search(spark, tmp_path, monkeypatch, shard, first_round, block_bytes):
    """Small shards, reads and blocks change nothing."""
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(ranked_search, "FIRST_ROUND", first_round)
    texts = list(enumerate(some_texts()))
    items = [(1, "die Ähre steht im Feld"), (2, "x x x 9A so"), (3, "##"), (4, None), (5, "unknown"), (5, "baum"), (None, "a AB"), (7, "b c x im im")]
    docs = documents(spark, [t for _, t in texts])
    tests = spark.createDataFrame(items + items[:1], "item_id long, text string")
    want = best_documents(texts, [i for i in items if i[1]], 10)
    assert Counter(map(tuple, ranked_search.search_documents(docs, tests, block_bytes=block_bytes).collect())) == want
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tests.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = queries.benchmark_search(spark, str(tmp_path))
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and Counter(map(tuple, got.collect())) == want


def test_search_of_nothing(spark):
    docs, items = documents(spark, ["a", "a", "b"], [None, 3, 4]), spark.createDataFrame([(1, "A")], "item_id long, text string")
    assert [r["doc_id"] for r in ranked_search.search_documents(docs, items).collect()] == [3, None]
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def test_search_stops_early():
    """With one document far ahead, most of the lists stay unread, and ties with the k-th score don't."""
    n = 5000
    doc, term = np.tile(np.arange(n), 2), np.repeat([0, 1], n)
    impact = np.where(doc < 20, 1000 - doc // 10, 1)
    docs, scores = ranked_search.Impacts(doc, term, impact, n, 2).best(np.array([0, 1]), np.array([1, 2]), 5, 0)
    assert sorted(scores.tolist())[-10:] == [3000] * 10 and len(docs) < 100


def test_whitening(spark, tmp_path):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(400, 10)) * np.arange(1, 11) @ draw.normal(size=(10, 10)) / 9).astype(np.float32).tolist()
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("-inf")] * 10, [1.0] * 9]
    rows = [(k, v, "a", "b") for k, v in enumerate(vectors + vectors[:3] + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitening string, vector string").repartition(5)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r["vec_id"], r["component"]): r for r in queries.whitened_embeddings(spark, str(tmp_path)).collect()}
    x = np.floor(1024 * np.array(vectors + vectors[:3], float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    assert set(got) == {(k, c) for k in range(n) for c in range(1, 9)}
    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ directions / np.sqrt(values))[:, ::-1]
    for c in range(8):
        own = np.array([got[k, c + 1]["whitened"] for k in range(n)])
        assert np.allclose(own * np.sign(own @ want[:, c]), want[:, c], atol=1e-8)
        assert math.isclose(got[0, c + 1]["explained"], values[::-1][c] / values.sum(), rel_tol=1e-9)
    assert [got[k, 1]["deviation"] for k in range(n)] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total)) for row in x]
    assert {r["n"] for r in got.values()} == {n} and max(r["identity_error"] for r in got.values()) < 1e-9
    out, name, _ = whitening.whiten(table)
    assert out.columns == [*table.columns, name] and out.count() == n


@pytest.mark.parametrize("scale", [1, 2.0**25, 1e30])
def test_exact_products(scale):
    x = np.clip(np.random.default_rng(1).normal(size=(150, 4)) * 1000 * scale, -whitening.LARGEST, whitening.LARGEST).astype(np.int64)
    whole = x.astype(object)
    assert (whitening.products(x) == whole.T @ whole).all()
    model = whitening.Whitening(150, [int(v) for v in whole.sum(axis=0)], None, None, 0.0)
    assert [int(v) for v in whitening.squared_deviation(x, model)] == [int(v) for v in ((150 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)]


def test_whitening_of_flat_and_missing_vectors(spark):
    flat = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(4)], "vec_id long, embedding array<float>")
    out, name, model = whitening.whiten(flat)
    assert [r[name]["whitened"][1] for r in out.collect()] == [None] * 4 and model.explained.tolist() == [1, 0]
    out, _, model = whitening.whiten(flat.limit(1))
    assert out.first()[-1]["whitened"] == [None, None]
    assert whitening.whiten(flat.limit(0))[0].count() == 0
