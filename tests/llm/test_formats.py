"""Mixing, chat formatting and token counts: targets, exact round trips and unusual rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from hostlake.llm import chat, mixing, token_counts

DOCS = "doc_id long, text string, source string, copies string, row string"


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing anew until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while True:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in over)
        free -= over


def test_source_targets_and_taken_words(spark):
    pick = random.Random(9)
    names = ["a", "b", "é", "Z", "😀", "￿", None]
    rows = [(k, "w " * pick.randint(0, 30), pick.choice(names[:1] * 9 + names), "x", "y") for k in range(6000)]
    rows += [(None, None, "empty", "x", "y"), (7, "w w", None, "x", "y")] + rows[:20]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    got = mixing.mix_report(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    sizes = {}
    for _, text, source, _, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = shares(sizes)
    report = {r["source"]: r for r in mixing.plan_mix(docs)[1].collect()}
    assert {s: r["target"] for s, r in report.items()} == pytest.approx(expected)
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    taken = {}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len((r["text"] or "").split())
    assert all(abs(taken.get(s, 0) - t) <= 60 for s, t in expected.items())
    again = sorted(map(str, mixing.mix_report(docs.repartition(7)).collect()))
    assert again == sorted(map(str, mixing.mix_report(docs).collect()))


def test_documents_are_taken_as_often_as_their_weights_say(spark):
    # Sources "a" and "b" get five and two parts of 60,000 words; "b" holds more than its part.
    rows = [(k, "w " * 10, "a" if k % 3 == 0 else "b", str(2 ** (k // 3 % 3)), None) for k in range(6000)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    weight = F.when(F.col("copies") != "1", F.col("copies").cast("double"))  # a null weight counts as 1
    copies, expected = {}, {}
    seeds = range(4)
    for seed in seeds:
        for r in mixing.mix_report(docs, weight=weight, seed=seed).collect():
            group = rows[r["doc_id"]][2:4]
            copies.setdefault(group, []).append(r["copies"])
            expected[group] = r["expected"]
    # By hand: "a" takes 42,857 words from 20,000, "b" 17,143 from 40,000. Weight 4 of "a" reaches three copies.
    level = (42_857.14 - 3 * 20_000 / 3) / (20_000 / 3 * 3)
    by_hand = {("a", "4"): 3, ("a", "2"): 2 * level, ("a", "1"): level}
    by_hand |= {("b", w): float(w) * 17_142.86 / (40_000 / 3 * 7) for w in "124"}
    assert expected == pytest.approx(by_hand, rel=1e-2)
    for group, taken in copies.items():
        assert sum(taken) / len(taken) == pytest.approx(expected[group], abs=0.03)


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix_report(docs).count() == 0 and mixing.mix_sources(docs).count() == 0


def test_conversations_read_back_exactly(spark):
    # Made-up turns whose texts and roles hold control strings.
    hard = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<|<|\\|", "", None, "\\n", "<|im_end|>\n", "é" * 5000]
    pick, rows = random.Random(7), []
    for conv in range(60):
        for turn in range(pick.randint(1, 6)):
            rows.append((conv, turn, pick.choice(["user", "assistant", "system", None, "a\nb", "\\n<|", "user"]), pick.choice(hard)))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    for conv in range(60):
        said = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == conv]
        assert [(t["role"], t["text"]) for t in got[conv]["turns"]] == said
        assert got[conv]["trained"] == [text for role, text in said if role == "assistant"]


def test_turn_order(spark):
    template = chat.ChatTemplate()
    assert chat.turn_problem(["system", "user", "assistant", "user"], template) is None
    assert chat.turn_problem(["assistant"], template) == "turn 0: assistant after start"
    assert chat.turn_problem(["user", ""], template) == "turn 1: no role after user"


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_token_counts_of_pieces(spark, crossing):
    import tiktoken

    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [["Some ti", "tle\n", None, "and a body"], ["", "naïve", " 😀 text"], [], None, ["word " * 20_000], ["a", "b"] * 3]
    docs = spark.createDataFrame(list(enumerate(pieces)), "doc_id long, parts array<string>")
    got = {r["doc_id"]: r for r in token_counts.piece_token_counts(docs, F.col("parts"), ranks, crossing=crossing).collect()}
    for number, parts in enumerate(pieces):
        parts = [(p or "").encode() for p in parts or []]
        tokens = [encoding.decode_single_token_bytes(t) for t in encoding.encode_ordinary(b"".join(parts).decode())]
        owner = [k for k, p in enumerate(parts) for _ in p]
        counts, at = [0] * len(parts), 0
        for token in tokens:
            counts[owner[at if crossing == "first" else at + len(token) - 1]] += 1
            at += len(token)
        assert (got[number]["n_tokens"], got[number]["piece_tokens"]) == (len(tokens), counts)


def test_long_white_space_is_encoded_as_the_pattern_says(monkeypatch):
    import tiktoken

    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("own", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(token_counts.Encoder(ranks).encode(" " * 1_000_000 + "x")) == 1_000_000
    monkeypatch.setattr(token_counts, "LONG_SPACE", 3)
    encoder, pick = token_counts.Encoder(ranks), random.Random(2)
    for _ in range(500):
        text = "".join(pick.choice([" ", " ", "\n", "\u00a0", "\x1c", "\t", "a", "b's", "1", "."]) for _ in range(30))
        assert encoder.encode(text).tolist() == whole.encode_ordinary(text)
