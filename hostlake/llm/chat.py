"""Chat formatting with a loss mask.

A finite-state machine checks the order of the turns; a declarative template turns them into
text segments, each with a flag that says whether a model is trained on it. Control strings
inside texts are escaped in a way that can be undone, so a formatted conversation reads back
exactly.

Defined results for unusual rows: a null text or role is empty. Turns with equal numbers are
ordered by role and text; repeated rows are turns of their own. Conversations whose turns are
out of order are formatted all the same and carry a ``problem``. Rows with a null conversation
id form one conversation, with null turns first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """What surrounds a turn, which roles may follow each other, and which texts bear loss."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained: frozenset[str] = frozenset({"assistant"})
    #: For each state, the last role or START, the roles that may come next.
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            START: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )


def escape(text: str) -> str:
    """No ``<|`` is left: each gets a backslash between its characters, or one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def turn_problem(roles: list[str], template: ChatTemplate) -> str | None:
    """Where the order of the roles breaks the template's rules first."""
    state = START
    for number, role in enumerate(roles):
        if role not in template.follows.get(state, ()):
            return f"turn {number}: {role or 'no role'} after {state}"
        state = role
    return None


def segments(turns: list[tuple[str, str]], template: ChatTemplate) -> list[tuple[str, bool]]:
    """The pieces of a formatted conversation, each with its loss flag."""
    out = []
    for role, text in turns:
        out.append((template.before_role + _role_line(role) + template.before_text, False))
        out.append((escape(text), role in template.trained))
        out.append((template.after_text, False))
    return out


def read_back(formatted: str, loss: list[tuple[int, int]], template: ChatTemplate) -> tuple[list[tuple[str, str]], list[str]]:
    """The turns of a formatted conversation, and the texts under its loss mask."""
    turns = []
    for turn in formatted.split(template.before_role)[1:]:
        role, text = turn.removesuffix(template.after_text).split(template.before_text, 1)
        turns.append((_role_of(role), unescape(text)))
    return turns, [unescape(formatted[a:b]) for a, b in loss]


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, formatted, loss, problem`` from ``conv_id, turn, role, text``.

    ``loss`` lists the spans of ``formatted``, in characters, that bear loss.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def render(batches):
        for batch in batches:
            rows = []
            for turns_ in batch.column("turns").to_pylist():
                pairs = [(t["role"], t["text"]) for t in turns_]
                at, texts, loss = 0, [], []
                for text, trained in segments(pairs, template):
                    if trained:
                        loss.append({"start": at, "end": at + len(text)})
                    texts.append(text)
                    at += len(text)
                rows.append(("".join(texts), loss, turn_problem([role for role, _ in pairs], template)))
            formatted, loss, problem = zip(*rows) if rows else ((), (), ())
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(formatted, pa.string()), pa.array(loss, spans), pa.array(problem, pa.string())],
                ["conv_id", "formatted", "loss", "problem"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(render, f"conv_id {kind}, formatted string, loss array<struct<start: bigint, end: bigint>>, problem string")


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, turns, trained, formatted_chars, problem``, read from formatted conversations."""

    def parse(batches):
        pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            read = [read_back(t, [(s["start"], s["end"]) for s in loss], template) for t, loss in zip(texts, batch.column("loss").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    pa.array([[{"role": r, "text": t} for r, t in turns] for turns, _ in read], pair),
                    pa.array([trained for _, trained in read], pa.list_(pa.string())),
                    pa.array([len(t) for t in texts], pa.int64()),
                    batch.column("problem"),
                ],
                ["conv_id", "turns", "trained", "formatted_chars", "problem"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        parse, f"conv_id {kind}, turns array<struct<role: string, text: string>>, trained array<string>, formatted_chars bigint, problem string"
    )


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back, and give counts and digests of what was read."""
    read = read_conversations(format_conversations(turns, template), template)
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
        "problem",
    )
