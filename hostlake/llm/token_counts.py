"""Token counts of the sections of a document, from one encoding of the whole document.

A document comes as an array of pieces, such as fields or lines, whose concatenation is its
text. The whole text is encoded once. Each token covers known bytes, so the offsets of tokens
and pieces meet in an interval join on sorted positions. A token that crosses a boundary goes
to the piece that holds its first byte, or with ``crossing="last"`` its last byte; the counts of
the pieces always add up to the document's.

Defined results for unusual rows: null pieces and null arrays are empty and have no tokens.
Repeated rows are counted one by one, alike. Long texts are encoded whole.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How rank files of byte-pair vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Longer runs of white space exceed what that pattern's engine can look back over.
LONG_SPACE = 50_000


class Encoder:
    """Encodes whole texts, long runs of white space included."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.text = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.run = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_SPACE)

    def encode(self, text: str) -> np.ndarray:
        """The tokens that the split pattern gives.

        It takes a run of white space as one part, but for its last character if text follows.
        """
        parts, at = [], 0
        for run in self.run.finditer(text) if len(text) > LONG_SPACE else ():
            end = run.end() - (run.end() < len(text))
            parts += [self.text.encode_to_numpy(text[at : run.start()]), self.space.encode_to_numpy(text[run.start() : end])]
            at = end
        return np.concatenate([*parts, self.text.encode_to_numpy(text[at:])])


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_in_pieces(ends: np.ndarray, token_sizes: np.ndarray, crossing: str = "first") -> np.ndarray:
    """Tokens of each piece; ``ends`` are the byte offsets where the pieces end."""
    last = np.cumsum(token_sizes)
    place = last - token_sizes if crossing == "first" else last - 1
    return np.bincount(np.searchsorted(ends, place, "right"), minlength=len(ends))


def piece_token_counts(docs: DataFrame, pieces: Column, ranks: dict[bytes, int], key: str = "doc_id", crossing: str = "first") -> DataFrame:
    """``key, n_tokens, piece_tokens``: tokens of the document and of each of its pieces."""
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing is 'first' or 'last', not {crossing!r}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, of fixed size

    def count(batches):
        encoder = Encoder(shared.value)
        sizes = np.zeros(max(shared.value.values(), default=0) + 1, np.int64)
        for token, rank in shared.value.items():
            sizes[rank] = len(token)
        for batch in batches:
            totals, found = [], []
            for row in batch.column("pieces"):
                parts = [p or "" for p in row.as_py() or ()]
                tokens = encoder.encode("".join(parts))
                ends = np.cumsum([len(p.encode()) for p in parts])
                totals.append(len(tokens))
                found.append(count_in_pieces(ends, sizes[tokens], crossing) if len(parts) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(totals, pa.int64()), pa.array(found, pa.list_(pa.int64()))], [key, "n_tokens", "piece_tokens"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, pieces.alias("pieces")).mapInArrow(count, f"`{key}` {kind}, n_tokens bigint, piece_tokens array<bigint>")


def lines(text: str) -> Column:
    """The lines of a text column, each with its line break."""
    return F.split(F.col(text), r"(?<=\n)")
