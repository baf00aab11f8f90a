"""Words of many texts at once, as arrays.

Texts arrive in tasks as Arrow batches. ``Words`` finds the words of a whole slice of texts
with array operations and gives each a 64-bit hash, so that operators compare words as
numbers. Offsets count UTF-8 bytes; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes handled at once; a longer single text is a slice of its own.
SLICE_BYTES = 1_000_000

SPACES = bytes([0x20, *range(0x09, 0x0E)])
ODD = 0x9E3779B97F4A7C15


def byte_set(chars: bytes) -> np.ndarray:
    """A truth table over byte values."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


#: Bytes of words that are separated by ASCII white space only.
NOT_SPACE = ~byte_set(SPACES)
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_set(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Powers are taken in two steps: within a row of so many, and by row.
POWER_ROW = 2048


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number modulo 2**64."""
    steps = np.full(n, base % 2**64, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def byte_values(lower: bool) -> np.ndarray:
    """A random-looking number for each byte; with ``lower``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and the ``len + 1`` offsets of the texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


class Words:
    """The words of a slice of texts.

    ``start``, ``end``: byte offsets in ``data``; ``doc``: the text of each word; ``hash``:
    equal for equal words; ``first``: where each text's words begin (``len + 1`` entries).
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, lower: bool):
        self.data, self.offsets = text_bytes(texts)
        self.inside = np.take(word_bytes, self.data)
        some = np.flatnonzero(np.diff(self.offsets))
        opens, closes = self.inside.copy(), self.inside.copy()
        opens[1:] &= ~self.inside[:-1]
        closes[:-1] &= ~self.inside[1:]
        begin, last = self.offsets[some], self.offsets[some + 1] - 1
        opens[begin], closes[last] = self.inside[begin], self.inside[last]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.doc = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))
        # Sums of bytes times powers of an odd number; a span's difference, shifted back, is its hash.
        rows = len(self.data) // POWER_ROW + 1
        sums = np.zeros(rows * POWER_ROW, np.uint64)
        np.take(byte_values(lower), self.data, out=sums[: len(self.data)])
        by_row = sums.reshape(rows, POWER_ROW)
        by_row *= powers(ODD, POWER_ROW)
        by_row *= powers(pow(ODD, POWER_ROW, 2**64), rows)[:, None]
        self._sums = np.cumsum(sums, out=sums)
        back = pow(ODD, -1, 2**64)
        self._back = powers(back, POWER_ROW), powers(pow(back, POWER_ROW, 2**64), rows + 1)
        self.hash = self.span_hash(self.start, self.end)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans ``[start, end)``; an empty span gives a constant."""
        low = np.where(start > 0, self._sums[np.maximum(start, 1) - 1], np.uint64(0))
        high = np.where(end > 0, self._sums[np.maximum(end, 1) - 1], np.uint64(0))
        back = self._back[0][start % POWER_ROW] * self._back[1][start // POWER_ROW]
        return mix((high - low) * back + (end - start).astype(np.uint64))

    def per_doc(self, values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
        """Sums by text of one value per word (or per item between ``offsets``)."""
        return sums_between(values, self.first if offsets is None else offsets)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by its first word."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(ODD) + words[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most SLICE_BYTES of text each, or one row."""
    at = np.concatenate([[0], np.cumsum(np.diff(text_bytes(batch.column(text))[1]))])
    row = 0
    while row < batch.num_rows:
        to = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(row, to - row)
        row = to


def annotate(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.RecordBatch], list],
    fields: dict[str, str],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with further columns that ``compute`` derives from slices of its rows.

    ``fields`` names the new columns with their SQL types. ``keep`` lists the columns of
    ``df`` to return (all by default); others reach ``compute`` but don't travel back.
    """
    keep = df.columns if keep is None else keep
    added = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    schema = T.StructType([df.schema[name] for name in keep] + added.fields)

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *found], [*keep, *fields])

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
