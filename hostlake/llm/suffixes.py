"""Suffix arrays over sequences of numbers, built by prefix doubling with array sorts."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """Suffixes of ``symbols`` in sorted order.

    ``order``: start positions, sorted. ``depth`` bounds how many leading symbols are
    compared; suffixes equal that far stay next to each other in any order.
    """

    def __init__(self, symbols: np.ndarray, depth: int | None = None):
        n = len(symbols)
        place = np.int32 if n < 1 << 31 else np.int64  # half the memory for all but giant texts
        order = np.argsort(symbols).astype(place)
        fresh = np.ones(n, bool)
        fresh[1:] = np.diff(symbols[order]) != 0
        rank = np.full(n + 1, -1, place)
        rank[order] = _first_slots(fresh, np.arange(n, dtype=place))
        reach = 1
        while depth is None or reach < depth:
            tied = ~fresh
            tied[:-1] |= ~fresh[1:]
            slots = np.flatnonzero(tied).astype(place)
            if not len(slots):
                break
            at = order[slots]
            key = rank[at].astype(np.int64)
            key *= n + 1
            key += rank[np.minimum(at, n - reach) + reach] + 1
            sort = np.argsort(key)
            at, key = at[sort], key[sort]
            del sort
            order[slots] = at
            fresh[slots[1:]] = np.diff(key) != 0
            rank[at] = _first_slots(fresh[slots], slots)
            reach *= 2
        self.symbols, self.order = symbols, order

    def common_prefixes(self) -> np.ndarray:
        """For each slot but the last, how many leading symbols it shares with the next slot; needs full depth.

        If the symbols before two neighbours are equal too, the suffixes from there on are also
        neighbours and share one symbol more. So only the other pairs are compared.
        """
        n = len(self.order)
        if n < 2:
            return np.zeros(0, np.int64)
        follower = np.full(n, -1, self.order.dtype)
        follower[self.order[:-1]] = self.order[1:]
        begins = np.ones(n, bool)
        begins[1:] = (follower[1:] < 1) | (self.symbols[:-1] != self.symbols[follower[1:] - 1])
        at = np.flatnonzero(begins)
        shared = _shared(self.symbols, at, follower[at].astype(np.int64))
        out = np.repeat(shared + at, np.diff(np.append(at, n))) - np.arange(n)
        return out[self.order[:-1]]


#: Symbols by which all pairs are compared together, before the few longer ones one by one.
SHORT = 64


def _shared(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols are equal from ``a`` and from ``b`` on, pair by pair; none where ``b`` is negative."""
    n, size = len(symbols), np.zeros(len(a), np.int64)
    rest = np.flatnonzero(b >= 0)
    for k in range(SHORT):
        rest = rest[np.maximum(a[rest], b[rest]) + k < n]
        rest = rest[symbols[a[rest] + k] == symbols[b[rest] + k]]
        size[rest] += 1
    for pair in rest:
        low, high, step = a[pair] + SHORT, b[pair] + SHORT, SHORT
        while width := min(step, n - max(low, high)):
            differs = symbols[low : low + width] != symbols[high : high + width]
            equal = int(differs.argmax()) if differs.any() else width
            size[pair] += equal
            if equal < width:
                break
            low, high, step = low + width, high + width, 2 * step
    return size


def _first_slots(fresh: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For each member of runs that begin where ``fresh`` is set, the slot of its run's first."""
    begins = np.flatnonzero(fresh)
    return np.repeat(slots[begins], np.diff(np.append(begins, len(fresh))))
