"""Phrase search in a shard of texts by an FM-index over words."""

from __future__ import annotations

import numpy as np


def suffix_array(rank: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, from the rank of each symbol (1 or more; the last one unique).

    Suffixes are sorted by their first 1, 2, 4, ... symbols until all differ. Ranks and positions
    below two million share one 64-bit sort key.
    """
    size, reach, place = len(rank), 1, np.arange(len(rank))
    bits = int(max(size, rank.max(initial=1))).bit_length()
    while True:
        after = np.zeros(size, dtype=np.int64)
        after[: max(0, size - reach)] = rank[reach:]
        if 3 * bits <= 63:
            keys = np.sort((rank << (2 * bits)) | (after << bits) | place)
            order, keys = keys & ((1 << bits) - 1), keys >> bits
            differs = keys[1:] != keys[:-1]
        else:
            order = np.lexsort((after, rank))
            differs = (rank[order][1:] != rank[order][:-1]) | (after[order][1:] != after[order][:-1])
        if differs.all():
            return order
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.append(1, 1 + np.cumsum(differs))
        reach *= 2


class WaveletTree:
    """Counts of a symbol before a position, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        start = np.zeros(len(end), dtype=np.int64)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FmIndex:
    """Index of a sequence of symbols from 0 up to ``stop``, which ends with ``stop``.

    Phrases do not hold ``stop``, and no two suffixes agree beyond one. Positions are kept for every
    ``every``-th symbol and for each first one after a stop.
    """

    def __init__(self, symbols: np.ndarray, stop: int, every: int = 16):
        stops = symbols == stop
        order = suffix_array(np.where(stops, stop + np.cumsum(stops), symbols + 1))
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last, stop + 1)
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=stop + 1)))
        self.sampled = (order % every == 0) | (self.last == stop)
        self.sample_rank = np.append(0, np.cumsum(self.sampled))
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the index that start with each phrase (rows of symbols, aligned to the right): first and end."""
        first, end = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.last))
        for k in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= k) & (first < end))
            symbol = phrases[live, -k]
            first[live] = self.smaller[symbol] + self.tree.rank(symbol, first[live])
            end[live] = self.smaller[symbol] + self.tree.rank(symbol, end[live])
        return first, np.maximum(end, first)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of index rows: step back through the text to the nearest kept position."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while len(walk := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[walk]]
            rows[walk] = self.smaller[symbol] + self.tree.rank(symbol, rows[walk])
            steps[walk] += 1
        return self.samples[self.sample_rank[rows]] + steps
