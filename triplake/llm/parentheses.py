"""A tree as balanced parentheses: subtrees, their sums and their minima, for all nodes at once."""

from __future__ import annotations

import numpy as np

#: Parentheses per block; each block keeps the least excess of opening over closing ones in it.
BLOCK = 64


class Tree:
    """A tree given by the depths of its nodes in preorder, the root's being 0."""

    def __init__(self, depth: np.ndarray):
        self.size = len(depth)
        number = np.arange(self.size)
        self.opens = 2 * number - depth
        opening = np.zeros(2 * self.size, dtype=bool)
        opening[self.opens] = True
        self.excess = np.cumsum(np.where(opening, 1, -1))
        self.leaf_pairs = np.cumsum(opening & ~np.append(opening[1:], True))
        self.closes = self._find_closes()
        #: Preorder number after the last node of each subtree.
        self.ends = number + (self.closes - self.opens + 1) // 2
        keys = np.sort(depth * self.size + number)
        #: The last node one level up before each node; -1 for the root.
        self.parents = np.where(depth > 0, keys[np.searchsorted(keys, (depth - 1) * self.size + number) - 1] % self.size, -1)

    def _find_closes(self) -> np.ndarray:
        """For each opening parenthesis the next place with a smaller excess than its own, block by block."""
        blocks = 1 << max(-(-len(self.excess) // BLOCK) - 1, 0).bit_length()
        padded = np.full(blocks * BLOCK, -1, dtype=np.int64)
        padded[: len(self.excess)] = self.excess
        least = [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(least[-1]) > 1:
            least.append(least[-1].reshape(-1, 2).min(axis=1))
        wanted, place = self.excess[self.opens] - 1, self.opens + 1

        def scan(rows: np.ndarray) -> np.ndarray:
            """Move on inside the blocks; returns the rows that left theirs without a match."""
            outside = []
            while len(rows):
                rows = rows[padded[place[rows]] > wanted[rows]]
                place[rows] += 1
                left = place[rows] % BLOCK == 0
                outside.append(rows[left])
                rows = rows[~left]
            return np.concatenate(outside) if outside else rows

        fresh = place % BLOCK == 0
        rest = np.concatenate([scan(np.flatnonzero(~fresh)), np.flatnonzero(fresh)])
        block, level = place[rest] // BLOCK, 0
        found = np.zeros(len(rest), dtype=np.int64)
        open_rows = np.arange(len(rest))
        reached = []
        while len(open_rows):  # up: over blocks, then over ever larger groups of them
            hit = least[level][block[open_rows]] <= wanted[rest[open_rows]]
            reached.append((level, open_rows[hit]))
            open_rows = open_rows[~hit]
            block[open_rows] += 1
            even = block[open_rows] % 2 == 0
            odd = open_rows[~even]
            hit = least[level][block[odd]] <= wanted[rest[odd]]
            reached.append((level, odd[hit]))
            block[odd[~hit]] += 1
            open_rows = np.concatenate([open_rows[even], odd[~hit]])
            block[open_rows] //= 2
            level += 1
        for level, rows in reached:  # down: to the first block of the group
            at = block[rows]
            for below in range(level - 1, -1, -1):
                at = 2 * at
                at += least[below][at] > wanted[rest[rows]]
            found[rows] = at
        place[rest] = found * BLOCK
        scan(rest)
        return place

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each subtree."""
        total = np.append(0, np.cumsum(values))
        return total[self.ends] - total[: self.size]

    def leaves(self) -> np.ndarray:
        """Number of leaves in each subtree: the leaf pairs between its parentheses."""
        return self.leaf_pairs[self.closes] - self.leaf_pairs[self.opens] + (self.ends == np.arange(self.size) + 1)

    def minima(self, values: np.ndarray) -> np.ndarray:
        """Minimum over each subtree, from minima of 1, 2, 4, ... neighbours."""
        out, first = values.copy(), np.arange(self.size)
        span, least = self.ends - first, values
        width = 1
        while width <= self.size:
            rows = np.flatnonzero((span >= width) & (span < 2 * width))
            out[rows] = np.minimum(least[rows], least[self.ends[rows] - width])
            least = np.minimum(least[:-width], least[width:]) if len(least) > width else least[:0]
            width *= 2
        return out
