"""Words and n-gram hashes of whole Arrow text columns, without a Python loop over words.

A batch of texts is one block of UTF-8 bytes. Word bounds come from a table of separator
bytes, word hashes from eight bytes of a word at a time, and the hash of n consecutive
words from n multiply-adds. Equal words always hash alike, whatever batch they are in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled alone.
BLOCK_BYTES = 512 << 10

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII that is neither a digit nor a letter.
NON_ALPHANUMERIC = np.ones(256, dtype=bool)
NON_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Masks that keep the first 0 to 8 bytes of a little-endian value.
_FIRST_BYTES = np.array([256**k - 1 for k in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of consecutive texts: byte bounds in ``data`` and, per text, its range of words."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word: mixed pieces of eight bytes, each with its place in the word, added up."""
        sizes = self.ends - self.starts
        if not len(sizes):
            return np.zeros(0, dtype=np.uint64)
        pieces = (sizes + 7) // 8
        first = np.cumsum(pieces) - pieces
        place = ragged(np.zeros(len(sizes), dtype=np.int64), pieces)
        at = np.repeat(self.starts, pieces) + 8 * place
        padded = np.append(self.data, np.zeros(8, dtype=np.uint8))
        values = np.lib.stride_tricks.sliding_window_view(padded, 8)[at].view("<u8").ravel()
        values &= _FIRST_BYTES[np.minimum(np.repeat(self.ends, pieces) - at, 8)]
        values = mix(values + mix((place + 1).astype(np.uint64)))
        return mix(np.add.reduceat(values, first) + sizes.astype(np.uint64))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of n words that lies in one text."""
        first = np.arange(max(len(self) - n + 1, 0))
        last_text = np.repeat(self.bounds[1:], self.counts)
        first = first[first + n <= last_text[: len(first)]]
        return first, sequence_hashes(self.hashes, n)[first]


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on, where n values follow."""
    size = max(len(hashes) - n + 1, 0)
    out = np.full(size, n, dtype=np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k : k + size]
    return mix(out)


def split(data: np.ndarray, text_bounds: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """Words of the texts that lie end to end in ``data``; a text's end also ends a word."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[text_bounds] = True
    edges = np.flatnonzero(edge)
    within = inside[edges[:-1]] if len(edges) > 1 else np.zeros(0, dtype=bool)
    starts, ends = edges[:-1][within], edges[1:][within]
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int | None = None
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, text bounds) for blocks of rows; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        end = min(end, len(texts), row + (block_rows or len(texts)))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices starts[k], starts[k] + 1, ... for sizes[k] places, one k after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose k-th value is the bytes of values[bounds[k]:bounds[k + 1]]."""
    offsets = np.asarray(bounds, dtype=np.int64) * values.dtype.itemsize
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())
