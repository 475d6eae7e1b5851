"""Words that a text repeats over and over, found online with catchers over power-of-two blocks.

Words are numbered in each text. As words are appended, blocks of 1, 2, 4, ... of them complete, and
each becomes the catcher of its size: while the next block of that size fills up, every window that
ends with a new word is compared with the catcher. A match at distance q is the start of a square with
period q, between one and two blocks long; squares side by side merge into one run, which is then
followed both ways as far as it goes. Each word is compared once per block size. Numpy appends the
words of a block of texts together, size by size, so that short periods are known before their multiples.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, mix, split, text_blocks

#: A run is reported when it holds its period this often, and this many words.
REPEATS = 4
LEAST_WORDS = 6

Run = tuple[int, int, int]

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _agreement(values: np.ndarray, x: int, y: int, room: int, step: int) -> int:
    """How far ``values`` agree from x and from y on, up to ``room`` places, forwards or backwards."""
    done, size = 0, 64
    while done < room:
        size = min(2 * size, room - done)
        a, b = ((x + done, y + done) if step > 0 else (x - done - size + 1, y - done - size + 1))
        differ = np.flatnonzero(values[a : a + size] != values[b : b + size])
        if len(differ):
            return done + int(differ[0] if step > 0 else size - 1 - differ[-1])
        done += size
    return done


def find_runs(words: Words) -> list[Run]:
    """(first word, length, period) of every run in a block of texts, by position in the whole block.

    Only maximal runs with their smallest period are reported, ``REPEATS`` periods and
    ``LEAST_WORDS`` words long at least.
    """
    values, runs = words.hashes, []
    sizes, begins = np.repeat(words.counts, words.counts), np.repeat(words.bounds[:-1], words.counts)
    number = np.arange(len(values)) - begins
    ends = begins + sizes
    windows, block = values, 1
    while len(values) and REPEATS * block <= words.counts.max():
        fits = np.flatnonzero((number >= block) & (number + block <= sizes))
        catcher = fits - number[fits] % block - block
        caught = np.zeros(len(values) + block, dtype=bool)
        caught[fits] = windows[fits] == windows[catcher]
        # A long enough run matches two catchers in a row; the first match stands for all that follow.
        before = np.zeros(len(values), dtype=bool)
        before[block:] = caught[: len(values)][:-block]
        first = np.flatnonzero(caught[: len(values)] & caught[block:] & ~(before & (number >= 2 * block)))
        # Inside a run that is known already, a longer period is only a multiple of its own.
        reach = np.zeros(len(values) + 1, dtype=np.int64)
        for start, length, _ in runs:
            reach[start] = max(reach[start], start + length)
        reach = np.maximum.accumulate(reach)
        periods = block + number[first] % block
        new = reach[first - periods] < first + block
        found = set()
        for second, period in zip(first[new].tolist(), periods[new].tolist(), strict=True):
            one = second - period
            left = _agreement(values, one - 1, second - 1, one - int(begins[one]), -1)
            right = _agreement(values, one, second, int(ends[one]) - second, 1)
            if left + right + period >= max(LEAST_WORDS, REPEATS * period):
                found.add((one - left, left + right + period, period))
        runs += found
        windows = mix(windows[:-block] * np.uint64(0x9E3779B97F4A7C15) + windows[block:])
        windows = np.append(windows, np.zeros(block, dtype=np.uint64))
        block *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    data = words.data.copy()
    place = np.flatnonzero(keep)
    text = np.searchsorted(words.bounds, place, side="right")
    followed = place[:-1][text[1:] == text[:-1]]
    data[words.ends[followed]] = 0x20
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[words.starts[place]] += 1
    stops = words.ends[place].copy()
    stops[:-1] += text[1:] == text[:-1]
    np.subtract.at(inside, stops, 1)
    kept = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    offsets = np.append(0, np.cumsum(kept))[words.text_bounds]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_blocks(batch["text"]):
            words = split(data, bounds)
            keep, found = np.ones(len(words), dtype=bool), [[] for _ in range(end - row)]
            for start, length, period in find_runs(words):
                keep[start + period : start + length] = False
                text = int(np.searchsorted(words.bounds, start, side="right")) - 1
                found[text].append((start - int(words.bounds[text]), length, period))
            strongest = [min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else None for runs in found]
            rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs in found]
            best = [r and dict(zip(("start", "length", "period"), r, strict=True)) for r in strongest]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, end - row), pa.array(words.counts), pa.array(rows, pa.list_(_RUN)), pa.array(best, _RUN), _joined(words, keep)],
                ["doc_id", "n_words", "runs", "strongest", "text"],
            )


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """One row (doc_id, n_words, runs, strongest, text) per document, each run cut down to its first period.

    ``runs`` are the stretches that repeat (start, length, period in words), by start, then period;
    ``strongest`` is the one with most repeats (ties: smallest start, then period), or null. The text
    that stays is its words with one space between them. A null text has no words. Repeated rows stay;
    other columns are not read.
    """
    run = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(_collapse, f"doc_id long, n_words long, runs array<{run}>, strongest {run}, text string")


def repetition_digests(collapsed: DataFrame) -> DataFrame:
    """The strongest run of each document, with digests of all runs and of the text that stays."""
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return collapsed.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
