"""Removal of runs of lines that an earlier document, or an earlier place of the same one, already holds.

Lines are hashed, and winnowing picks fingerprints: of every ``WINDOW`` neighbouring runs of
``RUN_LINES`` lines the one with the least hash. Equal stretches of text pick equal
fingerprints, so each repeated run of ``RUN_LINES + WINDOW - 1`` lines is found without comparing
all lines. Each fingerprint leads to its first place in the corpus; from there the match is
extended both ways. A long line is a fingerprint by itself, and so is each run of ``RUN_LINES``
lines with as many words: text of that length is found however few lines it fills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, table
from .words import Words, binaries, mix, sequence_hashes, split, text_blocks

RUN_LINES = 2
WINDOW = 2
#: Words from which a repeated line, or ``RUN_LINES`` lines together, always count as a run.
LONG_LINE_WORDS = 50

_LINE_END = np.zeros(256, dtype=bool)
_LINE_END[0x0A] = True
_PRINTS = pa.list_(pa.struct([("print", pa.int64()), ("line", pa.int32())]))


def _lines(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
    """Lines with a word, as bounds in the text, and their numbers of words."""
    lines, words = split(data, bounds, _LINE_END), split(data, bounds)
    counts = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    full = counts > 0
    kept = np.append(0, np.cumsum(full))[lines.bounds]
    return Words(data, bounds, lines.starts[full], lines.ends[full], kept), counts[full]


def _chosen_runs(lines: Words, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and hash of the runs that are least in some window or have many words."""
    span = RUN_LINES + WINDOW - 1
    first, _ = lines.windows(span)
    runs = sequence_hashes(lines.hashes, RUN_LINES)
    least = first.copy()
    for k in range(1, WINDOW):
        least = np.where(runs[first + k] <= runs[least], first + k, least)
    starts, _ = lines.windows(RUN_LINES)
    total = np.append(0, np.cumsum(counts))
    chosen = np.union1d(least, starts[total[starts + RUN_LINES] - total[starts] >= LONG_LINE_WORDS])
    return chosen, runs[chosen]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_blocks(batch["text"]):
            lines, counts = _lines(data, bounds)
            place, prints = _chosen_runs(lines, counts)
            long_lines = np.flatnonzero(counts >= LONG_LINE_WORDS)
            place = np.append(place, long_lines)
            prints = np.append(prints, mix(lines.hashes[long_lines]))
            order = np.argsort(place, kind="stable")
            place, prints = place[order], prints[order]
            owner = np.searchsorted(lines.bounds, place, side="right") - 1
            found = pa.StructArray.from_arrays(
                [pa.array(prints.view(np.int64)), pa.array(place - lines.bounds[owner], pa.int32())], ["print", "line"]
            )
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(end - row + 1)), pa.int32()), found)
            columns = [batch["doc_id"].slice(row, end - row), binaries(lines.hashes, lines.bounds), lists.cast(_PRINTS)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lines", "prints"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal lines around matched fingerprints, along one shift between two documents."""
    for batch in batches:
        ids, starts, ends = [], [], []
        for row in batch.to_pylist():
            lines, source = (np.frombuffer(row[name], np.uint64) for name in ("lines", "source_lines"))
            low, high = max(0, row["shift"]), min(len(lines), len(source) + row["shift"])
            equal = np.concatenate([[False], lines[low:high] == source[low - row["shift"] : high - row["shift"]], [False]])
            edges = np.flatnonzero(equal[1:] != equal[:-1]) + low
            runs = np.unique(np.searchsorted(edges, row["matched"], side="right") - 1)
            runs = runs[(runs >= 0) & (runs % 2 == 0)]
            ids += [row["doc_id"]] * len(runs)
            starts += edges[runs].tolist()
            ends += edges[runs + 1].tolist()
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["doc_id", "start", "end"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of lines to remove: (doc_id, start, end), counting lines that have a word, the end exclusive."""
    prints = saved(docs.select("doc_id", "text").mapInArrow(
        _fingerprints, "doc_id long, lines binary, prints array<struct<print:long,line:int>>"
    ))
    places = prints.select("doc_id", F.inline("prints"))
    first = places.groupBy("print").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = places.join(first.select("print", "first"), "print").where("struct(doc_id, line) > first")
    matches = later.groupBy("doc_id", F.col("first.doc_id").alias("source"), (F.col("line") - F.col("first.line")).alias("shift")).agg(
        F.collect_set("line").alias("matched")
    )
    lines = prints.select("doc_id", "lines")
    sources = lines.select(F.col("doc_id").alias("source"), F.col("lines").alias("source_lines"))
    return matches.join(lines, "doc_id").join(sources, "source").select(
        "doc_id", "lines", "source_lines", "shift", "matched"
    ).mapInArrow(_extended, "doc_id long, start int, end int")


def _kept(text: str, runs: list[dict]) -> tuple[str, int]:
    """A text without runs of its lines, and how many lines go. A line without a word goes with the one before it."""
    lines = text.split("\n")
    number = np.cumsum([bool(line.strip(" \t\v\f\r")) for line in lines])
    removed = np.zeros(int(number[-1]) + 1, dtype=bool)
    for run in runs:
        removed[run["start"] + 1 : run["end"] + 1] = True
    return "\n".join(line for line, out in zip(lines, removed[number], strict=True) if not out), int(removed.sum())


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = [_lines(data, bounds)[0].counts for _, _, data, bounds in text_blocks(batch["text"])]
        gone = np.zeros(len(batch), dtype=np.int64)
        found = np.flatnonzero(batch["runs"].is_valid().to_numpy(zero_copy_only=False))
        texts = batch["text"]
        if len(found):
            cut = []
            for k in found.tolist():
                text, gone[k] = _kept(texts[k].as_py(), batch["runs"][k].as_py())
                cut.append(text)
            texts = pc.replace_with_mask(texts, batch["runs"].is_valid(), pa.array(cut, texts.type))
        columns = [batch["doc_id"], texts, pa.array(np.concatenate([np.zeros(0, np.int64), *totals])), pa.array(gone), batch["carried"]]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_removed", "carried"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, n_lines, n_removed, carried) without later copies of runs of lines.

    Afterwards no ``RUN_LINES + WINDOW - 1`` neighbouring lines that stay are, in the input, also
    neighbours earlier in the corpus; nor are any ``RUN_LINES`` with ``LONG_LINE_WORDS`` words in
    total, or a single line of as many. Earlier means a smaller doc_id, or higher up in the same
    document. Lines without a word do not count and do
    not interrupt a run. A null text stays null. Rows with one doc_id are one document's copies
    and treated alike. ``carried`` holds the row as it was, without its text.
    """
    runs = repeated_runs(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    carried = F.struct(*(c for c in docs.columns if c != "text")).alias("carried")
    joined = docs.select("doc_id", "text", carried).join(runs, "doc_id", "left")
    kind = joined.schema["carried"].dataType.simpleString()
    return joined.mapInArrow(_without_runs, f"doc_id long, text string, n_lines long, n_removed long, carried {kind}")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated runs of lines from every document of a data folder; the kept text as a digest."""
    kept = remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
