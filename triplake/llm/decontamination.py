"""Benchmark passages in training documents: each shard of documents is indexed, and the
benchmark's phrases are looked up in it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fm_index import FmIndex
from .storage import table
from .words import LOWER, NON_ALPHANUMERIC, Words, ragged, split, text_blocks

#: Words of a phrase; an item with fewer is one phrase.
PHRASE_WORDS = 13
#: A document is contaminated when at least this share of its words lies in phrases.
CONTAMINATED = 0.05
#: Benchmark text looked up in one pass over the documents; a larger benchmark takes more passes.
PASS_BYTES = 64 << 20
#: Text of one index; a longer document has an index of its own.
SHARD_BYTES = 2 << 20

HITS_SCHEMA = "doc_id long, n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as rows of word numbers, aligned to the right, and the items that hold each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[str]
    item_of: np.ndarray
    item_bounds: np.ndarray


def _words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    for row, _, data, bounds in text_blocks(texts, SHARD_BYTES):
        yield row, split(LOWER[data], bounds, NON_ALPHANUMERIC)


def phrases_of(item_ids: list, texts: list[str | None]) -> Phrases:
    """All runs of ``PHRASE_WORDS`` words of each item, or the whole of a shorter one."""
    hashes, bounds = [np.zeros(0, np.uint64)], [0]
    for _, words in _words(pa.array(texts, pa.string())):
        hashes.append(words.hashes)
        bounds.extend((bounds[-1] + words.bounds[1:]).tolist())
    vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
    rows: dict[bytes, set[int]] = {}
    for item, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
        length = min(PHRASE_WORDS, end - start)
        for first in range(start, end - length + 1) if length else ():
            rows.setdefault(numbers[first : first + length].astype(np.int32).tobytes(), set()).add(item)
    lengths = np.array([len(row) // 4 for row in rows], dtype=np.int64)
    words = np.full((len(rows), PHRASE_WORDS), -1, dtype=np.int64)
    for k, row in enumerate(rows):
        words[k, PHRASE_WORDS - lengths[k] :] = np.frombuffer(row, np.int32)
    holders = [sorted(items) for items in rows.values()]
    return Phrases(
        vocabulary, words, lengths, [str(i) for i in item_ids],
        np.array([i for h in holders for i in h], dtype=np.int64), np.append(0, np.cumsum([len(h) for h in holders])).astype(np.int64),
    )


def _find(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of phrases in a shard of texts: phrase and first word."""
    stop = len(phrases.vocabulary)
    if not stop or not len(words):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    hashes = words.hashes
    symbols = np.minimum(np.searchsorted(phrases.vocabulary, hashes), stop - 1)
    symbols[phrases.vocabulary[symbols] != hashes] = stop
    # No phrase fits into a run of known words shorter than the shortest phrase.
    edge = np.ones(len(words) + 1, dtype=bool)
    edge[1:-1] = (symbols[1:] == stop) != (symbols[:-1] == stop)
    edge[words.bounds] = True
    sizes = np.diff(np.flatnonzero(edge))
    symbols[np.repeat(sizes < phrases.lengths.min(), sizes)] = stop
    # A stop before each text, and one for each run of other words.
    heads = words.bounds[:-1][words.counts > 0]
    symbols, word = np.insert(symbols, heads, stop), np.insert(np.arange(len(words)), heads, -1)
    symbols, word = np.append(symbols, stop), np.append(word, -1)
    kept = np.append(True, (symbols[1:] != stop) | (symbols[:-1] != stop))
    kept[-1] = True
    index = FmIndex(symbols[kept], stop)
    first, end = index.search(phrases.words, phrases.lengths)
    sizes = end - first
    return np.repeat(np.arange(len(sizes)), sizes), word[kept][index.locate(ragged(first, sizes))]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the words covered by benchmark phrases, as merged spans, and the items they are from.

    Words are runs of letters, digits and non-ASCII signs with A-Z in lower case; spans count
    words. A null text has none. Benchmark texts go to every task, ``PASS_BYTES`` of them at a
    time; each pass reads the documents once. Repeated rows stay (several passes join them, as one
    doc_id is one document); other columns are not read.
    """
    sized = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // PASS_BYTES) or 1
    parts = []
    for k in range(passes):
        items = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(phrases_of([i.item_id for i in items], [i.text for i in items]))
        parts.append(docs.select("doc_id", "text").mapInArrow(_search(shared), HITS_SCHEMA))
    if passes == 1:
        return parts[0]
    return reduce(DataFrame.union, parts).groupBy("doc_id").applyInArrow(_merged, HITS_SCHEMA)


def _merged(rows: pa.Table) -> pa.Table:
    """One row from those that several passes found for a document."""
    found = rows.to_pylist()
    hit = np.zeros(found[0]["n_words"] + 2, dtype=bool)
    for span in (s for row in found for s in row["spans"]):
        hit[span["start"] + 1 : span["end"] + 1] = True
    edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
    merged = found[0] | {
        "n_hit": int(hit.sum()),
        "item_ids": sorted({i for row in found for i in row["item_ids"]}),
        "spans": [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)],
    }
    return pa.Table.from_pylist([merged], schema=rows.schema)


def _search(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for row, words in _words(batch["text"]):
                yield _hits(batch["doc_id"].slice(row, len(words.counts)), words, phrases)

    return search


def _hits(doc_ids: pa.Array, words: Words, phrases: Phrases) -> pa.RecordBatch:
    phrase, start = _find(words, phrases)
    change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + phrases.lengths[phrase], minlength=len(words) + 1)
    # The text of each hit word, else 0: a span is a run of one number.
    text_of = np.repeat(np.arange(1, len(doc_ids) + 1), words.counts)
    hit = np.concatenate([[0], np.where(np.cumsum(change)[:-1] > 0, text_of, 0), [0]])
    edge = hit[1:] != hit[:-1]
    first, end = np.flatnonzero(edge & (hit[1:] > 0)), np.flatnonzero(edge & (hit[:-1] > 0))
    owner = hit[first + 1] - 1
    items: list[set[str]] = [set() for _ in range(len(doc_ids))]
    for pair in np.unique((text_of[start] - 1) * len(phrases.lengths) + phrase).tolist():
        text, p = divmod(pair, len(phrases.lengths))
        items[text].update(phrases.items[i] for i in phrases.item_of[phrases.item_bounds[p] : phrases.item_bounds[p + 1]])
    spans = [pa.array(place - words.bounds[owner], pa.int32()) for place in (first, end)]
    columns = [
        doc_ids,
        pa.array(words.counts, pa.int64()),
        pa.array(np.bincount(hit, minlength=len(doc_ids) + 1)[1:], pa.int64()),
        pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(len(doc_ids) + 1)), pa.int32()), pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "item_ids", "spans"])


def with_verdict(hits: DataFrame) -> DataFrame:
    """Add whether a document is contaminated: ``CONTAMINATED`` of its words lie in phrases."""
    return hits.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / CONTAMINATED) >= F.col("n_words")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Look up every benchmark phrase in every document of a data folder."""
    hits = with_verdict(benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
