"""Removal of passages that an earlier document already holds, by prefix-partitioned suffix trees.

The suffixes of all documents, as words, are dealt out by their first words: one word where few
suffixes start with it, else two, else four, so that every group fits in memory. Only nodes of
``PASSAGE_WORDS`` words matter, so a subtree is cut at that depth and its suffixes are kept as the
sorted hashes of their paths: equal neighbours are the leaves below one node. A node that an
earlier document shares is a repeat, and longer repeats are runs of such nodes.

Suffixes travel without their documents. Documents are handled in chunks of neighbouring ids; a
chunk sends each distinct suffix once, and gets back one bit for it: whether an earlier chunk has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, table
from .words import Words, ragged, sequence_hashes, split, text_blocks

#: Words of a repeated passage, at least.
PASSAGE_WORDS = 13
#: Text of one chunk of documents, and suffixes of one subtree, about.
CHUNK_BYTES = 4 << 20
SUBTREE_SUFFIXES = 2 << 20
#: First words that decide a suffix's subtree; each next length is for the prefixes that are too common.
PREFIX_WORDS = (1, 2, 4)
#: Prefixes counted apart, per length, by their hash.
PREFIX_SLOTS = 1 << 12

_PATH_BITS = np.uint64(56)


def _prefix_slots(words: Words, first: np.ndarray) -> list[np.ndarray]:
    """For each prefix length, the slot of every suffix."""
    return [(sequence_hashes(words.hashes, n)[first] % np.uint64(PREFIX_SLOTS)).astype(np.int64) for n in PREFIX_WORDS]


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(PREFIX_WORDS), PREFIX_SLOTS), dtype=np.int64)
    for batch in batches:
        for _, _, data, bounds in text_blocks(batch["text"]):
            words = split(data, bounds)
            first, _ = words.windows(PASSAGE_WORDS)
            for k, slot in enumerate(_prefix_slots(words, first)):
                totals[k] += np.bincount(slot, minlength=PREFIX_SLOTS)
    at = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["slot", "n"])


def subtree_table(docs: DataFrame) -> np.ndarray:
    """First subtree and number of subtrees, per prefix length and slot; no subtree sends a suffix to the next length."""
    counted = docs.select("text").mapInArrow(_count_prefixes, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(PREFIX_WORDS) * PREFIX_SLOTS, dtype=np.int64)
    for row in counted.toLocalIterator():
        totals[row.slot] = row.n
    rare = totals <= SUBTREE_SUFFIXES
    start = np.cumsum(np.where(rare, totals, 0)) // SUBTREE_SUFFIXES
    parts = rare.astype(np.int64)
    # The longest prefixes go on by the whole path where they are still too common.
    split_up = np.flatnonzero(~rare[-PREFIX_SLOTS:]) + len(totals) - PREFIX_SLOTS
    parts[split_up] = 1 + totals[split_up] // SUBTREE_SUFFIXES
    start[split_up] = start[-1] + 1 + np.cumsum(parts[split_up]) - parts[split_up]
    return np.stack([start, parts], axis=1).reshape(len(PREFIX_WORDS), PREFIX_SLOTS, 2)


def _subtrees(words: Words, first: np.ndarray, paths: np.ndarray, table: np.ndarray) -> np.ndarray:
    subtree = np.full(len(first), -1, dtype=np.int64)
    for slot, rows in zip(_prefix_slots(words, first), table, strict=True):
        start, parts = rows[slot, 0], rows[slot, 1]
        subtree = np.where((subtree < 0) & (parts > 0), start + (paths % np.maximum(parts, 1).astype(np.uint64)).astype(np.int64), subtree)
    return subtree


class _Chunk:
    """Suffixes of a chunk of documents: distinct paths by subtree, and where they occur."""

    def __init__(self, docs: pa.Table, table: np.ndarray):
        docs = docs.sort_by("doc_id")
        self.doc_ids = docs["doc_id"].combine_chunks()
        texts = docs["text"].cast(pa.large_string()).combine_chunks()
        self.words = [split(data, bounds) for _, _, data, bounds in text_blocks(texts)]
        firsts, paths, subtrees = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        before = 0
        for words in self.words:
            first, path = words.windows(PASSAGE_WORDS)
            path = path >> (np.uint64(64) - _PATH_BITS)
            firsts.append(first + before)
            paths.append(path)
            subtrees.append(_subtrees(words, first, path, table))
            before += len(words)
        self.first, paths, subtrees = map(np.concatenate, (firsts, paths, subtrees))
        self.paths, self.leader, self.node = np.unique(paths, return_index=True, return_inverse=True)
        # Two paths with one hash but different prefixes: the first decides the subtree for both.
        subtree = subtrees[self.leader]
        self.by_subtree = np.argsort(subtree.astype(np.uint16) if subtree.max(initial=0) < 1 << 16 else subtree, kind="stable")
        self.subtrees, self.starts = np.unique(subtree[self.by_subtree], return_index=True)


def _pack(sorted_paths: np.ndarray) -> bytes:
    """Differences of sorted numbers, byte by byte, which leaves the high bytes to compression."""
    return np.diff(sorted_paths, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _send(shared: Broadcast) -> Callable[[tuple, pa.Table], pa.Table]:
    def send(key: tuple, docs: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, shared.value)
        ordered = np.split(chunk.paths[chunk.by_subtree], chunk.starts[1:]) if len(chunk.subtrees) else []
        return pa.table({
            "subtree": pa.array(chunk.subtrees, pa.int64()),
            "chunk": pa.array([key[0].as_py()] * len(ordered), pa.int64()),
            "paths": pa.array([_pack(p) for p in ordered], pa.binary()),
        })

    return send


def _repeats(suffixes: pa.Table) -> pa.Table:
    """For each path that a chunk sent to this subtree: does an earlier chunk have it too?"""
    suffixes = suffixes.sort_by("chunk")
    sent = [_unpack(p) for p in suffixes["paths"].to_pylist()]
    paths = np.concatenate(sent)
    order = np.argsort(paths, kind="stable")
    repeated = np.empty(len(paths), dtype=bool)
    repeated[order] = np.append(False, paths[order][1:] == paths[order][:-1])
    bits = [np.packbits(part).tobytes() for part in np.split(repeated, np.cumsum([len(s) for s in sent])[:-1])]
    return pa.table({"subtree": suffixes["subtree"], "chunk": suffixes["chunk"], "repeated": pa.array(bits, pa.binary())})


def _cut(shared: Broadcast) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(docs, shared.value)
        earlier = np.zeros(len(chunk.paths), dtype=bool)
        bits = dict(zip(answers["subtree"].to_pylist(), answers["repeated"].to_pylist(), strict=True))
        for subtree, places in zip(chunk.subtrees.tolist(), np.split(chunk.by_subtree, chunk.starts[1:]), strict=False):
            earlier[places] = np.unpackbits(np.frombuffer(bits[subtree], np.uint8), count=len(places)).astype(bool)
        # Within the chunk, documents are in order: a path's first place is in its smallest document.
        ids = chunk.doc_ids.to_numpy()
        of_word = ids[np.repeat(np.arange(len(ids)), np.concatenate([words.counts for words in chunk.words]))]
        of_suffix = of_word[chunk.first]
        again = earlier[chunk.node] | (of_suffix[chunk.leader][chunk.node] < of_suffix)
        change = np.zeros(len(of_word) + 1, dtype=np.int64)
        change[chunk.first[again]] += 1
        change[chunk.first[again] + PASSAGE_WORDS] -= 1
        removed = np.cumsum(change)[:-1] > 0
        counts, gone, texts, before = [], [], [], 0
        for words in chunk.words:
            out = removed[before : before + len(words)]
            before += len(words)
            total = np.append(0, np.cumsum(out))
            counts.append(words.counts)
            gone.append(total[words.bounds[1:]] - total[words.bounds[:-1]])
            texts += kept_texts(words, ~out)
        return pa.table({
            "doc_id": chunk.doc_ids,
            "n_words": pa.array(np.concatenate(counts), pa.int64()),
            "n_removed": pa.array(np.concatenate(gone), pa.int64()),
            "text": pa.array(texts, pa.string()),
        })

    return cut


def kept_texts(words: Words, kept: np.ndarray) -> list[str]:
    """The kept words of each text, one space between them."""
    starts, sizes = words.starts[kept], words.ends[kept] - words.starts[kept] + 1
    copied = np.append(words.data, np.uint8(0x20))[ragged(starts, sizes)]
    ends = np.append(0, np.cumsum(sizes))
    copied[ends[1:] - 1] = 0x20
    raw, bounds = copied.tobytes(), ends[np.append(0, np.cumsum(kept))[words.bounds]].tolist()
    return [raw[a : max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:], strict=False)]


def _chunk_starts(docs: DataFrame) -> np.ndarray:
    """First doc_id of each chunk: neighbours in order of doc_id, with about ``CHUNK_BYTES`` of text together."""
    limit = CHUNK_BYTES

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            first = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
            size = np.add.reduceat(sizes, first) if len(first) else sizes
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(first)), pa.array(size)], ["first", "size"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size")
    ordered = saved(docs.where("doc_id is not null").select("doc_id", size)).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    starts, room = [], -1
    for first, size in sorted(ordered.mapInArrow(pieces, "first long, size long").collect()):
        if size > room:
            starts.append(first)
            room = limit
        room -= size
    return np.array(starts, dtype=np.int64)


def in_chunks(docs: DataFrame) -> DataFrame:
    """Add the number of its chunk to each document; chunks follow doc_id and hold about equal amounts of text."""
    starts = _chunk_starts(docs)

    @F.arrow_udf("long")
    def chunk_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.fill_null(0).to_numpy(), side="right"), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return docs.withColumn("chunk", chunk_of("doc_id"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row (doc_id, n_words, n_removed, text) per document, without the words of repeated passages.

    A word goes when ``PASSAGE_WORDS`` consecutive words around it also start in a document with a
    smaller doc_id; what is removed does not change what repeats. The text that stays is its
    words with one space between them. A null text has no words. Of rows with one doc_id none is
    earlier than the other; columns other than doc_id and text are not read. Ids may lie
    anywhere; only the rows of one doc_id always share a chunk.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(subtree_table(docs))
    chunked = in_chunks(docs)
    suffixes = chunked.groupBy("chunk").applyInArrow(_send(shared), "subtree long, chunk long, paths binary")
    answers = suffixes.groupBy("subtree").applyInArrow(_repeats, "subtree long, chunk long, repeated binary")
    return (
        chunked.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(_cut(shared), "doc_id long, n_words long, n_removed long, text string")
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from every document of a data folder; the kept text as a digest."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
