"""Groups of near-duplicate documents: those linked by a Jaccard similarity of 0.8 or more.

The product of the document by shingle matrix with its transpose would give every overlap. It is
taken in two blocks. The first holds, of each document, only its rarest shingles, as many as must
include one that a similar document shares (the size-derived bound); pairs that do not meet there,
or whose sizes differ too much, are discarded. The second counts the whole overlap of the others.

Documents with equal sets are one row of the matrix. A shingle that very many rows hold would pair
all of them, so each row is first paired with one other per shingle only. What links is merged into
components, and in the end rows of different components that still meet are paired, where the place
of the shingle among each document's rarest and the parity bits below allow them to be similar.

Before whole sets are moved, a pair must pass a bound on the size of its difference: every document
has a row of parity bits, one for each remainder of its shingles' hashes, and two sets differ in at
least as many shingles as bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import joined_by_id, saved, table
from .words import LOWER, binaries, mix, sequence_hashes, split, text_blocks

SHINGLE_WORDS = 5
#: Two documents link when 100 * shared shingles >= SIMILAR * all their shingles.
SIMILAR = 80
#: A shingle is common when one batch of documents holds it this often; at most COMMON_LIMIT are told apart.
COMMON_IN_BATCH = 2
COMMON_LIMIT = 1 << 20

#: Rounds in which a row meets one other per shingle, and how many of those, the closest, are compared in full.
ROUNDS = 3
CLOSEST = 2

#: Columns with the parity bits for 256 remainders, which travel with every shingle.
_BRIEF = ["p1", "p2", "p3", "p4"]

# A text's number in its block and its shingle's hash share one sort key.
_HASH_BITS = 52
_BLOCK_ROWS = (1 << (63 - _HASH_BITS)) - 1


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts its first row, the distinct shingles of each text by hash, and the texts' bounds in them."""
    for row, _, data, bounds in text_blocks(texts, block_rows=_BLOCK_ROWS):
        words = split(LOWER[data], bounds)
        first, hashes = words.windows(SHINGLE_WORDS)
        owner = np.repeat(np.arange(len(bounds) - 1), words.counts)[first]
        for n in range(1, SHINGLE_WORDS):  # a shorter text is one shingle
            short = np.flatnonzero(words.counts == n)
            if len(short):
                owner = np.append(owner, short)
                hashes = np.append(hashes, sequence_hashes(words.hashes, n)[words.bounds[short]])
        keys = np.sort(owner << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64))
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        yield row, keys & ((1 << _HASH_BITS) - 1), np.searchsorted(keys, np.arange(len(bounds)) << _HASH_BITS)


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.sort(np.concatenate([np.zeros(0, np.int64), *(shingles for _, shingles, _ in _sets(batch["text"]))]))
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        counts = np.diff(np.append(starts, len(hashes)))
        often = counts >= COMMON_IN_BATCH
        yield pa.RecordBatch.from_arrays([pa.array(hashes[starts[often]]), pa.array(counts[often])], ["shingle", "n"])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of common shingles, in order of their hash. Which ones are here changes no link; they are
    only kept out of the rarest shingles of most documents."""
    counted = docs.select("text").mapInArrow(_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(counted.orderBy(F.desc("n"), "shingle").limit(COMMON_LIMIT).toArrow()["shingle"].to_numpy())


def _rare(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.append(shared.value, -1)
        for batch in batches:
            for row, shingles, bounds in _sets(batch["text"]):
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                often = common[np.searchsorted(common[:-1], shingles)] == shingles
                # The order of shingles is: rare before common, then by hash.
                order = np.concatenate([np.flatnonzero(~often), np.flatnonzero(often)])
                order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
                kept = np.arange(len(owner)) - bounds[owner] < (sizes - -(-SIMILAR * sizes // 100) + 1)[owner]
                chosen = order[kept]
                sums = [
                    np.diff(np.append(np.uint64(0), np.cumsum(mix(shingles.view(np.uint64) + np.uint64(k))))[bounds]).view(np.int64)
                    for k in (1, 1 << 60)
                ]
                bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
                starts = np.append(0, np.cumsum(bits))
                odd = np.bincount(starts[owner] + (shingles & (bits[owner] - 1)), minlength=starts[-1]) & 1
                parity = np.packbits(odd.astype(np.uint8), bitorder="little")
                odd = np.bincount(owner * 256 + (shingles & 255), minlength=256 * len(sizes)) & 1
                brief = np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8").reshape(-1, 4)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner[kept], np.arange(len(bounds))), pa.int32()), pa.array(shingles[chosen])
                )
                columns = [batch["doc_id"].slice(row, len(sizes)), pa.array(sizes, pa.int64()), *map(pa.array, sums), binaries(parity, starts // 8), lists]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(pa.array(np.ascontiguousarray(brief[:, k])) for k in range(4))], ["doc_id", "n", "s1", "s2", "parity", "rare", *_BRIEF])

    return rare


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles, bounds in _sets(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(bounds) - 1), binaries(shingles, bounds)], ["doc_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(batch["left"], batch["right"], strict=True):
            a, b = np.frombuffer(left.as_buffer(), np.int64), np.frombuffer(right.as_buffer(), np.int64)
            both = np.sort(np.concatenate([a, b]))
            overlap = int((both[1:] == both[:-1]).sum())
            linked.append(100 * overlap >= SIMILAR * (len(both) - overlap))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def linked_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of doc_ids that are similar, by their whole sets."""
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = saved(joined_by_id(docs, ids, "left_semi").mapInArrow(_full_sets, "doc_id long, shingles binary"))
    left, right = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(side)) for k, side in (("a", "left"), ("b", "right")))
    return saved(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_similar, "a long, b long"))


def _sizes_fit(a: str, b: str) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILAR


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may be similar by their parity bits, and in how many bits they differ."""
    for batch in batches:
        apart = []
        for left, right in zip(batch["left"], batch["right"], strict=True):
            a, b = sorted((np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right)), key=len)
            while len(b) > len(a):  # bits of half as many remainders
                b = b[: len(b) // 2] ^ b[len(b) // 2 :]
            apart.append(int(np.bitwise_count(a ^ b).sum()))
        apart = np.array(apart, dtype=np.int64)
        # Sizes x and y with similarity s share s / (1 + s) * (x + y) shingles at least; the rest differ.
        may = apart * (100 + SIMILAR) <= (100 - SIMILAR) * batch["sizes"].to_numpy()
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(apart)], ["a", "b", "apart"]).filter(pa.array(may))


def close_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs (a, b, apart) that the parity bits do not rule out."""
    left, right = (rows.select(F.col("doc_id").alias(k), F.col("parity").alias(side), F.col("n").alias(f"n_{k}")) for k, side in (("a", "left"), ("b", "right")))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", F.expr("n_a + n_b").alias("sizes"))
    return joined.mapInArrow(_close, "a long, b long, apart long")


def _by_component(postings: DataFrame, links: DataFrame | None, seed: int) -> tuple[DataFrame, DataFrame]:
    """Postings with their component, and those outside the largest component of their shingle, with one member of it."""
    if links is None:
        placed = postings.withColumn("component", F.col("doc_id"))
    else:
        merged = connected_components(links).toDF("doc_id", "component")
        placed = saved(postings.join(merged, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    member = F.min(F.struct(F.xxhash64("doc_id", "shingle", F.lit(seed)).alias("h"), "doc_id", "n")).alias("member")
    parts = placed.groupBy("shingle", "component").agg(F.count("*").alias("k"), member)
    largest = parts.groupBy("shingle").agg(
        F.max(F.struct("k", F.xxhash64("component", "shingle").alias("h"), "component", "member")).alias("top"), F.count("*").alias("parts")
    )
    outside = placed.join(largest.where("parts > 1"), "shingle").where("component <> top.component")
    return placed, outside.select("shingle", "doc_id", "n", "place", *_BRIEF, "component", "top.member")


def _may_link() -> Column:
    """What must hold where two similar sets meet first in the order of shingles; what fails it is no such place.

    Similar sets share ``SIMILAR / (100 + SIMILAR)`` of their sizes' sum. From their first common shingle on, they
    can share no more than the shorter rest; and they differ in no fewer shingles than parity bits.
    """
    apart = " + ".join(f"bit_count({p} ^ {p}_a)" for p in _BRIEF)
    return F.expr(f"""{100 + SIMILAR} * least(n - place, n_a - place_a) >= {SIMILAR} * (n + n_a)
        and {100 + SIMILAR} * ({apart}) <= {100 - SIMILAR} * (n + n_a)""")


def _links(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Enough links (a, b) between documents with different sets to connect every group."""
    postings = rows.select("doc_id", "n", *_BRIEF, F.posexplode("rare").alias("place", "shingle"))
    held = postings.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    postings = saved(postings.join(held.select("shingle"), "shingle", "left_semi"))
    links = None
    for seed in range(ROUNDS):
        _, outside = _by_component(postings, links, seed)
        met = outside.where(_sizes_fit("n", "member.n")).select(F.col("doc_id").alias("a"), F.col("member.doc_id").alias("b")).distinct()
        close = close_pairs(rows, met).groupBy("a").agg(F.sort_array(F.collect_list(F.struct("apart", "b"))).alias("near"))
        found = linked_pairs(docs, saved(close.select("a", F.explode(F.slice("near", 1, CLOSEST)).alias("near")).select("a", "near.b")))
        links = found if links is None else links.union(found)
        if found.isEmpty():
            break
    placed, outside = _by_component(postings, links, ROUNDS)
    a = outside.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "n", "place", "component", *_BRIEF)))
    across = a.join(placed, "shingle").where("component <> component_a").where(_sizes_fit("n", "n_a")).where(_may_link())
    across = across.select(F.least("doc_id", "doc_id_a").alias("a"), F.greatest("doc_id", "doc_id_a").alias("b")).distinct()
    return links.union(linked_pairs(docs, saved(close_pairs(rows, across).select("a", "b"))))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) per document; a group's id is its smallest doc_id.

    A document's set holds its runs of ``SHINGLE_WORDS`` words with A-Z in lower case; a shorter text
    is one run. A null text, or one without words, has an empty set and is alone. Rows with one
    doc_id stay and share a group; other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    rows = saved(docs.mapInArrow(_rare(common), 
        "doc_id long, n long, s1 long, s2 long, parity binary, rare array<long>, p1 long, p2 long, p3 long, p4 long"))
    same = rows.where("n > 0").groupBy("s1", "s2").agg(F.min("doc_id").alias("first"))
    sets = saved(rows.select("doc_id", "n", "s1", "s2").join(same, ["s1", "s2"], "left"))
    copies = sets.where("doc_id <> first").select("doc_id").distinct()
    merged = connected_components(_links(docs, joined_by_id(rows.where("n > 0"), saved(copies), "left_anti"))).toDF("first", "component")
    return sets.join(merged, "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates among all documents of a data folder."""
    return near_duplicates(table(spark, folder, "documents"))
