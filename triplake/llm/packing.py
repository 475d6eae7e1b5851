"""Packs documents into sequences of a fixed number of tokens, as few as it can.

Only the histogram of piece lengths decides how sequences are filled, and it has no more entries than
a sequence has tokens, however many documents there are. Longer pieces are put into classes of similar
length. A configuration says how many pieces of each class share a sequence; how often to use each is a
linear program over the histogram. Multiplicative weights solve it: classes that are still short of
sequences weigh more, and a knapsack by dynamic programming prices the next configuration. Its counts
are rounded down, and what is left, short pieces above all, goes where it fits best.

The plan is a table of ranges: which pieces of one length go to which sequences, at what offset. Each
piece finds its place in it by its rank among pieces of its length, so no task holds a whole length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from .storage import saved, table
from .words import LOWER, Words, ragged, split, text_blocks

#: Tokens of a sequence, and the id that ends each document.
CAPACITY = 4096
END_ID = 1
#: The tokenizer's file in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Text encoded at once, and words remembered before a task starts afresh.
ENCODED_BYTES = 2 << 20
KNOWN_WORDS = 3_000_000
#: Pieces of at least this share of a sequence are planned by configurations, in so many classes.
LONG_SHARE = 1 / 16
CLASSES = 32
#: Step of the multiplicative weights; the program is solved to about this share of its optimum.
STEP = 0.2
#: Capacity units of the knapsack.
UNITS = 256

Pieces = tuple[int, int, int]  # length, first rank, number


_LETTERS, _SIGNS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTERS[0x61:0x7B] = True
_SIGNS[[0x21, 0x22, *range(0x28, 0x30), 0x3A, 0x3B, 0x3F]] = True


def _parts(data: np.ndarray, text_bounds: np.ndarray) -> Words:
    """Words of lower-case texts, cut where a letter meets a common sign."""
    words = split(data, text_bounds)
    letters, signs = _LETTERS[data], _SIGNS[data]
    meet = np.zeros(len(data) + 1, dtype=bool)
    meet[1:-1] = (letters[:-1] & signs[1:]) | (signs[:-1] & letters[1:])
    meet[text_bounds] = False
    cuts = np.flatnonzero(meet)
    starts, ends = (np.sort(np.append(edges, cuts), kind="stable") for edges in (words.starts, words.ends))
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


class WordEncoder:
    """Token ids of whole texts; a word is encoded once and remembered.

    The tokenizer ignores case and white space, and joins nothing across white space or between ASCII letters
    and signs other than the apostrophe, so what lies between those can be encoded alone.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.array([END_ID], np.uint32), np.array([0, 1])

    def encode(self, data: np.ndarray, text_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, each text's followed by the end id, and the texts' bounds in them."""
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        words = _parts(LOWER[data], text_bounds)
        distinct, where = np.unique(words.hashes, return_index=True)
        new = where[~np.isin(distinct, self.hashes, assume_unique=True)]
        if len(new):
            raw = words.data.tobytes()
            encoded = self.tokenizer.encode_batch_fast(
                [raw[s:e].decode() for s, e in zip(words.starts[new].tolist(), words.ends[new].tolist(), strict=True)], add_special_tokens=False)
            ids = [e.ids for e in encoded]
            at = len(self.bounds) - 1 + np.arange(len(ids))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(i) for i in ids]))
            self.ids = np.append(self.ids, np.array([i for some in ids for i in some], dtype=np.uint32))
            hashes = np.append(self.hashes, words.hashes[new])
            order = np.argsort(hashes, kind="stable")  # two sorted stretches
            self.hashes, self.at = hashes[order], np.append(self.at, at)[order]
        at = np.insert(self.at[np.searchsorted(self.hashes, words.hashes)], words.bounds[1:], 0)
        sizes = self.bounds[at + 1] - self.bounds[at]
        texts = words.bounds + np.arange(len(words.bounds))
        return self.ids[ragged(self.bounds[at], sizes)], np.append(0, np.cumsum(sizes))[texts]


_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's token ids into pieces of ``capacity``; the last may be shorter.

    (doc_id, piece, start, length, ids_crc32, part, local): ``local`` numbers the pieces of one length in
    a task, ``part``. A null text has only the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = zlib.crc32(shared.value.encode())
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(shared.value))
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for row, _, data, text_bounds in text_blocks(batch["text"], ENCODED_BYTES):
                ids, bounds = encoder.encode(data, text_bounds)
                counts = -(-np.diff(bounds) // capacity)
                piece = ragged(np.zeros(len(counts), dtype=np.int64), counts)
                begin = np.repeat(bounds[:-1], counts) + capacity * piece
                length = np.minimum(np.repeat(bounds[1:], counts) - begin, capacity)
                view, crc, local = memoryview(ids.astype("<u4")).cast("B"), [], []
                for b, n in zip(begin.tolist(), length.tolist(), strict=True):
                    crc.append(zlib.crc32(view[4 * b : 4 * (b + n)]))
                    local.append(seen[n])
                    seen[n] += 1
                columns = [batch["doc_id"].take(pa.array(row + np.repeat(np.arange(len(counts)), counts))), pa.array(piece, pa.int32()),
                           capacity * piece, length, crc, np.full(len(piece), part), local]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "local"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, local long")


def _best_configuration(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many pieces of each class to put into one sequence for the highest value, in units of capacity."""
    best, chosen = np.zeros(UNITS + 1), np.full(UNITS + 1, -1)
    for room in range(1, UNITS + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fitting:
            gains = values[:fitting] + best[room - sizes[:fitting]]
            k = int(gains.argmax())
            if gains[k] > best[room]:
                best[room], chosen[room] = gains[k], k
    counts, room = np.zeros(len(sizes), dtype=np.int64), UNITS
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            counts[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return counts


def configurations(sizes: np.ndarray, wanted: np.ndarray) -> dict[tuple[int, ...], float]:
    """How often to use each configuration so that every class gets ``wanted`` places in few sequences.

    ``sizes`` ascend, in units of capacity. Each step uses the configuration of the highest price until one
    class is covered once more; covered classes lose weight.
    """
    covered, target = np.zeros(len(sizes)), max(np.log(len(sizes)) / STEP, 1.0)
    used: dict[tuple[int, ...], float] = defaultdict(float)
    while covered.min() < target:
        values = np.where(covered < target, (1 - STEP) ** covered / wanted, 0.0)
        chosen = _best_configuration(values / values.max(), sizes)
        share = np.where(chosen > 0, chosen / wanted, 0.0)
        used[tuple(chosen.tolist())] += 1 / share.max()
        covered += share / share.max()
    return {chosen: times / target for chosen, times in used.items()}


class Plan:
    """Places for all pieces of a histogram (length to number), as ranges of ranks and sequences."""

    def __init__(self, histogram: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.sequences = capacity, 0
        self.placed: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left: first sequence, number
        left = {length: [(length, 0, n)] for length, n in histogram.items() if n}
        self._configure(left)
        for length in sorted(left, reverse=True):
            for pieces in left[length]:
                self._fit(pieces)

    def _place(self, pieces: Pieces, first: int, room: int) -> None:
        self.placed.append((pieces[0], pieces[1], first, self.capacity - room))

    def _new(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _configure(self, left: dict[int, list[Pieces]]) -> None:
        """Fill sequences by the configurations' whole counts, taking pieces out of ``left``."""
        lengths = [n for n in sorted(left) if n >= self.capacity * LONG_SHARE]
        if not lengths:
            return
        numbers = np.cumsum([left[n][0][2] for n in lengths])
        classes: dict[int, list[int]] = defaultdict(list)
        for length, upto in zip(lengths, numbers.tolist(), strict=True):
            classes[(upto - 1) * CLASSES // int(numbers[-1])].append(length)
        groups = list(classes.values())
        sizes = np.array([-(-g[-1] * UNITS // self.capacity) for g in groups])
        queues = [[left.pop(n)[0] for n in reversed(g)] for g in groups]
        wanted = np.array([sum(n for _, _, n in q) for q in queues])
        for chosen, times in sorted(configurations(sizes, wanted).items(), key=lambda c: -c[1]):
            counts = np.array(chosen)
            n = min(int(times), int((wanted[counts > 0] // counts[counts > 0]).min()))
            if not n:
                continue
            wanted -= n * counts
            filled = [(self._new(n), n, self.capacity)]
            for k in np.repeat(np.arange(len(counts)), counts).tolist():
                filled = self._share_out(queues[k], filled)
            for first, number, room in filled:
                self.open.setdefault(room, []).append((first, number))
        for queue in queues:
            for pieces in queue:
                left.setdefault(pieces[0], []).append(pieces)

    def _share_out(self, queue: list[Pieces], sequences: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Give one piece from the front of ``queue`` to each sequence (first, number, room)."""
        after = []
        for first, number, room in sequences:
            while number:
                length, rank, there = queue[0]
                n = min(number, there)
                self._place(queue[0], first, room)
                after.append((first, n, room - length))
                queue[0] = (length, rank + n, there - n)
                if there == n:
                    queue.pop(0)
                first, number = first + n, number - n
        return after

    def _fit(self, pieces: Pieces) -> None:
        """Put each piece where it leaves the least room; open sequences where none has room."""
        length, rank, number = pieces
        while number:
            room = min((r for r in self.open if r >= length), default=0)
            if not room:
                fresh = -(-number // (self.capacity // length))
                room = self.capacity
                self.open[room] = [(self._new(fresh), fresh)]
            first, there = self.open[room].pop()
            n = min(number, there)
            self._place((length, rank, n), first, room)
            if n < there:
                self.open[room].append((first + n, there - n))
            if not self.open[room]:
                del self.open[room]
            if room > length:
                self.open.setdefault(room - length, []).append((first, n))
            rank, number = rank + n, number - n

    def table(self) -> np.ndarray:
        """Rows (length, first rank, first sequence, offset), in that order."""
        return np.array(sorted(self.placed), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces from :func:`token_pieces`, which are written once first.

    The driver gets one row per length. Pieces of one length are interchangeable: those of a task follow each
    other in rank, and the tasks' first ranks come from sums per task and length.
    """
    pieces = saved(pieces)
    counts = saved(pieces.groupBy("length", "part").count())
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(Plan(histogram, capacity).table())
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("local"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        firsts = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            row = plan[np.searchsorted(firsts, batch["length"].to_numpy() << 48 | rank, side="right") - 1] if len(rank) else plan[:0]
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], [*kept, "sequence_id", "offset"])

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document of a data folder; ``tokenizer`` is the path of a tokenizer's file."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return pack(token_pieces(table(spark, folder, "documents"), file.read()))
