"""Byte-level BPE: whole texts to token ids and back, by a vocabulary of ranked byte strings.

Spark hands each task batches of texts. A batch is split into pieces at the pattern's bounds, and
only pieces that the task has not met are encoded: a recursive DuckDB query holds one row per
token and position, joins neighbours to the merge table, and contracts each piece's pair of
lowest rank, leftmost first, until no pair can merge. Ordered aggregation then gives the piece's
ids and its decoded bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Collection, Iterator
from contextlib import closing
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from .storage import table
from .words import Words, binaries, ragged, text_blocks

#: The vocabulary file in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Bytes encoded by one query, and pieces remembered before a task starts afresh.
QUERY_BYTES = 1 << 17
KNOWN_PIECES = 1_000_000
#: Pieces of more bytes than this are encoded by the query that contracts long runs at once.
LONG_PIECE = 256
#: Text encoded at once: fewer, larger blocks look known pieces up less often.
ENCODED_BYTES = 1 << 20

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]

# Each step contracts every occurrence of a part's pair of lowest rank; a token that went into the one
# before it becomes null. Where such pairs overlap, as in a run of one letter, the leftmost goes first:
# here one of each run in a step.
_SHORT = """
  select piece, pos, case when r1 = best and r2 is distinct from best then null when r = best and r1 is distinct from best then best else token end from (
    select piece, pos, token, r, min(r) over (w rows between unbounded preceding and unbounded following) as best,
      lag(r) over w as r1, lag(r, 2) over w as r2 from ranked window w as (partition by piece order by pos))
  where best is not null"""
# And here every other pair of each run; gap is the last row before this one that starts no such pair.
_LONG = """
  select piece, pos, case when (n - 1 - gap) % 2 = 1 then null when r = best then best else token end from (
    select *, coalesce(max(case when r is distinct from best then n end)
      over (partition by piece order by pos rows between unbounded preceding and 1 preceding), 0) as gap from (
      select piece, pos, token, r, row_number() over w as n,
        min(r) over (w rows between unbounded preceding and unbounded following) as best
      from ranked window w as (partition by piece order by pos)))
  where best is not null"""
# Only the latest token of each place is kept, not the rows of every step.
_ENCODE = """
with recursive parts(piece, pos, token) using key (piece, pos) as (
  select piece, pos, token from pieces
  union all
  (with ranked as (
    select piece, pos, token, r from (
      select piece, pos, token, token::bigint << 32 | lead(token) over (partition by piece order by pos) as pair from parts where token is not null
    ) left join merges using (pair)) {contract})
)
select list(token order by pos) as ids, list(bytes order by pos) as decoded
from parts join vocabulary using (token) group by piece order by piece"""


def _neighbours(words: Collection[bytes]) -> np.ndarray:
    """Which two bytes stand side by side in some word: no merge ever joins any others."""
    text = np.frombuffer(b"".join(words), np.uint8)
    inside = np.ones(len(text), dtype=bool)
    inside[np.cumsum([len(w) for w in words]) - 1] = False
    found = np.zeros((256, 256), dtype=bool)
    found[text[:-1][inside[:-1]], text[1:][inside[:-1]]] = True
    return found


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}


def _character_kinds() -> np.ndarray:
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


class Codec:
    """Encodes and decodes blocks of texts by one vocabulary; remembers the pieces it has met.

    Its database opens when it is needed; ``close`` gives that memory back and keeps the pieces.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.kinds = _character_kinds()
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.neighbours = _neighbours(ranks)
        pairs = ((ranks[w[:i]] << 32 | ranks[w[i:]], r) for w, r in ranks.items() for i in range(1, len(w)) if w[:i] in ranks and w[i:] in ranks)
        merges = pa.table(dict(zip(("pair", "r"), np.fromiter(pairs, dtype=np.dtype((np.int64, 2))).T, strict=True)))
        words = pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks, pa.binary())})
        self.tables = {"merges": merges, "vocabulary": words}
        self._forget()

    @cached_property
    def db(self) -> duckdb.DuckDBPyConnection:
        db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        for name, rows in self.tables.items():
            db.register("given", rows)
            db.execute(f"create table {name} as select * from given")
        return db

    def close(self) -> None:
        if "db" in vars(self):
            self.db.close()
            del self.db

    def _forget(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.id_bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.bytes, self.byte_bounds = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Where the split pattern's matches start and end (letters, numbers, other signs, each with
        one space before; contractions; remaining white space)."""
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        kinds, size = self.kinds[chars], len(chars)
        first = np.zeros(size + 1, dtype=bool)
        first[np.searchsorted(place, bounds)] = True
        run = first.copy()
        run[1:size] |= kinds[1:] != kinds[:-1]
        start = run.copy()
        solid = np.flatnonzero(run[:size] & (kinds != _SPACE))
        behind = solid[~first[solid]]
        behind = behind[kinds[behind - 1] == _SPACE]
        start[behind - 1] = True
        spaced = behind[chars[behind - 1] == 0x20]
        start[spaced] = False
        marks = solid[(chars[solid] == 0x27) & start[solid]]
        for ending in _CONTRACTIONS:
            n = len(ending)
            at = marks[marks + n < size]
            for k, letter in enumerate(ending, 1):
                at = at[(chars[at + k] == ord(letter)) & ~first[at + k]]
            start[at + 1] = False
            start[at + 1 + n] = True
        edges = np.flatnonzero(start[:size])
        starts, ends = place[edges], place[np.append(edges[1:], size)] if size else place[:0]
        return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces that are not known yet and append them to the store.

        A piece that is no word of the vocabulary is cut between bytes that no merge can join, and
        its parts are encoded apart.
        """
        for contract, group in ((_SHORT, [p for p in pieces if len(p) <= LONG_PIECE]), (_LONG, [p for p in pieces if len(p) > LONG_PIECE])):
            if not group:
                continue
            tokens = np.array([self.ranks.get(p, -1) for p in group])
            sizes = np.where(tokens >= 0, 1, [len(p) for p in group])
            letters = np.frombuffer(b"".join(p[:n] for p, n in zip(group, sizes.tolist(), strict=True)), np.uint8)
            tokens = np.repeat(tokens, sizes)
            tokens = np.where(tokens >= 0, tokens, self.single[letters])
            piece_ends = np.cumsum(sizes)
            first = np.append(True, ~self.neighbours[letters[:-1], letters[1:]])
            first[piece_ends[:-1]] = True
            ends = np.append(np.flatnonzero(first)[1:], len(first))
            id_ends, byte_ends = self._contract(contract, tokens, ends)
            last = np.searchsorted(ends, piece_ends)
            self.id_bounds = np.append(self.id_bounds, id_ends[last])
            self.byte_bounds = np.append(self.byte_bounds, byte_ends[last])

    def _contract(self, contract: str, tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Contract parts, given as single bytes and the parts' ends, into the store; their ends there in ids and bytes."""
        id_ends, byte_ends, start, part = [], [], 0, 0
        while part < len(ends):
            upto = max(part + 1, int(np.searchsorted(ends, start + QUERY_BYTES, side="right")))
            sizes = np.diff(ends[part:upto], prepend=start)
            rows = {"piece": np.repeat(np.arange(len(sizes)), sizes), "pos": ragged(np.zeros_like(sizes), sizes), "token": tokens[start : ends[upto - 1]]}
            self.db.register("pieces", pa.table({name: pa.array(v, pa.int32()) for name, v in rows.items()}))
            out = self.db.sql(_ENCODE.format(contract=contract)).to_arrow_table().combine_chunks()
            ids, decoded = out["ids"].combine_chunks(), out["decoded"].combine_chunks().flatten().cast(pa.large_binary())
            places = np.cumsum(ids.value_lengths().to_numpy())
            id_ends.append(len(self.ids) + places)
            byte_ends.append(len(self.bytes) + np.append(0, np.cumsum(pc.binary_length(decoded).to_numpy()))[places])
            self.ids = np.append(self.ids, ids.flatten().to_numpy().astype(np.uint32))
            self.bytes = np.append(self.bytes, np.frombuffer(b"".join(decoded.to_pylist()), np.uint8))
            start, part = int(ends[upto - 1]), upto
        return np.concatenate(id_ends), np.concatenate(byte_ends)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids of a block of texts and the texts' bounds in them; all decoded bytes and the bounds in those."""
        if len(self.hashes) > KNOWN_PIECES:
            self._forget()
        pieces = self.pieces(data, bounds)
        distinct, where = np.unique(pieces.hashes, return_index=True)
        unknown = where[~np.isin(distinct, self.hashes, assume_unique=True)]
        if len(unknown):
            raw = data.tobytes()
            unknown = unknown[np.argsort(pieces.ends[unknown] - pieces.starts[unknown] > LONG_PIECE, kind="stable")]
            count = len(self.id_bounds) - 1
            self._learn([raw[s:e] for s, e in zip(pieces.starts[unknown].tolist(), pieces.ends[unknown].tolist(), strict=True)])
            hashes = np.append(self.hashes, pieces.hashes[unknown])
            order = np.argsort(hashes)
            self.hashes, self.at = hashes[order], np.append(self.at, np.arange(count, count + len(unknown)))[order]
        at = self.at[np.searchsorted(self.hashes, pieces.hashes)]
        out = []
        for values, places in ((self.ids, self.id_bounds), (self.bytes, self.byte_bounds)):
            sizes = places[at + 1] - places[at]
            out += [values[ragged(places[at], sizes)], np.append(0, np.cumsum(sizes))[pieces.bounds]]
        return tuple(out)


_codecs: dict[int, Codec] = {}


def _codec(ranks: dict[bytes, int]) -> Codec:
    """One codec per vocabulary and Python process, kept from task to task."""
    key = hash(frozenset(ranks.items()))
    if key not in _codecs:
        _codecs[key] = Codec(ranks)
    return _codecs[key]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row (doc_id, ids, decoded) per document: little-endian 32-bit token ids and the bytes they decode to.

    ``ranks`` must hold all 256 single bytes. Special tokens are ordinary text. A null text is
    empty and has no ids. Repeated rows stay; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_codec(shared.value)) as codec:
            for batch in batches:
                for row, end, data, bounds in text_blocks(batch["text"], ENCODED_BYTES):
                    ids, id_bounds, raw, byte_bounds = codec.encode(data, bounds)
                    columns = [batch["doc_id"].slice(row, end - row), binaries(ids, id_bounds), binaries(raw, byte_bounds)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and digests of ids and decoded bytes, from ``encode_texts``."""
    return encoded.selectExpr(
        "doc_id", "cast(octet_length(ids) / 4 as long) as n_tokens", "sha2(ids, 256) as ids_sha256", "sha2(decoded, 256) as decoded_sha256"
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document of a data folder; ``vocabulary`` is the path of a rank file."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_digests(encode_texts(table(spark, folder, "documents"), ranks))
