"""Packed sequences: token ids as the library gives them, no gap, no overlap, and few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from triplake.llm.packing import TOKENIZER, Plan, pack, token_pieces
from triplake.llm.storage import table


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def filled(histogram, plan):
    """Every sequence's (offset, length) pairs by following the plan piece by piece."""
    starts = defaultdict(list)
    for length, rank, sequence, offset in plan.table().tolist():
        starts[length].append((rank, sequence, offset))
    sequences = defaultdict(list)
    for length, number in histogram.items():
        ranges = starts[length]
        assert [r[0] for r in ranges] == sorted({r[0] for r in ranges})
        for (rank, sequence, offset), after in zip(ranges, [r[0] for r in ranges[1:]] + [number], strict=True):
            for k in range(after - rank):
                sequences[sequence + k].append((offset, length))
    return sequences


def check(histogram, capacity=4096):
    plan = Plan(histogram, capacity)
    sequences = filled(histogram, plan)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    least = max(-(-sum(k * n for k, n in histogram.items()) // capacity), sum(n for k, n in histogram.items() if 2 * k > capacity))
    assert least <= len(sequences) == plan.sequences
    return least, len(sequences)


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dictionaries(st.integers(1, 4096), st.integers(1, 300), max_size=25))
def test_every_piece_has_its_own_place(histogram):
    check(histogram)


def test_sequences_are_few():
    random = np.random.RandomState(3)
    drawn = np.minimum(np.exp(random.normal(5.5, 1.2, 30_000)).astype(int) + 1, 4096)
    least, got = check(dict(zip(*(a.tolist() for a in np.unique(drawn, return_counts=True)), strict=True)))
    assert got <= least + 2
    # One long and two short pieces fill a sequence; best fit alone, longest first, needs a sixth more.
    least, got = check({1616: 900, 1232: 1800})
    assert got <= 1.03 * least
    # The number of ranges does not grow with the number of pieces.
    few, many = (len(Plan({k: n * f for k, n in {700: 90, 1500: 120, 2300: 77, 40: 5000, 3: 999}.items()}).placed) for f in (10, 10**7))
    assert many <= 3 * few
    assert Plan({}).table().shape == (0, 4)


def test_documents_against_the_library(spark, sf_small, tokenizer):
    docs = table(spark, sf_small, "documents").select("doc_id", "text", "source")
    # Made-up odd documents: null, empty, repeated rows, special tokens as text, odd white space, a very long text.
    odd = [None, "", "", "<|endoftext|> A<|startoftext|>b", "it's x　y\x1cz\u0085 ́é İΣ ΑΣ", "1234 ab12!? 🙂🙂 (a.b),c's 'tis. é.x …. a≠b -'s \"'d!!", ".", "x", "word " * 50_000]
    docs = docs.union(spark.createDataFrame([(-1 - k // 2, t, "x") for k, t in enumerate(odd)], docs.schema)).repartition(5)
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    want = []
    for row in docs.collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), 4096):
            some = np.array(ids[k : k + 4096], "<u4")
            want.append((row.doc_id, k // 4096, k, len(some), zlib.crc32(some.tobytes())))
    rows = pack(token_pieces(docs.withColumnRenamed("source", "length"), tokenizer)).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.length))
    for some in places.values():
        assert [o for o, _ in sorted(some)] == np.append(0, np.cumsum([n for _, n in sorted(some)]))[:-1].tolist()
        assert sum(n for _, n in some) <= 4096
    assert len(places) <= -(-sum(r.length for r in rows) // 4096) + 2
    assert pack(token_pieces(docs.where("false"), tokenizer)).count() == 0
