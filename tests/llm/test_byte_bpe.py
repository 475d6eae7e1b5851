"""Token ids against the tiktoken library, on made-up texts and the given documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from triplake.llm.byte_bpe import VOCABULARY, Codec, encode_texts, read_ranks
from triplake.llm.storage import table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


def encode(codec, texts):
    raw = [t.encode() for t in texts]
    data, bounds = np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw]))
    ids, id_bounds, decoded, byte_bounds = codec.encode(data, bounds)
    assert [decoded[a:b].tobytes() for a, b in zip(byte_bounds, byte_bounds[1:], strict=False)] == raw
    return [ids[a:b].tolist() for a, b in zip(id_bounds, id_bounds[1:], strict=False)]


ODD = [
    "", " ", "  ", "a", "it's we'll 'tis '' 's !'s  's\t's\n'd don't've 'lll", " x\n\n y \r\n", "<|endoftext|>",
    "a" * 3001, "=" * 700 + " " * 999, "ab" * 900, "١٢ ½ ² é ß x\x1cy\x85z", "日本語 🙂🙂", "12345 678,90", "'", "x'", "'r", "'v e",
]


def test_odd_texts(codec, library):
    assert encode(codec, ODD) == [library.encode_ordinary(t) for t in ODD]


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ACGT", "éaßzжlkщ漢字", "a"])
def test_long_runs_without_a_break(codec, library, letters):
    text = "".join(random.Random(5).choices(letters, k=60_000))
    assert encode(codec, [text]) == [library.encode_ordinary(text)]


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(st.sampled_from("ab'sltrevmd  \n\t.,1é½ 🙂")) | st.text(), max_size=20))
def test_any_text(codec, library, texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    assert encode(codec, texts) == [library.encode_ordinary(t) for t in texts]


def test_a_closed_database_opens_again(ranks, library):
    codec = Codec(ranks)
    for text in ("unseenwords zzqx", "unseenwords again qqzx"):
        assert encode(codec, [text]) == [library.encode_ordinary(text)] and "db" in vars(codec)
        codec.close()
        assert "db" not in vars(codec)


def test_documents_and_nulls(spark, sf_small, ranks, library):
    docs = table(spark, sf_small, "documents").select("doc_id", "text", "source")
    docs = docs.union(spark.createDataFrame([(-1, None, "x"), (-2, "", "x"), (-2, "", "x")], docs.schema))
    rows = encode_texts(docs, ranks).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_no_documents(spark, ranks):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
