"""Removed passages against a plain search over made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from triplake.llm import repeated_passages
from triplake.llm.repeated_passages import in_chunks, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs):
    first = {}
    for doc, text in docs:
        w = WORD.findall(text or "")
        for k in range(len(w) - 12):
            key = tuple(w[k : k + 13])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, text in docs:
        w, gone = WORD.findall(text or ""), set()
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < doc:
                gone.update(range(k, k + 13))
        out.append((doc, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice(["a", "bé", "c.", "D", "e1"]) + rng.choice([" ", "\n", "\t ", " "]) for _ in range(n))
    unique = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, common = unique(60), noise(14)
    rows = [(k, unique(rng.randrange(30)) + " " + rng.choice([passage, passage[40:200], common, "", noise(40)]) + unique(9)) for k in range(150)]
    rows += [(200, passage), (201, passage), (202, passage + " " + passage), (203, None), (204, ""), (205, " \n"), (206, "x"), (-7, passage[:300])]
    rows += [(300, "same " * 400), (301, "same " * 30), (10**12, passage), (10**12, passage)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("limits", [{}, {"CHUNK_BYTES": 500, "SUBTREE_SUFFIXES": 60}, {"CHUNK_BYTES": 500, "SUBTREE_SUFFIXES": 3}])
def test_against_plain_search(spark, docs, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, chunk int").repartition(3)
    rows = remove_repeated_passages(frame).collect()
    assert sorted(tuple(r) for r in rows) == expected(docs)


def test_chunks_are_even_wherever_the_ids_lie(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 1000)
    ids = [-(2**63), *range(300), *range(10**12, 10**12 + 300), 2**63 - 1]
    docs = spark.createDataFrame([(k, "x" * 50) for k in ids], "doc_id long, text string").repartition(3)
    chunks = in_chunks(docs).groupBy("chunk").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum(F.length("text")).alias("size"))
    rows = sorted(chunks.collect(), key=lambda r: r.chunk)
    assert max(r.size for r in rows) <= 1050 and len(rows) <= 2 * len(ids) * 50 / 1000
    assert all(a.high < b.low for a, b in zip(rows, rows[1:], strict=False))


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
