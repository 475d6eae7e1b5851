"""Groups of near-duplicates against all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from triplake.llm import storage
from triplake.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs):
    sets = {}
    for doc, text in docs:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {doc: doc for doc in sets}

    def top(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return sorted((doc, len(sets[doc]), top(doc)) for doc, _ in docs)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    unique = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    bases, shared, rows = [unique(n) for n in (6, 30, 60, 120, 300)], unique(40), []
    for k in range(260):
        words = list(rng.choice(bases)) if k % 3 else unique(rng.randrange(60)) + shared * (k % 2)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):  # edits around the limit of similarity
            if words:
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((k * 7 % 1009, " ".join(words)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "a B"), (2004, "A b"), (2005, "a b"), (2006, "a"), (2007, rows[1][1].upper()), (2008, "a b a b a b a b a b")]
    return rows + [(2009, "a b a b a b"), (2009, "a b a b a b")]


@pytest.mark.parametrize("most", [4, 10**6])
def test_groups_against_all_pairs(spark, docs, monkeypatch, most):
    monkeypatch.setattr(storage, "BROADCAST_IDS", most)
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, n int").repartition(3)
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == expected(docs)


def test_many_short_texts(spark):
    frame = spark.range(9000).selectExpr("id as doc_id", "concat('word ', id div 3) as text").coalesce(1)
    rows = near_duplicates(frame).collect()
    assert all(r.n_shingles == 1 and r.component_id == r.doc_id // 3 * 3 for r in rows) and len(rows) == 9000


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
