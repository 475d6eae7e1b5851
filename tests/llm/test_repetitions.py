"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import hashlib
import re
from fractions import Fraction

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from triplake.llm.repetitions import collapse_repetitions, find_runs, repetition_digests
from triplake.llm.words import split


def plain_runs(words):
    """Every maximal run with its smallest period, by trying all periods in ascending order."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def block(texts):
    raw = [t.encode() for t in texts]
    return split(np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw])))


def check(texts):
    words = block(texts)
    want = [(int(first) + s, n, q) for t, first in zip(texts, words.bounds, strict=False) for s, n, q in plain_runs(t.split())]
    assert sorted(find_runs(words)) == sorted(want)


def test_known_texts():
    thue = "a"
    for _ in range(7):
        thue += thue.translate(str.maketrans("ab", "ba"))
    check(["", "a", "a a a a a", "a a a a a a", "x " * 300 + "y", "a b a b a b a b", " ".join(thue), "a b c " * 5 + "a b " * 9 + "a b c d", "b " * 7 + "a b b " * 30])


#: Made-up texts: random words, some of them repeated several times over.
REPEATING = st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=11), st.integers(1, 9)), max_size=8)


@settings(max_examples=300, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(REPEATING, min_size=1, max_size=5))
def test_any_text(texts):
    check([" ".join(" ".join(part * n) for part, n in text) for text in texts])


def test_rows_and_digests(spark):
    # Made-up documents: null, empty, repeated rows, odd white space, and a very long repetition.
    texts = [None, "", " \n", "no repeats\there", "no repeats\there", "\n so  so\tso so so so it goes ", "é ü " * 4, "x y z " * 60_000, "a b " * 4 + "c " * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id", "text", "1 as runs", "2 as n_words")
    rows = {r.doc_id: r for r in repetition_digests(collapse_repetitions(docs)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 3)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert tuple(rows[k])[1:6] == (len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2])
        assert rows[k].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert rows[k].collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()
    assert collapse_repetitions(docs.where("false")).count() == 0
