"""Benchmark phrases against a plain search, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from triplake.llm import decontamination
from triplake.llm.decontamination import benchmark_hits, with_verdict

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(docs, items):
    out = []
    phrases = {}
    for item, text in items:
        w = WORD.findall(lowered(text))
        n = min(13, len(w))
        for k in range(len(w) - n + 1) if n else ():
            phrases.setdefault(tuple(w[k : k + n]), set()).add(str(item))
    for doc, text in docs:
        w, hit, found = WORD.findall(lowered(text)), set(), set()
        for phrase, holders in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found |= holders
        out.append((doc, len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(3)
    text = lambda n, words: " ".join(rng.choice(words) for _ in range(n))  # noise of few words repeats a lot
    items = [(k, text(rng.choice([3, 12, 13, 14, 40]), "ab cd e F1 été x-y".split())) for k in range(12)]
    items += [(20, None), (21, ""), (22, "..."), (23, items[3][1]), (23, items[3][1]), (24, text(60, "q w e r t y u i o p".split()))]
    docs = [(k, text(rng.choice([0, 5, 30, 200]), "ab cd e f1 été x-y zz".split())) for k in range(60)]
    docs += [(100 + k, text(k * 40, "m n".split()) + "\n" + items[-1][1].upper() + "! " + text(9, "m n".split())) for k in range(12)]
    docs += [(200, None), (201, ""), (202, "  "), (203, items[-1][1]), (203, items[-1][1])]
    return docs, items


def result(spark, docs, items):
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, spans string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = with_verdict(benchmark_hits(frame.repartition(3), bench)).collect()
    for r in rows:
        assert sum(s.end - s.start for s in r.spans) == r.n_hit
    return sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r.item_ids), r.contaminated) for r in rows), key=repr)


def test_phrases_against_plain_search(spark, cases):
    docs, items = cases
    assert result(spark, docs, items) == expected(docs, items)


def test_benchmark_in_several_passes(spark, cases, monkeypatch):
    docs, items = cases
    monkeypatch.setattr(decontamination, "PASS_BYTES", 400)
    assert [repr(r) for r in result(spark, docs, items)] == sorted({repr(r) for r in expected(docs, items)})


def test_empty_tables(spark, cases):
    docs, items = cases
    assert result(spark, [], items) == []
    assert {r[2] for r in result(spark, docs[:5], [])} == {0}
