"""Line runs: what stays must not repeat, what goes must have been there before."""

from __future__ import annotations

import random

import pytest

from triplake.llm.line_dedup import LONG_LINE_WORDS, remove_repeated_lines


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    own = lambda n: [f"line {rng.randrange(10**7)}" for _ in range(n)]
    notice, long_line = own(5), " ".join(f"w{k}" for k in range(LONG_LINE_WORDS))
    rows = [(k, "\n".join(own(3) + rng.choice([notice, notice[:2], notice[1:4], [long_line], [notice[0]], []]) + own(3))) for k in range(80)]
    rows += [(90, "\n".join(notice)), (91, "\n \n".join(notice)), (92, None), (93, ""), (94, "\n\n"), (95, "x\n" * 50), (96, long_line)]
    rows += [(97, "\n".join(notice)), (97, "\n".join(notice))]
    return rows


def lines_of(text):
    return [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]


def test_no_run_repeats_and_nothing_new_goes(spark, docs):
    frame = spark.createDataFrame([(*row, 3) for row in docs], "doc_id long, text string, lines int").repartition(3)
    rows = sorted(remove_repeated_lines(frame).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == sorted(d for d, _ in docs)
    given = dict(docs)
    seen_pairs, seen_lines, seen_threes = set(), set(), set()
    for row in rows[:-1]:
        before, after = lines_of(given[row.doc_id]), lines_of(row.text)
        assert (row.n_lines, row.n_removed) == (len(before), len(before) - len(after))
        assert row.text == given[row.doc_id] or row.n_removed
        threes = {tuple(after[k : k + 3]) for k in range(len(after) - 2)} & {tuple(before[k : k + 3]) for k in range(len(before) - 2)}
        assert not threes & seen_threes
        assert not {line for line in after if len(line.split()) >= LONG_LINE_WORDS} & seen_lines
        if row.n_removed and row.doc_id < 90:
            gone = [line for line in before if line not in after]
            pairs = {tuple(before[k : k + 2]) for k in range(len(before) - 1)}
            assert all(line in seen_lines for line in gone)
            assert len(gone) == 1 or pairs & seen_pairs
        seen_lines |= set(before)
        seen_pairs |= {tuple(before[k : k + 2]) for k in range(len(before) - 1)}
        seen_threes |= {tuple(before[k : k + 3]) for k in range(len(before) - 2)}
    by_id = {r.doc_id: r for r in rows}
    assert by_id[92].text is None and by_id[93].text == "" and by_id[96].text == ""
    assert len(lines_of(by_id[95].text)) < 4 and len(lines_of(by_id[90].text)) < 3


def test_long_text_on_two_lines_is_found(spark):
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    two = f"{words('a', 20)}\n{words('b', LONG_LINE_WORDS - 20)}"
    short = f"{words('c', 20)}\n{words('d', LONG_LINE_WORDS - 21)}"
    rows = [(1, two), (2, two), (3, short), (4, short)]
    rows += [(k, f"top {k}\nhead {k}\n{two}\nfoot {k}\nend {k}") for k in range(10, 40)]
    kept = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (kept[1], kept[2], kept[3], kept[4]) == (two, "", short, short)
    assert all(kept[k] == f"top {k}\nhead {k}\nfoot {k}\nend {k}" for k in range(10, 40))


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
