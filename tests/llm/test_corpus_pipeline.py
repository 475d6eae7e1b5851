"""The stages one after the other on the small documents, with planted rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from triplake.llm.storage import saved, table


def test_stages_catch_planted_rows_and_keep_clean_ones(spark, sf_small):
    given = table(spark, sf_small, "documents")
    item = next(r.text for r in table(spark, sf_small, "benchmark").orderBy("item_id").collect() if len(r.text.split()) > 40)
    clean = " ".join(f"the house number{k} of and in that street" for k in range(40))
    near = clean.replace("number7 ", "number777 ")
    planted = [(9001, clean), (9002, clean), (9003, near), (9004, item), (9005, None), (9006, "12 34"), (9007, "")]
    rows = spark.createDataFrame([(d, t, None, "made up", None) for d, t in planted], given.schema)
    docs, kept = given.union(rows), []
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = saved(stage(spark, docs, sf_small))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == corpus_pipeline.STAGES[-1][0] or docs.schema == before.schema
    language, lines, groups, benchmark, tokens = kept
    assert {9001, 9002, 9003, 9004} <= language and not {9005, 9006, 9007} & language
    assert 9001 in lines and 9002 not in lines
    assert 9001 in groups and 9003 not in groups
    assert 9004 not in benchmark and 9001 in benchmark and tokens == benchmark
    assert len(tokens) > 0.5 * given.count()
