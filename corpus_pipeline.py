"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before kept and returns them with the same columns;
the last returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.byte_bpe import VOCABULARY, encode_texts, read_ranks
from triplake.llm.decontamination import benchmark_hits, with_verdict
from triplake.llm.language_id import in_known_language, learned_model
from triplake.llm.line_dedup import remove_repeated_lines
from triplake.llm.near_duplicates import near_duplicates
from triplake.llm.storage import joined_by_id, saved, table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a clear language, by a model learned from the labelled ones."""
    return in_known_language(docs, learned_model(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines seen before; one that loses all its lines goes."""
    kept = remove_repeated_lines(docs).where("n_lines = 0 or n_removed < n_lines")
    text = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(text.get(c, F.col("carried")[c]).alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return joined_by_id(docs, saved(near_duplicates(docs).where("component_id <> doc_id").select("doc_id")), "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark passages."""
    hits = with_verdict(benchmark_hits(docs, table(spark, sf_dir, "benchmark")))
    return joined_by_id(docs, saved(hits.where("contaminated").select("doc_id")), "left_anti")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian, 32 bits each) of every document, and the digest of what they decode to."""
    encoded = encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", identified),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate join", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
