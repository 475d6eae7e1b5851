"""Text quality rules judged per document and, shrunk by an empirical prior, per source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import saved, table

#: Least words of a document, and the greatest share of words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A source whose shrunk failure rate is above this loses its documents.
MAX_HOST_FAILURES = 0.5

#: A document fails its source's tally, though not itself, beyond these shares.
MAX_SYMBOLS = 0.1
MAX_DUP_LINES = 0.5

_SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that an array of words holds twice or more."""

    def covered(windows: Column) -> Column:
        def again(window: Column, at: Column) -> Column:
            return (window.h == F.get(windows, at - 1).h) | (window.h == F.get(windows, at + 1).h)

        twice = F.filter(windows, lambda x, i: F.coalesce(again(x, i), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x.i, x.i + 1, x.i + 2)))))

    def windows(w: Column) -> Column:
        hashed = F.transform(w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.sort_array(F.slice(hashed, 1, F.greatest(F.size(w) - 2, F.lit(0))))

    return _let(words, lambda w: _let(windows(w), covered)).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, one row per document (see ``judge_documents``)."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return docs.select(
        "doc_id",
        "source",
        of_words.alias("w"),
        F.length(F.regexp_replace(text, _SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        of_lines.alias("l"),
    ).select(
        "doc_id", "source", "w.n_words", "word_chars", "n_symbols", F.col("l.dup").cast("long").alias("n_dup_lines"),
        "w.n_repeat_words", "l.n_lines",
    )


def source_failure_rates(tallied: DataFrame) -> DataFrame:
    """Share of failing documents per source, shrunk to the sources' common prior: (source, rate).

    ``tallied`` has the columns source and fails. The prior is the beta distribution whose mean
    and variance are those of the sources' own rates, so that a source with few documents is not
    judged by them alone. Documents without a source belong to none.
    """
    sources = tallied.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("fails").cast("long")).alias("k")
    )
    spread = sources.agg(F.avg(F.expr("k / n")).alias("mean"), F.var_pop(F.expr("k / n")).alias("var"))
    strength = F.when((F.col("var") > 0) & (F.col("mean") * (1 - F.col("mean")) > F.col("var")),
                      F.col("mean") * (1 - F.col("mean")) / F.col("var") - 1).otherwise(F.lit(1.0))
    prior = spread.select("mean", strength.alias("strength"))
    return sources.join(F.broadcast(prior)).select(
        "source", F.expr("(k + mean * strength) / (n + strength)").alias("rate")
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict per document.

    A document fails by itself with fewer than ``MIN_WORDS`` words or with too many of them in
    repeated three-word windows. Of the others, those of a source whose shrunk failure rate is
    above ``MAX_HOST_FAILURES`` go too; that rate also counts documents made of symbols or of
    repeated lines. A null text has no words and fails. A null source has no rate. Repeated
    rows stay, each counts; other columns are not read.
    """
    measures = saved(text_measures(docs))
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    noisy = (F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars")) | (F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines"))
    judged = measures.withColumn("base_failed", base)
    rates = source_failure_rates(judged.select("source", (base | noisy).alias("fails")))
    kept = ~F.col("base_failed") & (F.coalesce("rate", F.lit(0.0)) <= MAX_HOST_FAILURES)
    return judged.join(rates, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "source", F.col("rate").alias("source_failure_rate"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of a data folder."""
    return judge_documents(table(spark, folder, "documents"))
