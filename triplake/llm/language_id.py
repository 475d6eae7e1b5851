"""Language of texts by error-correcting output codes over byte n-grams.

Every language has a codeword of signs. One linear classifier per position predicts that sign
from the text's n-grams, and a text gets the language whose codeword costs least, each position
weighted by how reliable its classifier is. One wrong classifier is outvoted by the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table
from .words import LOWER, text_blocks

#: Most labelled documents that the classifiers are fitted on, shared out among the languages.
SAMPLE_DOCUMENTS = 3_000
#: Hashed n-grams of three bytes.
FEATURES = 4096
#: Texts whose best language is less likely than this are flagged as ambiguous.
AMBIGUOUS_BELOW = 0.5

UNKNOWN = "und"
SCHEMA = "doc_id long, lang_pred string, score double, ambiguous boolean"

_LETTERS = LOWER.copy()
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 0x20
_ROWS = 128


def ngram_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of damped, length-free n-gram counts, for consecutive texts."""
    for _, _, data, bounds in text_blocks(texts):
        letters = _LETTERS[data].astype(np.int64)
        grams = np.zeros(len(letters), dtype=np.int64)
        grams[2:] = ((letters[:-2] * 961 + letters[1:-1] * 31 + letters[2:]) * 40503 >> 4) % FEATURES
        for first in range(0, len(bounds) - 1, _ROWS):
            part = bounds[first : first + _ROWS + 1]
            row = np.repeat(np.arange(len(part) - 1) * FEATURES, np.diff(part))
            inside = np.ones(len(row), dtype=bool)
            for k in (0, 1):  # n-grams that began in the text before
                edge = part[:-1] + k
                inside[edge[edge < part[1:]] - part[0]] = False
            counts = np.bincount((row + grams[part[0] : part[-1]])[inside], minlength=(len(part) - 1) * FEATURES)
            counts = np.log1p(counts.reshape(-1, FEATURES)).astype(np.float32)
            yield counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-6)


def codewords(languages: int) -> np.ndarray:
    """One row of signs per language: every way to halve up to six languages, else random halves."""
    if languages <= 6:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest] or [(1,)], dtype=np.float32).T
    return np.random.RandomState(11).choice([-1, 1], (languages, 10 * math.ceil(math.log2(languages)))).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Likelihood of each language, one row per text."""
        margins = rows @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.trust
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return likely / likely.sum(axis=1, keepdims=True)


def fit_languages(texts: list[str], labels: list[str], steps: int = 150) -> LanguageModel:
    """Fit one logistic classifier per code position; a fifth of the texts only measures their reliability."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    x = np.concatenate([*ngram_rows(pa.array(texts, pa.string())), np.zeros((0, FEATURES), np.float32)])
    signs = codes[np.searchsorted(languages, labels)]
    held = np.arange(len(x)) % 5 == 4 if len(x) >= 50 else np.zeros(len(x), dtype=bool)
    fit_x, fit_signs = x[~held], signs[~held]
    share = np.unique(np.array(labels)[~held], return_inverse=True, return_counts=True)
    even = (1 / share[2][share[1]] / len(share[2])).astype(np.float32)[:, None]  # languages count alike
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed, speed_bias = weights.copy(), bias.copy()
    for _ in range(steps):
        pull = even * fit_signs / (1 + np.exp(np.clip(fit_signs * (fit_x @ weights + bias), -30, 30)))
        speed = 0.9 * speed + 8.0 * (fit_x.T @ pull - 1e-5 * weights)
        speed_bias = 0.9 * speed_bias + pull.sum(axis=0)
        weights, bias = weights + speed, bias + speed_bias
    right = ((x[held] @ weights + bias) * signs[held] > 0).mean(axis=0) if held.any() else np.ones(codes.shape[1])
    return LanguageModel(languages, codes, weights, bias, np.maximum(2 * right - 1, 0.01).astype(np.float32))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def labelled_sample(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Texts and languages of at most ``SAMPLE_DOCUMENTS`` labelled documents, as many of each language as there are."""
    known = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    each = SAMPLE_DOCUMENTS // len(counts)
    share = F.element_at(F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n)))), F.col("lang"))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = sorted(drawn.select("doc_id", "text", "lang").limit(2 * SAMPLE_DOCUMENTS).toLocalIterator(), key=lambda r: (r.doc_id, r.text))
    return [r.text for r in rows], [r.lang for r in rows]


def _predicted(model: LanguageModel | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and likelihood of each text."""
    languages, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    if model is not None and len(texts):
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
        likely = np.concatenate([model.predict(rows) for rows in ngram_rows(texts)])
        languages = np.where(lettered, np.array(model.languages, dtype=object)[likely.argmax(axis=1)], UNKNOWN)
        scores = np.where(lettered, likely.max(axis=1), 0.0)
    return languages, scores


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row (doc_id, lang_pred, score, ambiguous) per document, from its text alone.

    A null text, one without a letter, and every text without a model are ``und`` with score 0.
    Of equally likely languages the first by name is taken. Repeated rows stay; other columns
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = _predicted(shared.value, batch["text"])
            columns = [batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(scores < AMBIGUOUS_BELOW)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(identify, SCHEMA)


def in_known_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents, all columns, whose text has a clear language (see ``identify_languages``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_predicted(shared.value, batch["text"])[1] >= AMBIGUOUS_BELOW))

    return docs.mapInArrow(keep, docs.schema)


def learned_model(docs: DataFrame) -> LanguageModel | None:
    """Model from a bounded labelled sample of documents; none without labels."""
    texts, labels = labelled_sample(docs)
    return fit_languages(texts, labels) if texts else None


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document of a data folder, with a model learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    found = identify_languages(docs, learned_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
