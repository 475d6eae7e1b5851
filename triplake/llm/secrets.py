"""Secrets in texts, with a ledger of what was scanned so that no content is scanned twice."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .spans import Span, digest, in_order
from .storage import saved, table

#: Part of the ledger's key: raise it with every change of the patterns.
RULES_VERSION = 1

KINDS = ["assign", "access", "hex", "private_key", "web_token", "service_token"]
BASE_KINDS = KINDS[:3]
LEDGER_SCHEMA = "blob string, rules_version int, spans string, n_assign long, n_access long, n_hex long, base_sha256 string"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MORE = {
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    "web_token": re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    "service_token": re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
}


def secret_spans(text: str) -> list[Span]:
    """Assigned passwords and tokens, access key ids, long hexadecimal strings and known token formats."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if "=" in text or ":" in text else []
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found + [(kind, *m.span()) for kind, pattern in _MORE.items() for m in pattern.finditer(text)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    for batch in batches:
        blobs, rows, seen = [], [], set()
        for text in batch["text"]:
            text = text.as_py() or ""
            blobs.append(blob := hashlib.sha256(text.encode()).hexdigest())
            if blob in seen:  # its first copy carries the findings
                rows.append((None,) * 5)
                continue
            seen.add(blob)
            spans = secret_spans(text)
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
            rows.append((*counts, digest(in_order(base, KINDS)), in_order(spans, KINDS)))
        columns = list(zip(*rows, strict=True)) if rows else [()] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        found = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(blobs, pa.string()), *found], ["doc_id", "blob", *names])


def scan_new_content(docs: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings per document, and the ledger rows to append for content scanned now.

    Content is named by the SHA-256 of its text, whatever document, path or version holds it.
    With a ledger (``LEDGER_SCHEMA``), only content that it lacks under this ``RULES_VERSION`` is
    scanned; findings are then joined back to every document with that content. A null text is
    empty. Repeated rows stay; columns other than doc_id and text are not read.
    """
    docs = docs.select("doc_id", "text")
    found = "doc_id long, blob string, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    known = None
    if ledger is not None:
        known = ledger.where(F.col("rules_version") == RULES_VERSION).dropDuplicates(["blob"])
        named = docs.withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
        old = named.select("doc_id", "blob").join(known.select("blob"), "blob", "left_semi")
        docs = named.join(known.select("blob"), "blob", "left_anti").select("doc_id", "text")
    scanned = saved(docs.mapInArrow(_scan, found))
    details = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    fresh = scanned.where("base_sha256 is not null").groupBy("blob").agg(*(F.min(c).alias(c) for c in details))
    fresh = fresh.withColumn("rules_version", F.lit(RULES_VERSION)).select("blob", "rules_version", "spans", *details[:4])
    paths, all_known = scanned.select("doc_id", "blob"), fresh
    if known is not None:
        paths, all_known = paths.unionByName(old.select("doc_id", "blob")), fresh.unionByName(known.select(fresh.columns))
    return paths.join(all_known, "blob").select("doc_id", *details, "blob"), fresh


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document of a data folder, none of which was scanned before."""
    return scan_new_content(table(spark, folder, "documents"))[0]
