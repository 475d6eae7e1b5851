"""Personal data in texts: exact formats, and looser ones that boosted trees accept by form and context.

The trees learn the looser forms from what the exact formats find: each match is written in those
forms in its place, and beside them stand things that look alike but are something else.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import boosted_trees
from .spans import Span, digest, in_order
from .storage import table

#: Least share of right ones among the looser forms that are accepted, on the held-out half of the texts.
PRECISION = 0.95

KINDS = ["email", "ip", "card", "phone"]
SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
EXAMPLES = "held_out boolean, x array<double>, right boolean, beyond boolean, n long"

#: What may stand before the @ of an address, and how it goes on from there.
_NAME_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Addresses written out against harvesting, as in "name (at) host (dot) org".
_AT = re.compile(r"[(\[]at[)\]]", re.I)
SPELLED_OUT = [
    ("email", re.compile(r"(?<![\w.])[\w.+-]{1,64}\x20?[(\[]at[)\]]\x20?[\w-]{1,63}(?:(?:\x20?[(\[]dot[)\]]\x20?|\x20\.\x20|\x20?\.)[\w-]{1,63}){1,4}", re.I)),
]

#: Looser forms, which may overlap the exact ones and each other.
CANDIDATES = [
    ("email", re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,5}")),
    ("ip", re.compile(r"(?<![0-9.])[0-9]{1,4}(?:\.[0-9]{1,4}){3}(?![0-9.])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9+])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])")),
]
_HINTS = [re.compile(p, re.I) for p in (r"mail|contact", r"\bip\b|host|server", r"card|visa|pay", r"phone|call|tel|fax|mobile")]
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right, none overlapping; hosts come first, so that long names are read once."""
    free = 0
    for host in _HOST.finditer(text):
        start = free + len(text[free : host.start()].rstrip(_NAME_CHARACTERS))
        if start < host.start():
            yield "email", start, host.end()
            free = host.end()
        else:
            free = host.start() + 1


def exact_spans(text: str) -> list[Span]:
    """Email addresses, IPv4 addresses, card numbers (Luhn) and international phone numbers."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for kind, pattern, least, most in (("card", _CARD, 12, 19), ("phone", _PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def candidate_spans(text: str) -> list[Span]:
    """Everything that looks like personal data, right or not."""
    plain = "@" in text or _DIGIT.search(text)
    patterns = [*(SPELLED_OUT if _AT.search(text) else []), *(CANDIDATES if plain else [])]
    return [(kind, *m.span()) for kind, pattern in patterns for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and what surrounds it; sizes stop growing where they tell nothing more."""
    kind, start, end = span
    found, before = text[start:end], text[max(0, start - 40) : start]
    digits = re.sub("[^0-9]", "", found)
    return [
        KINDS.index(kind),
        min(len(found), 80),
        min(len(digits), 20),
        min(len(re.findall(r"[\x20.()-]", found)), 12),
        found.startswith("+"),
        "(" in found,
        bool(digits) and luhn(digits),
        min(max((int(part) for part in re.findall("[0-9]{1,9}", found)), default=0), 256) if kind == "ip" else 0,
        bool(_HINTS[KINDS.index(kind)].search(before)),
        text[start - 1 : start].isalnum(),
        text[end : end + 1].isalnum(),
        bool(re.match(r"\x20?[0-9]", text[end : end + 2])),
        _in_longer_number(text, start, end),
        min(len(re.search("[0-9]*$", found)[0]), 12),
    ]


def _in_longer_number(text: str, start: int, end: int) -> bool:
    return bool(re.search("[0-9][.-]$", text[max(0, start - 2) : start]) or re.match("[.-][0-9]", text[end : end + 2]))


def looser_forms(kind: str, found: str) -> tuple[list[str], list[str]]:
    """Other ways to write an exact match, and what looks like them: amounts, years, prices."""
    if kind == "email":
        name, host = found.split("@", 1)
        spelled = [f"{name} (at) {host.replace('.', ' (dot) ')}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} (at) {host}"]
        return spelled, [f"{name} (at) 10.30", f"{name} (at) 1.250"]
    digits = re.sub("[^0-9]", "", found)[-10:]
    if kind != "phone" or len(digits) < 10:
        return [], []
    a, b, c = digits[:3], digits[3:6], digits[6:]
    national = [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"{a}.{b}.{c}", f"0{digits[:2]} {digits[2:6]} {c}"]
    return national, [f"{a} {b} {c[:3]}", f"{a}.{b}.{c[:3]}", f"{a[:2]} {b} {c[:3]}", "2001 2002 2003", "2001-2002-2003"]


def _refuted(text: str, span: Span) -> bool:
    """Is a candidate certainly something else, by its numbers or as a part of a longer one?"""
    kind, start, end = span
    numbers = re.findall("[0-9]+", text[start:end])
    if kind == "ip":
        return any(int(n) > 255 for n in numbers)
    if kind == "card":
        return not luhn("".join(numbers))
    return kind == "phone" and _in_longer_number(text, start, end)


def _examples(text: str) -> Iterator[tuple[list[float], bool, bool]]:
    """Features of a text's examples, whether each is right, and whether it is beyond the exact formats."""
    exact = exact_spans(text)
    for span in candidate_spans(text):
        covered = any(span[0] == e[0] and e[1] <= span[1] and span[2] <= e[2] for e in exact)
        if covered or _refuted(text, span):
            yield features(text, span), covered, not covered
    for kind, start, end in exact:
        before, after = text[max(0, start - 40) : start], text[end : end + 2]
        for right, forms in zip((True, False), looser_forms(kind, text[start:end]), strict=True):
            for form in forms:
                yield features(before + form + after, (kind, len(before), len(before) + len(form))), right, True


def counted_examples(docs: DataFrame) -> DataFrame:
    """Examples of all texts, equal ones counted: one row per combination of features and labels, not per text.

    Equal texts are all in the same half, so that none is judged by what its copy taught.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, held_out in zip(batch["text"], batch["held_out"].to_pylist(), strict=True):
                found.update((held_out, tuple(map(float, x)), right, beyond) for x, right, beyond in _examples(text.as_py()))
            held_out, x, right, beyond = zip(*found, strict=True) if found else [()] * 4
            columns = [pa.array(c, pa.bool_()) for c in (held_out, right, beyond)]
            columns[1:1] = [pa.array(x, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.values(), pa.int64())], ["held_out", "x", "right", "beyond", "n"])

    texts = docs.where(r"text rlike '[0-9@]'").select("text", (F.pmod(F.xxhash64("text"), F.lit(2)) == 1).alias("held_out"))
    return texts.mapInArrow(count, EXAMPLES).groupBy("held_out", "x", "right", "beyond").agg(F.sum("n").alias("n"))


def fit_candidates(docs: DataFrame) -> tuple[list[boosted_trees.Tree], float]:
    """Trees and the probability from which a candidate is accepted; no trees without both labels.

    Right are exact matches, as they stand and in their looser forms; wrong are candidates that their
    numbers refute, and lookalikes. Any other candidate may be either, and teaches nothing. Half of
    the texts fit the trees; on the others the lowest threshold is taken that reaches ``PRECISION``
    beyond the exact formats.
    """
    rows = sorted((r.held_out, *r.x, r.right, r.beyond, r.n) for r in counted_examples(docs).toLocalIterator())
    halves = [[row[1:] for row in rows if row[0] == half] for half in (False, True)]
    if not all(len({row[-3] for row in half}) == 2 for half in halves):
        return [], 1.0
    fitted, held = (np.array(half, dtype=float) for half in halves)
    trees = boosted_trees.fit(fitted[:, :-3], fitted[:, -3], fitted[:, -1])
    held = held[held[:, -2] == 1]
    scores = boosted_trees.predict(trees, held[:, :-3])
    order = np.argsort(-scores, kind="stable")
    right, n = held[order, -3], held[order, -1]
    last = np.searchsorted(-scores[order], -scores[order], side="right") - 1  # of those with the same score
    precise = scores[order][(np.cumsum(n * right) >= PRECISION * np.cumsum(n))[last] & (right == 1)]
    return (trees, float(precise[-1])) if len(precise) else ([], 1.0)


def accepted_spans(text: str, exact: list[Span], trees: list[boosted_trees.Tree], threshold: float) -> list[Span]:
    """Candidates beyond the exact spans that the trees accept."""
    new = [c for c in candidate_spans(text) if trees and not any(e[0] == c[0] and e[1] <= c[1] and c[2] <= e[2] for e in exact)]
    if not new:
        return []
    scores = boosted_trees.predict(trees, np.array([features(text, c) for c in new], dtype=float))
    return [c for c, score in zip(new, scores, strict=True) if score >= threshold]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts and digest of the exact spans, and all spans to redact.

    A null text is empty and has no spans. Repeated rows stay; columns other than doc_id and text
    are not read. All texts are read twice, to learn from them and to search them, and never shuffled.
    """
    trees, threshold = fit_candidates(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                exact = exact_spans(text)
                counts = [sum(s[0] == kind for s in exact) for kind in KINDS]
                spans = exact + accepted_spans(text, exact, trees, threshold)
                rows.append((*counts, digest(in_order(exact, KINDS)), in_order(spans, KINDS)))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document of a data folder."""
    return find_personal_data(table(spark, folder, "documents"))
