"""Marked spans of a text: (kind, start, end), in code points, the end exclusive."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def in_order(spans: list[Span], kinds: list[str]) -> str:
    """``kind:start:end`` by start, then by the order of kinds, joined by commas."""
    ordered = sorted(set(spans), key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
