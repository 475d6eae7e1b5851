"""Structured Streaming versions of landing, refining and the indicators."""
