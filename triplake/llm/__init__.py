"""Operators for preparing text corpora: deduplication, filters, tokens."""
