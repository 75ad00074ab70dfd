"""Operators that turn a raw text corpus into training data: filters, deduplication, search, mixing, tokens."""
