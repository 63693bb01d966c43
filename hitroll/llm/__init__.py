"""Operators that turn a crawled corpus into training data: filtering, de-duplication, scoring, encoding, packing."""
