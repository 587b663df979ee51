"""Operators for preparing text corpora: cleaning, deduplication, encoding, packing."""
