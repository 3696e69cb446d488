"""Operators for preparing text corpora: cleaning, deduplication, scans and tokenization."""
