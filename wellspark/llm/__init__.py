"""Operators for preparing text corpora: filters, near-duplicates, tokens, scores, shards."""
