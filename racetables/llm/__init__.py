"""Operators for preparing text corpora: archives, tokens, duplicates, mixing and packing."""
