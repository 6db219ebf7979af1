"""Preparing text corpora for training language models: selection, deduplication, privacy, tokens, packing."""
