"""Preparation of text corpora for training language models: extraction, filtering, deduplication, packing."""
