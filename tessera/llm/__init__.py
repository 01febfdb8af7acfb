"""Preparation of language-model training data: cleaning, deduplication, formatting, packing."""
