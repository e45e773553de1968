"""Preparing language-model training data: archives, extraction, cleaning, deduplication, mixing, packing."""
