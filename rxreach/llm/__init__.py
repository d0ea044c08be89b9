"""Preparing text corpora for language-model training: indexing, deduplication, filtering, mixing, encoding."""
