"""Preparing text corpora for language-model training: filters, deduplication, formats and tokens."""
