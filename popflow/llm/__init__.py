"""Preparing text corpora for language-model training: filtering, deduplication, token counts and packing."""
