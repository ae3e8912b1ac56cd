"""Preparation of text for language-model training: scoring, deduplication, filtering, packing, archives."""
