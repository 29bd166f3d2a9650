"""Corpus preparation for LLM training: filtering, deduplication, scoring and sequence packing."""
