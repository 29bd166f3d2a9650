"""Structured Streaming jobs. Each maintains tables in a store and resumes from its checkpoint."""
