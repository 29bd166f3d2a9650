"""Snapshot ingestion, change tracking and analytics for coin network statistics, on Spark."""

__version__ = "0.1.0"
