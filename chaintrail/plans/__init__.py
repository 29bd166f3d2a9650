"""Batch jobs that load, rebuild, repair and inspect the stored tables."""
