"""Data sources and sinks: Parquet tables, the table store, raw files and databases."""
