"""Readers: Parquet tables and CSV exports with declared schemas, raw CSV lines."""
