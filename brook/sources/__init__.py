"""Readers and writers: Parquet tables, text, CSV, JSON, catalog tables and topic archives."""
