"""Readers and writers: Parquet tables, CSV, JSON records, raw catalogue and image files."""
