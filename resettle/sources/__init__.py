"""Readers for the legacy system's tables (from Parquet, a database or a text dump) and files."""
