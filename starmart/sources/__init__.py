"""Readers and writers for export files, Parquet extracts, stored tables and databases."""
