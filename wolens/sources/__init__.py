"""Readers and writers: parquet tables, typed CSV, landed export files and versioned tables."""
