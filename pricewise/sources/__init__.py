"""Readers and writers: CSV landing, Parquet tables, reports and model files."""
