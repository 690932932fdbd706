"""Readers and writers for Parquet tables and CSV files."""
